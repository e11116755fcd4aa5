"""Secret scan: fixed patterns, and a character network for what they miss.

Patterns find assignments, access keys and hexadecimal keys.  Every other long
token with a digit is a candidate; a small convolutional network in numpy reads
its characters and those around it, a long token in overlapping parts of which
the most suspicious counts.  It is trained on labelled findings, its
output is calibrated on findings kept apart, and its threshold is the highest
that still recalls the wanted share of those.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.blocks import Block, map_texts
from ratecraft.llm.sampling import hash_sample

#: Documents from which findings are labelled, about.
LABELLED_DOCUMENTS = 20_000
#: Labelled findings of either class that training takes.
LABELLED_FINDINGS = 2_000

_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     rb"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{24,}")
_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
_DIGIT = re.compile(rb"[0-9]")
KINDS = ("assign", "access", "hex", "model")

_BEFORE, _INSIDE, _AFTER = 24, 40, 16
_FILTERS, _WIDTH, _CLASSES = 24, 5, 97


def pattern_spans(text: bytes) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all pattern findings, in that order; the patterns may overlap."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def candidate_spans(text: bytes) -> list[tuple[int, int]]:
    """Tokens of 16 or more key characters with a digit among them."""
    return [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0])]


def view(text: bytes, start: int, end: int) -> bytes:
    """A part of a candidate with the characters before and after it, in fixed places."""
    return (text[max(0, start - _BEFORE):start].rjust(_BEFORE, b"\0")
            + text[start:min(end, start + _INSIDE)].ljust(_INSIDE, b"\0")
            + text[end:end + _AFTER].ljust(_AFTER, b"\0"))


def overlapping_parts(start: int, end: int) -> list[tuple[int, int]]:
    """Parts of a candidate that each fit one view and together cover all of it."""
    last = max(start, end - _INSIDE)
    return [(a, min(end, a + _INSIDE)) for a in [*range(start, last, _INSIDE // 2), last]]


def _classes(views: list[bytes]) -> np.ndarray:
    """Printable characters as 1 to 95, padding as 0, all others as 96."""
    data = np.frombuffer(b"".join(views), np.uint8).reshape(len(views), -1).astype(np.int64)
    return np.where(data == 0, 0, np.where((data >= 0x20) & (data < 0x7F), data - 0x1F, 96))


class CharacterNetwork:
    """Convolution, maximum over places, and one logistic unit."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.3, (_WIDTH, _CLASSES, _FILTERS))
        self.bias = np.zeros(_FILTERS)
        self.output = draw.normal(0, 0.3, _FILTERS)
        self.offset = np.zeros(1)
        self.slope, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _pooled(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = classes.shape[1] - _WIDTH + 1
        total = sum(self.filters[k][classes[:, k:k + places]] for k in range(_WIDTH)) + self.bias
        at = total.argmax(1)
        return np.maximum(np.take_along_axis(total, at[:, None], 1)[:, 0], 0), at

    def logit(self, classes: np.ndarray) -> np.ndarray:
        return self._pooled(classes)[0] @ self.output + self.offset

    def fit(self, classes: np.ndarray, labels: np.ndarray, steps: int = 200, rate: float = 0.03) -> None:
        """Minimise the class-balanced logistic loss with Adam over random batches."""
        draw, weights = np.random.default_rng(5), [self.filters, self.bias, self.output, self.offset]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        balance = np.where(labels, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        for step in range(1, steps + 1):
            some = draw.integers(0, len(labels), 256)
            pooled, at = self._pooled(classes[some])
            error = (1 / (1 + np.exp(-(pooled @ self.output + self.offset))) - labels[some])
            error = error * balance[some] / len(some)
            inner = error[:, None] * self.output * (pooled > 0)
            slopes = [np.zeros_like(self.filters), inner.sum(0), error @ pooled, error.sum(keepdims=True)]
            for k in range(_WIDTH):
                seen = np.take_along_axis(classes[some], at + k, 1)
                np.add.at(slopes[0][k], (seen, np.arange(_FILTERS)), inner)
            for w, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)

    def calibrate(self, classes: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fit a logistic curve to findings kept apart and set the threshold for ``recall``."""
        logit = self.logit(classes)
        for _ in range(500):
            error = self.probability(classes, logit) - labels
            self.slope -= 0.05 * (error * logit).mean()
            self.shift -= 0.05 * error.mean()
        secret = np.sort(self.probability(classes, logit)[labels])
        self.threshold = secret[int((1 - recall) * len(secret))]

    def probability(self, classes: np.ndarray, logit: np.ndarray | None = None) -> np.ndarray:
        logit = self.logit(classes) if logit is None else logit
        return 1 / (1 + np.exp(-np.clip(self.slope * logit + self.shift, -50, 50)))


def label_findings(docs: DataFrame) -> DataFrame:
    """Candidates of texts with ``secret`` true where a pattern covers them.

    The network must not lean on the words by which patterns find secrets, so
    each secret is listed a second time without the characters before it.
    """
    def compute(block: Block) -> dict:
        views, labels = [], []
        for i in range(len(block.offsets) - 1):
            text = block.text(i)
            known = pattern_spans(text)
            own = [(view(text, a, b), any(s < b and a < e for s, _, e in known))
                   for span in candidate_spans(text) for a, b in overlapping_parts(*span)]
            own += [(bytes(_BEFORE) + v[_BEFORE:], True) for v, secret in own if secret]
            views.append([v for v, _ in own])
            labels.append([s for _, s in own])
        return {"views": pa.array(views, pa.list_(pa.binary())),
                "labels": pa.array(labels, pa.list_(pa.bool_()))}

    found = map_texts(docs, compute, "views array<binary>, labels array<boolean>", keep=[])
    return found.select(F.explode(F.arrays_zip("views", "labels")).alias("f")).select(
        F.col("f.views").alias("view"), F.col("f.labels").alias("secret"))


def fit_network(findings: DataFrame, recall: float = 0.98,
                size: int = LABELLED_FINDINGS) -> CharacterNetwork | None:
    """Train on labelled ``view`` and ``secret`` rows, at most ``size`` distinct ones of either class.

    A fifth of them serves calibration.  Without at least ten of both there is
    no network.
    """
    distinct = findings.distinct().orderBy(F.xxhash64("view"))
    rows = [r for secret in (True, False)
            for r in distinct.where(F.col("secret") == secret).limit(size).collect()]
    labels = np.array([r.secret for r in rows], bool)
    if min(labels.sum(), (~labels).sum()) < 10:
        return None
    classes, network = _classes([bytes(r.view) for r in rows]), CharacterNetwork()
    apart = np.arange(len(rows)) % 5 == 0
    network.fit(classes[~apart], labels[~apart])
    network.calibrate(classes[apart], labels[apart], recall)
    return network


def scan_secrets(docs: DataFrame, network: CharacterNetwork | None,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, end exclusive) of all findings.

    They are sorted by start and kind.  Pattern findings always stay; the
    network adds candidates that no pattern touches, as kind ``model``.  A null
    text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def compute(block: Block) -> dict:
        spans, doubtful, views, found = [], [], [], set()
        for i in range(len(block.offsets) - 1):
            text = block.text(i)
            spans.append(pattern_spans(text))
            if shared.value is not None:
                for a, b in candidate_spans(text):
                    if not any(s < b and a < e for s, _, e in spans[i]):
                        for part in overlapping_parts(a, b):
                            doubtful.append((i, a, b))
                            views.append(view(text, *part))
        for at in range(0, len(views), 512):
            likely = shared.value.probability(_classes(views[at:at + 512])) >= shared.value.threshold
            found.update(c for c, secret in zip(doubtful[at:at + 512], likely) if secret)
        for i, a, b in found:
            spans[i].append((a, 3, b))
        points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
        return {"secrets": [[
            {"kind": KINDS[k], "start": int(points[o + a] - points[o]),
             "end": int(points[o + b] - points[o])} for a, k, b in sorted(own)]
            for o, own in zip(block.offsets.tolist(), spans)]}

    return map_texts(docs, compute, "secrets array<struct<kind: string, start: int, end: int>>", keep)


def learn_secrets(docs: DataFrame, key: str = "doc_id") -> CharacterNetwork | None:
    """A network trained on findings labelled in about ``LABELLED_DOCUMENTS`` documents."""
    return fit_network(label_findings(hash_sample(docs.select(key, "text"), LABELLED_DOCUMENTS, key)))


def mask_secrets(docs: DataFrame, network: CharacterNetwork | None, mask: str = "[secret]") -> DataFrame:
    """Documents with every finding in ``text`` replaced by ``mask``; a null text stays null."""
    names = {c: f"__kept_{i}" for i, c in enumerate(docs.columns)}
    plain = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()), "text", F.col("text").alias("__body"))
    found = scan_secrets(plain, network, keep=[*names.values(), "__body"])
    start = F.lit(0)
    state = F.struct(F.lit("").alias("text"), start.alias("at"))
    folded = F.aggregate("secrets", state, lambda done, s: F.struct(
        F.when(s["end"] <= done["at"], done["text"]).otherwise(F.concat(
            done["text"], F.substring(F.col("__body"), done["at"] + 1, F.greatest(
                s["start"] - done["at"], F.lit(0))),
            F.when(s["start"] >= done["at"], F.lit(mask)).otherwise(F.lit("")))).alias("text"),
        F.greatest(s["end"], done["at"]).alias("at")))
    masked = F.when(F.size("secrets") == 0, F.col("__body")).otherwise(F.concat(
        folded["text"], F.substring(F.col("__body"), folded["at"] + 1, F.length("__body"))))
    return found.select(*((masked if c.lower() == "text" else F.col(n)).alias(c) for c, n in names.items()))
