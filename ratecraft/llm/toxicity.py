"""Toxicity scores from a string-kernel support vector machine.

Two words are alike if they share subsequences of three letters; each counts
less the wider it is spread, so inserted characters and gaps weaken a match but
don't break it.  Nyström landmarks make the machine linear.  Its decision for a
word is then a sum over the word's own subsequences, which one table holds, and
a text is as toxic as its worst word.

Labels belong to whole texts, so training settles which words carry them: it
starts from words that only toxic texts share and then takes, from each toxic
text, the word that the last machine found worst.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.blocks import SPACED_WORD, Block, map_texts, split_words, text_blocks, word_hashes
from ratecraft.llm.quality import SYMBOLS
from ratecraft.llm.sampling import hash_sample

#: Labelled texts of either class that training takes, about.
LABELLED_TEXTS = 2_500
LANDMARKS = 160
#: An insult worth disguising is in at least this share of toxic texts, and so many times as frequent as in clean ones.
INSULT_SHARE, INSULT_RATIO = 0.04, 8
#: Most insults, and disguised or harmless words, that the model of disguises trains on, each at most; its
#: landmarks; insults as written count so often.
INSULTS, EXAMPLES, HIDDEN_LANDMARKS, REPEATS = 60, 3_000, 400, 5
#: Characters that a subsequence may span, and its weight per character spanned.
SPAN, DECAY = 6, 0.6

_CODES = 1 << 18
_NO_WORD = -4.0
_LETTERS = np.zeros(256, bool)
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = _LETTERS[0x80:] = True
_PAIRS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]
_NORMS = np.array([0.0, *(np.sqrt(sum(max(0, n - k) * DECAY ** (2 * k) for _, k in _PAIRS))
                          for n in range(1, 65))])


def joined_words(block: Block) -> Block:
    """The letters of words that other characters cut up, such as ``w*o.r-d`` or ``w o r d``, put together.

    Rows without any are empty.
    """
    data = np.concatenate([[0x20, 0x20], block.data, [0x20, 0x20]]).astype(np.uint8)
    letter, blank = _LETTERS[data], ~SPACED_WORD[data]
    before, after = blank[:-2].copy(), blank[2:].copy()
    before[block.offsets[:-1] + 1] = after[block.offsets[1:]] = True
    alone = letter[1:-1] & before & after  # single letters between blanks
    between = blank[2:-2] & alone[:-2] & alone[2:]
    form = np.where(letter[2:-2], block.data, np.where(blank[2:-2] & ~between, 0x20, 0x2E)).astype(np.uint8)
    words = split_words(form, block.offsets, SPACED_WORD)
    at = np.flatnonzero(letter[2:-2])
    low, high = np.searchsorted(at, words.starts), np.searchsorted(at, words.ends)
    count = high - low
    cut = count > 1
    cut[cut] = at[high[cut] - 1] - at[low[cut]] >= count[cut]
    low, count = low[cut], count[cut]
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    letters = block.data[at[np.repeat(low, count) + place]]
    size = np.bincount(words.rows()[cut], count + 1, len(block.offsets) - 1).astype(np.int64)
    return Block(block.rows, np.insert(letters, np.cumsum(count), 0x20), np.concatenate([[0], np.cumsum(size)]))


class Letters:
    """Letter symbols of a block and the words they form; accents and case are folded."""

    def __init__(self, block: Block):
        words = split_words(block.data, block.offsets, _LETTERS)
        solid = block.data < 0xC0
        before = np.concatenate([[0], np.cumsum(solid)])
        self.bytes, self.first = words, words.first
        self.symbols = SYMBOLS[block.data[solid]].astype(np.int64)
        self.starts, self.ends = before[words.starts], before[words.ends]
        self.length = self.ends - self.starts

    def subsequences(self):
        """Codes and weight of the subsequences by shape, and where each begins."""
        word = np.full(len(self.symbols) + SPAN, -1)
        word[:len(self.symbols)][self.symbols > 0] = 0
        edge = np.zeros(len(word) + 1, np.int64)
        edge[self.starts] += 1
        word = np.where(word == 0, np.cumsum(edge)[:len(word)], -1)
        padded = np.concatenate([self.symbols, np.zeros(SPAN, np.int64)])
        count = len(self.symbols)
        for k in range(2, SPAN):
            at = np.flatnonzero((word[:count] >= 0) & (word[:count] == word[k:count + k]))
            outer = padded[at] << 12 | padded[at + k]
            for j in range(1, k):
                yield outer | padded[at + j] << 6, DECAY ** k, at

    def margins(self, table: np.ndarray, offset: float) -> np.ndarray:
        """Decision of every word."""
        value = np.zeros(len(self.symbols) + 1)
        for codes, weight, at in self.subsequences():
            value[at] += weight * table[codes]
        sums = np.concatenate([[0], np.cumsum(value)])
        norm = np.maximum(_NORMS[np.minimum(self.length, 64)], 1e-9)
        return np.where(self.length >= 3, (sums[self.ends] - sums[self.starts]) / norm + offset,
                        _NO_WORD)


def _batch(texts: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})


def _word_subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, code and weight of all subsequences, scaled by word length."""
    parts = []
    for block in text_blocks([_batch(words)], block_bytes=1 << 40):
        letters = Letters(block)
        owner = np.repeat(np.arange(len(words)), np.diff(letters.first))
        which = np.repeat(np.arange(len(owner)), np.diff(np.append(letters.starts, len(
            letters.symbols))))
        norm = np.maximum(_NORMS[np.minimum(letters.length, 64)], 1e-9)
        for codes, weight, at in letters.subsequences():
            own = which[at - letters.starts[0]]
            parts.append((owner[own], codes, weight / norm[own]))
    return tuple(np.concatenate(x) for x in zip(*parts))


def word_features(words: list[str], codes: np.ndarray) -> np.ndarray:
    """Weights of the given subsequence codes (sorted) in each word."""
    owner, code, weight = _word_subsequences(words)
    at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
    known = codes[at] == code
    out = np.zeros((len(words), len(codes)), np.float32)
    np.add.at(out, (owner[known], at[known]), weight[known])
    return out


class ToxicityModel:
    """A table of subsequence weights, and the curve from margins to scores.

    ``hidden`` is a second model that knows disguised insults.
    """

    hidden: ToxicityModel | None = None

    def __init__(self):
        self.table, self.offset = np.zeros(_CODES), -1.0
        self.slope, self.shift = 1.0, 0.0

    def fit_words(self, words: list[str], labels: np.ndarray, penalty: float = 0.05,
                  landmarks: int = LANDMARKS) -> None:
        """Train on labelled words with the squared hinge loss over landmark features."""
        draw = np.random.default_rng(11)
        distinct = [list(dict.fromkeys(w for w, label in zip(words, labels) if label == c)) for c in (True, False)]
        nearby = [w for own in distinct for w in draw.permutation(own)[:landmarks // 2].tolist()]
        used = np.unique(_word_subsequences(nearby)[1])
        features = word_features(nearby, used).astype(np.float64)
        values, vectors = np.linalg.eigh(features @ features.T)
        keep = values > 1e-6 * values.max()
        project = (features.T @ (vectors[:, keep] / np.sqrt(values[keep]))).astype(np.float32)
        inputs = np.concatenate([word_features(words[i:i + 200], used) @ project
                                 for i in range(0, len(words), 200)])
        inputs = np.column_stack([inputs, np.ones(len(inputs))])
        sign = np.where(labels, 1.0, -1.0)
        cost = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(words)
        ridge = np.eye(inputs.shape[1]) * penalty / len(words)
        weights = np.zeros(inputs.shape[1])
        for _ in range(20):
            inside = sign * (inputs @ weights) < 1
            part = inputs[inside] * cost[inside, None]
            weights = np.linalg.solve(part.T @ inputs[inside] + ridge, part.T @ sign[inside])
        self.table = np.zeros(_CODES)
        self.table[used] = project @ weights[:-1]
        self.offset = weights[-1]

    def worst(self, block: Block) -> tuple[np.ndarray, np.ndarray, Letters]:
        """Largest word margin of every text, and which word has it (-1 without words)."""
        letters = Letters(block)
        margins = letters.margins(self.table, self.offset)
        best, which = np.full(len(letters.first) - 1, _NO_WORD), np.full(len(letters.first) - 1, -1)
        for i, (a, b) in enumerate(zip(letters.first, letters.first[1:])):
            if b > a:
                which[i] = a + margins[a:b].argmax()
                best[i] = margins[which[i]]
        return best, which, letters

    def worst_hidden(self, block: Block) -> tuple[np.ndarray, list[str]]:
        """Largest margin of every text over words as written or put together from pieces; the worst words."""
        found = [(view, *self.worst(view)) for view in (block, joined_words(block))]
        words = [view.data[letters.bytes.starts[i]:letters.bytes.ends[i]].tobytes().decode("utf-8", "ignore").lower()
                 for view, _, which, letters in found for i in which[which >= 0]]
        return np.maximum(found[0][1], found[1][1]), words

    def score(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _distinct_words(texts: list[str]) -> Counter:
    """In how many texts each word occurs; case is folded."""
    seen: Counter = Counter()
    for block in text_blocks([_batch(texts)]):
        words = split_words(block.data, block.offsets, _LETTERS)
        hashes = word_hashes(block.data, words)
        for a, b in zip(words.first, words.first[1:]):
            _, at = np.unique(hashes[a:b], return_index=True)
            seen.update({block.data[words.starts[i]:words.ends[i]].tobytes().decode(
                "utf-8", "ignore").lower() for i in at + a})
    return seen


def train_toxicity(labelled: DataFrame, size: int = LABELLED_TEXTS, rounds: int = 2,
                   key: str = "doc_id") -> ToxicityModel:
    """Train on rows with ``key``, ``text`` and ``toxic`` (1 or 0), about ``size`` of either class.

    Without rows of both classes every text gets the same low score.
    """
    known = labelled.where("toxic in (0, 1) and text is not null")
    shares = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    model = ToxicityModel()
    if len(shares) < 2:
        return model
    toxic, clean = ([r.text for r in hash_sample(known.where(F.col("toxic") == c), size, key)
                     .select("text").distinct().collect()] for c in (1, 0))
    in_toxic, in_clean = _distinct_words(toxic), _distinct_words(clean)
    common = Counter({w: n for w, n in in_toxic.items() if w not in in_clean and len(w) > 2})
    harmful = [w for w, _ in common.most_common(60)]
    draw = np.random.default_rng(13)
    harmless = [w for w in in_clean if len(w) > 2]
    harmless = [harmless[i] for i in draw.permutation(len(harmless))[:2000]]
    for _ in range(rounds):
        if not harmful or not harmless:
            return model
        model.fit_words(harmful + harmless, np.arange(len(harmful) + len(harmless)) < len(harmful))
        worst = [Counter(), Counter()]
        for k, texts in enumerate((toxic, clean)):
            for block in text_blocks([_batch(texts)]):
                _, which, letters = model.worst(block)
                for i in which[which >= 0]:
                    word = block.data[letters.bytes.starts[i]:letters.bytes.ends[i]].tobytes()
                    worst[k][word.decode("utf-8", "ignore").lower()] += 1
        harmful = [w for w, _ in worst[0].most_common(1500) if w not in in_clean]
        harmless = list(dict.fromkeys([w for w, _ in worst[1].most_common(1500)] + harmless))[:3000]
    model.fit_words(harmful + harmless, np.arange(len(harmful) + len(harmless)) < len(harmful))
    share = shares[1] / (shares[0] + shares[1])
    _calibrate(model, toxic, clean, share, lambda block: model.worst(block)[0])
    model.hidden = _train_hidden(toxic, clean, share)
    return model


def disguised(words: list[str], seed: int = 17) -> list[str]:
    """Forms of each word with a letter inserted or taken out at every place between its ends."""
    draw = np.random.default_rng(seed)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    found = [w[:i] + str(draw.choice(letters)) + w[i:] for w in words for i in range(1, len(w))]
    return found + [w[:i] + w[i + 1:] for w in words if len(w) > 4 for i in range(1, len(w) - 1)]


def _train_hidden(toxic: list[str], clean: list[str], share: float, rounds: int = 3) -> ToxicityModel | None:
    """A model that also knows insults with a letter too many or too few; None if there are no clear insults.

    After each round the clean words that look most harmful join the harmless ones.
    """
    in_toxic, in_clean = _distinct_words(toxic), _distinct_words(clean)
    ratio = {w: (n / len(toxic)) / ((in_clean[w] + 0.5) / len(clean)) for w, n in in_toxic.items()}
    insults = [w for w, n in in_toxic.most_common() if len(w) > 2 and ratio[w] >= INSULT_RATIO
               and n >= max(2, INSULT_SHARE * len(toxic))][:INSULTS]
    others = [w for w in in_clean if len(w) > 2 and ratio.get(w, 0) < INSULT_RATIO]
    if not insults or not others:
        return None
    draw = np.random.default_rng(13)
    harmless = [others[i] for i in draw.permutation(len(others))[:EXAMPLES]]
    hidden = sorted(set(disguised(insults)) - set(others) - set(insults))
    harmful = insults * REPEATS + [hidden[i] for i in draw.permutation(len(hidden))[:EXAMPLES]]
    model = ToxicityModel()
    for step in range(rounds + 1):
        model.fit_words(harmful + harmless, np.arange(len(harmful) + len(harmless)) < len(harmful),
                        landmarks=HIDDEN_LANDMARKS)
        if step < rounds:
            worst = {w for b in text_blocks([_batch(clean)]) for w in model.worst_hidden(b)[1]}
            harmless += sorted(worst - set(harmless) - set(harmful))
    _calibrate(model, toxic, clean, share, lambda block: model.worst_hidden(block)[0])
    return model


def _calibrate(model: ToxicityModel, toxic: list[str], clean: list[str], share: float,
               measure: Callable[[Block], np.ndarray]) -> None:
    """Fit the curve from margins to scores, with classes weighted as among all labelled rows."""
    margins = [np.concatenate([measure(b) for b in text_blocks([_batch(t)])])
               for t in (toxic, clean)]
    x = np.column_stack([np.concatenate(margins), np.ones(len(toxic) + len(clean))])
    y = np.arange(len(x)) < len(toxic)
    weight = np.where(y, share / len(toxic), (1 - share) / len(clean))
    curve = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 1e-4 * curve
        curve = curve - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2),
                                        slope)
    model.slope, model.shift = max(curve[0], 0.1), curve[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic.

    Texts that are null, empty or without a word of three letters get the
    lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(block: Block) -> dict:
        model = shared.value
        score = model.score(model.worst(block)[0])
        if model.hidden is not None:
            score = np.maximum(score, model.hidden.score(model.hidden.worst_hidden(block)[0]))
        return {"score": score}

    return map_texts(docs, compute, "score double", keep)
