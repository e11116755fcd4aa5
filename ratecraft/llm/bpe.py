"""Byte-pair encoding by backtracking over longest token matches, and its reverse.

A token pair is compatible if merging its joined bytes gives back those two
tokens; a token sequence of compatible neighbours is then exactly what the
merge rules produce.  The encoder follows the goto table of an Aho-Corasick
automaton to the longest token at each position, shortens it while it doesn't
fit its left neighbour, and steps back where nothing fits.  A position is given
up at most once, so the work is linear.  All distinct pieces of a block of
texts are encoded side by side.  Decoding copies bytes by a table of offsets.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ratecraft.llm.blocks import (Block, SortedTable, Words, map_texts, mix, text_blocks,
                                  word_hashes)

_GAP, _LETTER, _NUMBER, _MARK = range(4)
_NONE = np.int64(1 << 40)


def _byte_characters() -> dict[str, int]:
    """The printable characters that vocabulary files write for the 256 bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def character_kinds() -> np.ndarray:
    """Gap, letter, number or mark for every code point, by Unicode properties."""
    kinds = np.full(0x110000, _MARK, np.uint8)
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    text = "".join(map(chr, points))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_GAP, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, text):
            kinds[points[found.start()]:points[found.end() - 1] + 1] = kind
    return kinds


class BytePairVocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file (``tokenizers`` JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        unit = _byte_characters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        words = {i: bytes(unit[c] for c in token) for token, i in vocab.items()}
        words |= {i: token for token, i in self.special.items()}
        size = max(words) + 1
        self.length = np.array([len(words.get(i, b"")) for i in range(size)], np.int64)
        self.offset = np.concatenate([[0], np.cumsum(self.length)])
        self.bytes = np.frombuffer(b"".join(words.get(i, b"") for i in range(size)), np.uint8)
        self._read_merges(spec["model"]["merges"], vocab, size)
        self._build_trie({words[i]: i for i in vocab.values()}, size)

    def _read_merges(self, merges: list, vocab: dict[str, int], size: int) -> None:
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros((2, size), np.int64)
        pairs = np.zeros(len(merges), np.uint64)
        for rank, merge in enumerate(merges):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            token = vocab[a + b]
            self.rank[token], self.left[token], self.right[token] = rank, vocab[a], vocab[b]
            pairs[rank] = vocab[a] << 32 | vocab[b]
        keys = mix(pairs)
        by = np.argsort(keys)
        self.pairs, self.pair_rank = SortedTable(keys[by]), np.append(by, _NONE)

    def _build_trie(self, tokens: dict[bytes, int], size: int) -> None:
        """Goto table of the token trie, and each token's longest proper prefix token."""
        nodes, edges, ends = {b"": 0}, [], [-1]
        self.shorter = np.full(size, -1, np.int64)
        for token in sorted(tokens):
            longest = -1
            for n in range(1, len(token) + 1):
                part = token[:n]
                if part not in nodes:
                    edges.append((nodes[part[:-1]] << 8 | part[-1], len(nodes)))
                    nodes[part] = len(nodes)
                    ends.append(tokens.get(part, -1))
                if n < len(token) and ends[nodes[part]] >= 0:
                    longest = ends[nodes[part]]
            self.shorter[tokens[token]] = longest
        keys = mix(np.array([k for k, _ in edges], np.uint64) + np.uint64(1))
        by = np.argsort(keys)
        self.gotos = SortedTable(keys[by])
        self.target = np.append(np.array([t for _, t in edges])[by], -1)
        self.token_at = np.array(ends)

    def longest(self, data: np.ndarray, at: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The longest token that starts at each position and ends by its stop."""
        found, node = np.full(len(at), -1), np.zeros(len(at), np.int64)
        live, reach = np.arange(len(at)), at.copy()
        while len(live):
            key = mix((node[live] << 8 | data[reach[live]]).astype(np.uint64) + np.uint64(1))
            to = self.target[self.gotos.find(key)]
            live, to = live[to >= 0], to[to >= 0]
            node[live] = to
            token = self.token_at[to]
            found[live[token >= 0]] = token[token >= 0]
            reach[live] += 1
            live = live[reach[live] < stop[live]]
        return found

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbours as they are.

        Undoes the merges of both tokens at their border, latest first; the
        pair is broken if the pieces at the border had an earlier merge.
        """
        fits = np.ones(len(left), bool)
        live, limit = np.arange(len(left)), np.full(len(left), _NONE)
        while len(live):
            merge = self.pair_rank[self.pairs.find(
                mix(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)))]
            broken = merge < limit
            fits[live[broken]] = False
            a, b = self.rank[left], self.rank[right]
            on = ~broken & ((a >= 0) | (b >= 0))
            live, left, right, a, b = live[on], left[on], right[on], a[on], b[on]
            later = a > b
            limit = np.where(later, a, b + 1)
            left, right = np.where(later, self.right[left], left), \
                np.where(later, right, self.left[right])
        return fits

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray,
                      ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces in a row, and how many each piece has; pieces don't touch."""
        before = np.full(len(data) + 1, -1, np.int64)  # the token that ends at a position
        given_up = np.zeros(len(data) + 1, bool)
        live, at = np.arange(len(starts)), starts.copy()
        token = self.longest(data, starts, ends)
        while len(live):
            begin, end = at[live], at[live] + self.length[token]
            last = before[begin]
            first = begin == starts[live]
            fits = ~given_up[end]
            check = np.flatnonzero(fits & ~first)
            fits[check] = self.compatible(last[check], token[check])
            shorter = np.where(fits, -1, self.shorter[token])
            back = ~fits & (shorter < 0)
            given_up[begin[back]] = True
            before[end[fits]] = token[fits]
            at[live] = np.where(fits, end, np.where(back, begin - self.length[last], begin))
            token = np.where(back, last, shorter)
            more = fits & (end < ends[live])
            token[more] = self.longest(data, end[more], ends[live[more]])
            on = ~fits | more
            live, token = live[on], token[on]
        kept = np.zeros(len(data) + 1, bool)
        live, at = np.arange(len(starts)), ends.copy()
        while len(live):
            kept[at[live]] = True
            at[live] -= self.length[before[at[live]]]
            live = live[at[live] > starts[live]]
        places = np.flatnonzero(kept)
        return before[places], np.searchsorted(places, ends, "right") - np.searchsorted(
            places, starts, "right")

    def _special_spans(self, block: Block) -> np.ndarray:
        """Byte bounds of the special tokens written inside texts, one row each."""
        spans, body = [], block.data.tobytes()
        for token in self.special:
            at = body.find(token)
            while at >= 0:
                inside = at + len(token) <= block.offsets[np.searchsorted(
                    block.offsets, at, "right")]
                if inside:
                    spans.append((at, at + len(token)))
                at = body.find(token, at + (len(token) if inside else 1))
        return np.array(spans, np.int64).reshape(-1, 2)

    def pieces(self, block: Block, kinds: np.ndarray) -> np.ndarray:
        """First bytes of the pieces that are encoded on their own.

        A piece is a run of letters, of numbers or of marks with the space
        before it, a run of gaps without the one before a word, or an English
        contraction such as ``'ll``.
        """
        if not len(block.data):
            return np.zeros(0, np.int64)
        special = self._special_spans(block)
        cuts = np.concatenate([block.offsets, special.ravel()])
        lead = np.flatnonzero((block.data & 0xC0) != 0x80)
        point = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        fresh = np.zeros(len(point) + 4, bool)
        fresh[np.searchsorted(lead, cuts)] = True
        fresh[len(point):] = True
        point = np.append(point, np.zeros(4, np.uint32))
        kind = np.append(kinds[point[:-4]], np.full(4, _GAP, np.uint8))
        start = fresh.copy()
        start[1:] |= kind[1:] != kind[:-1]
        run = start.copy()
        joined = np.zeros(len(start), bool)
        word_next = np.flatnonzero(run[1:] & ~fresh[1:] & (kind[:-1] == _GAP))
        start[word_next] = True
        joined[word_next[point[word_next] == 0x20] + 1] = True
        start &= ~joined
        self._contractions(point, kind, fresh, start, run)
        for at, stop in np.searchsorted(lead, special):
            start[at + 1:stop] = False
        return lead[np.flatnonzero(start[:len(lead)])]

    @staticmethod
    def _contractions(point, kind, fresh, start, run) -> None:
        at = np.flatnonzero((point == 0x27) & start & run)
        at = at[(at < len(point) - 4)]
        at = at[~fresh[at + 1] & (kind[at + 1] == _LETTER)]
        one, two = point[at + 1], np.where(fresh[at + 2], 0, point[at + 2])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(at), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        for found, size in ((at[short], 2), (at[long], 3)):
            start[found + 1] = False
            rest = found + size
            start[rest[~fresh[rest] & (kind[rest] == _LETTER)]] = True

    def encode_block(self, block: Block, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a block's texts in a row, and the index of each text's first one."""
        starts = self.pieces(block, kinds)
        ends = np.append(starts[1:], len(block.data))
        _, sample, piece = np.unique(word_hashes(block.data, Words(starts, ends, starts)),
                                     return_index=True, return_inverse=True)
        size = ends[sample] - starts[sample]
        own = np.concatenate([[0], np.cumsum(size + 1)])
        index = np.arange(own[-1]) - np.repeat(own[:-1] - starts[sample], size + 1)
        data = np.append(block.data, np.uint8(0))[index]
        special = {k: i for token, i in self.special.items() for k in np.flatnonzero(
            size == len(token)) if data[own[k]:own[k] + len(token)].tobytes() == token}
        tokens, counts = self.encode_pieces(data, own[:-1], own[:-1] + size)
        if special:
            lists = np.split(tokens, np.cumsum(counts)[:-1])
            for k, i in special.items():
                lists[k] = np.array([i])
            tokens, counts = np.concatenate(lists), np.array([len(x) for x in lists])
        first = np.concatenate([[0], np.cumsum(counts)])
        total = np.concatenate([[0], np.cumsum(counts[piece])])
        ids = tokens[np.arange(total[-1]) - np.repeat(total[:-1] - first[piece], counts[piece])] \
            if len(tokens) else np.zeros(0, np.int64)
        return ids.astype("<u4"), total[np.searchsorted(starts, block.offsets)]

    def decode_ids(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of a sequence of token ids."""
        size = self.length[ids]
        end = np.cumsum(size)
        return self.bytes[np.arange(end[-1] if len(end) else 0)
                          + np.repeat(self.offset[ids] - end + size, size)]


def vocabulary(path: str | None = None) -> BytePairVocabulary:
    """Read a vocabulary file, by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    return BytePairVocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"],
                                                   "byte_bpe_50k.json"))


def encode_texts(docs: DataFrame, vocab: BytePairVocabulary,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the text's token ids as little-endian unsigned 32-bit integers, and ``n_tokens``.

    A null text is empty and has no tokens.  Strings of special tokens inside
    a text become those tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocab)
    kinds: list[np.ndarray] = []

    def compute(block: Block) -> dict:
        if not kinds:
            kinds.append(character_kinds())
        ids, first = shared.value.encode_block(block, kinds[0])
        packed = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(first) - 1,
            [None, pa.py_buffer((first * 4).astype(np.int64)), pa.py_buffer(ids)])
        return {"ids": packed, "n_tokens": np.diff(first)}

    return map_texts(docs, compute, "ids binary, n_tokens long", keep)


def decode_texts(encoded: DataFrame, vocab: BytePairVocabulary) -> DataFrame:
    """Replace ``ids`` by the text they stand for, as ``decoded``; null ids give an empty text.

    Bytes that aren't UTF-8, as in a sequence cut inside a character, become
    replacement characters.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocab)
    kept = [c for c in encoded.columns if c not in ("ids", "decoded")]

    def run(batches):
        for batch in batches:
            for at in range(0, max(batch.num_rows, 1), 256):
                rows = batch.slice(at, 256)
                texts = [shared.value.decode_ids(np.frombuffer(x or b"", "<u4")).tobytes()
                         .decode("utf-8", "replace")
                         for x in rows.column(len(kept)).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:len(kept)], pa.array(texts, pa.string())],
                    names=[*kept, "decoded"])

    source = encoded.select(*kept, "ids")
    schema = source.drop("ids").schema.add("decoded", "string")
    return source.mapInArrow(run, schema)


def encode_text(vocab: BytePairVocabulary, text: str) -> list[int]:
    """Token ids of one text."""
    batch = pa.RecordBatch.from_pydict({"text": [text]})
    return [int(i) for block in text_blocks([batch])
            for i in vocab.encode_block(block, character_kinds())[0]]
