"""Benchmark decontamination by CGK embedding and bit-sampling LSH.

A benchmark item leaks into a document when some window of the document is
within a given edit distance of it, counted in words. The CGK random walk reads
a word sequence and copies the word it stands on at each step; a random bit of
that word and step decides whether it moves on. Sequences at a small edit
distance then agree at most steps, so edit distance becomes Hamming distance.
Bit sampling hashes the words seen at a few random steps; windows and items
that share one of many such samples are compared exactly.

The items are a stated query set: they are gathered in blocks of bounded size,
and all documents stream past each block, whole and without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.shared import mix, span_hashes, window_hashes, word_spans

_PUNCTUATION = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
#: Characters of scripts without spaces between words, in UTF-8: Thai, Lao, Myanmar, Khmer, Japanese and Chinese.
_UNSPACED = re.compile(
    rb"\xe0[\xb8-\xbb].|\xe1(?:[\x80\x81\x9e\x9f].|\x82[\x80-\x9f])|\xe3[\x81-\x83\x90-\xbf].|[\xe4-\xe9]..|\xef[\xa4-\xab].|\xf0[\xa0-\xb3]..", re.DOTALL
)
_SEEN = 1 << 22
#: Share of the items within the edit distance that a search is to find, and steps sampled for each table.
RECALL, _SAMPLES = 0.999, 2
_ODD = 0x9E3779B97F4A7C15


def _hashes(raw: bytes) -> np.ndarray:
    """Hashes of a text's words without letter case, in any script, and without ASCII punctuation.

    Where a script has no spaces between words, each character is one.
    """
    plain = (raw.lower() if raw.isascii() else raw.decode("utf-8", "replace").casefold().encode()).translate(_PUNCTUATION)
    if not plain.isascii():
        plain = _UNSPACED.sub(rb" \g<0> ", plain)
    return span_hashes(plain, *word_spans(plain))


def _triples(words: np.ndarray) -> np.ndarray:
    return (window_hashes(words, 3) & np.uint64(_SEEN - 1)).astype(np.int64)


def _sums(hits: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(hits, dtype=np.int64)]


def closest_end(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edit distance between ``item`` and a part of ``text`` that starts anywhere, and where that part ends.

    Myers' bit-vector algorithm: one step for each word of the text.
    """
    at: dict[int, int] = defaultdict(int)
    for i, w in enumerate(item.tolist()):
        at[w] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score, best = full, 0, len(item), (len(item), 0)
    for j, w in enumerate(text.tolist()):
        match = at.get(w, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, less = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(right & top) - bool(less & top)
        right, less = (right << 1) & full, (less << 1) & full
        up, down = less | (full & ~(diagonal | right)), right & diagonal
        if score < best[0]:
            best = score, j + 1
    return best


def tables_for(share: float, recall: float = RECALL) -> int:
    """How many tables find ``recall`` of the items at an edit distance of ``share``.

    A sampled step still agrees with a chance of ``1 - 1.5 * share`` or more, a
    cautious fit to searches with known edits. There are never under 16 tables.
    """
    hit = max(0.1, 1 - 1.5 * share) ** _SAMPLES
    return max(16, math.ceil(math.log(1 - recall) / math.log(1 - hit)))


class ItemIndex:
    """LSH tables of one block of items, keyed by item length and sampled words.

    Items are known by their place in the block, as their ids can repeat or be null.
    """

    def __init__(self, items: list[tuple[int | None, bytes]], share: float, min_words: int, tables: int | None = None, samples: int = _SAMPLES, seed: int = 7):
        tables = tables or tables_for(share)
        self.ids = [item_id for item_id, _ in items]
        hashed = [_hashes(raw) for _, raw in items]
        self.words = {i: w for i, w in enumerate(hashed) if len(w) >= min_words}
        #: Shorter items by length and the hash of all their words.
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, w in enumerate(hashed):
            if 0 < len(w) < min_words:
                self.short[len(w)][int(window_hashes(w, len(w))[0])].append(i)
        self.short_hashes = {n: np.array(list(own), np.uint64) for n, own in self.short.items()}
        self.edits = {i: int(share * len(w) + 1e-9) for i, w in self.words.items()}
        self.by_length: dict[int, list[int]] = defaultdict(list)
        for i, w in self.words.items():
            self.by_length[len(w)].append(i)
        #: Bit ``n % 64`` of a word triple's entry: an item of n words may hold it.
        self.seen = np.zeros(_SEEN, np.uint64)
        for n, own in self.by_length.items():
            for i in own:
                self.seen[_triples(self.words[i])] |= np.uint64(1 << n % 64)
        #: Of an item's word triples, each edit changes three at most; a close window holds the rest.
        self.least = {n: max(0, n - 2 - 3 * int(share * n + 1e-9)) for n in self.by_length}
        random = np.random.default_rng(seed)
        self.salts = random.integers(1, 1 << 63, (tables, 1), dtype=np.uint64)
        self.sampled = {n: np.zeros((2 * n, tables, 1), bool) for n in self.by_length}
        for n, sampled in self.sampled.items():
            for t in range(tables):
                sampled[random.choice(2 * n, samples, replace=False), t] = True
        self.tables: dict[int, list[dict[int, list[int]]]] = {}
        for n, own in self.by_length.items():
            found = self.tables[n] = [defaultdict(list) for _ in range(tables)]
            for i in own:
                for table, key in zip(found, self.keys(self.words[i], np.zeros(1, np.int64), n)[:, 0].tolist()):
                    table[key].append(i)

    def keys(self, words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
        """For each table and window start, the hash of the words seen at the sampled steps of the walk."""
        padded = np.r_[words, np.zeros(3 * n + 1, np.uint64)]
        at = np.repeat(starts[None, :], len(self.salts), axis=0)
        end, key = starts + n, np.repeat(self.salts, len(starts), axis=1)
        for step, sampled in enumerate(self.sampled[n]):
            word = np.where(at < end, padded[at], np.uint64(0))
            if sampled.any():
                key = np.where(sampled, mix(key ^ word), key)
            at += (((word ^ self.salts) * np.uint64(_ODD + 2 * step)) >> np.uint64(63)).astype(np.int64)
        return key

    def leaks(self, raw: bytes) -> list[tuple[int | None, int, int, int]]:
        """``(item id, end word, words in item, edits)`` of the items that ``raw`` holds, each at its closest place."""
        if not self.least or len(raw) < min(self.least.values()):
            return []
        words = _hashes(raw)
        triples = _triples(words)
        lengths = self.seen[triples]
        known = np.flatnonzero(lengths)
        if len(known) < min(self.least.values()):
            return []
        lengths = lengths[known]
        found: dict[int, set[int]] = defaultdict(set)
        for n, least in self.least.items():
            own = known[lengths >> np.uint64(n % 64) & np.uint64(1) > 0]
            if len(own) < least:
                continue
            hits = _sums(np.bincount(own, minlength=len(triples)))
            starts = np.arange(max(1, len(words) - n + self.edits[self.by_length[n][0]] + 1))
            ends = np.minimum(starts + n - 2, len(hits) - 1)
            starts = starts[hits[ends] - hits[np.minimum(starts, len(hits) - 1)] >= least]
            if len(starts):
                for table, row in zip(self.tables[n], self.keys(words, starts, n)):
                    for s, key in zip(starts.tolist(), row.tolist()):
                        for i in table.get(key, ()):
                            found[i].add(s)
        out = []
        for i, starts in found.items():
            n, best = len(self.words[i]), (len(words) + 1, 0)
            for s in sorted(starts):
                low = max(0, s - self.edits[i])
                edits, end = closest_end(self.words[i], words[low : s + n + self.edits[i]])
                best = min(best, (edits, low + end))
                if not best[0]:
                    break
            if best[0] <= self.edits[i]:
                out.append((self.ids[i], best[1], n, best[0]))
        return out

    def short_leaks(self, raw: bytes) -> list[tuple[int | None, int, int, int]]:
        """As ``leaks``, for the items too short for it: each at the first place where ``raw`` holds all its words in order."""
        words = _hashes(raw) if self.short else ()
        out = []
        for n, own in self.short.items():
            windows = window_hashes(words, n) if len(words) >= n else np.empty(0, np.uint64)
            places = np.flatnonzero(np.isin(windows, self.short_hashes[n]))
            hashes, first = np.unique(windows[places], return_index=True)
            out += [(self.ids[i], int(places[at]) + n, n, 0) for h, at in zip(hashes.tolist(), first) for i in own[h]]
        return out


def _blocks(benchmark: DataFrame, block_items: int) -> Iterator[list[tuple[int | None, bytes]]]:
    """The benchmark's items in blocks of about ``block_items``, gathered one at a time."""
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    blocks = max(1, -(-items.count() // block_items))
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").toArrow().to_pydict()
        yield list(zip(own["item_id"], own["text"]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.2, min_words: int = 8, block_items: int = 20_000) -> DataFrame:
    """``(doc_id, item_id, end_word, item_words, edits)``: every item found in a row of ``docs(doc_id, text)``.

    An item of n words is found where a part of the text is within
    ``share * n`` word edits of it (letter case and ASCII punctuation do not
    count). Items under ``min_words`` words are found where the text holds them
    exactly. Null texts and items without a word match nothing. Repeated rows of either table are each reported,
    as are items that share an id or have none; documents with
    no item have no row. ``block_items`` bounds what is held in memory.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    names = ["doc_id", "item_id", "end_word", "item_words", "edits"]

    def search(block: list[tuple[int | None, bytes]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block, share, min_words)
            for batch in batches:
                rows = [(key, *leak) for key, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if raw for leak in index.leaks(raw) + index.short_leaks(raw)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in list(zip(*rows)) or [[]] * 5], names)

        return run

    parts = [source.mapInArrow(search(block), ", ".join(f"{x} long" for x in names)) for block in _blocks(benchmark, block_items)]
    return reduce(DataFrame.unionAll, parts)


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.2, min_words: int = 8, block_items: int = 20_000) -> DataFrame:
    """The rows of ``docs(text, ...)`` in which ``find_leaks`` finds no item of ``min_words`` or more, with all their columns.

    Shorter items stand in many texts by chance, so they drop none.
    """
    at = docs.columns.index("text")

    def clean(block: list[tuple[int | None, bytes]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block, share, min_words)
            for batch in batches:
                yield batch.filter(pa.array([not (text and index.leaks(text.encode())) for text in batch.column(at).to_pylist()], pa.bool_()))

        return run

    return reduce(lambda left, block: left.mapInArrow(clean(block), docs.schema), _blocks(benchmark, block_items), docs)
