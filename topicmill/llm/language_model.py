"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word after a history is that of its class after the history,
times that of the word within its class. The class follows from the word's first
two letters: beginnings that stand beside the same beginnings share a class. The
class softmax has a row of weights for each feature of the history: the last word,
the last two, and the words one and two places further back. Features are hashed
into a table of fixed size. Within a class each word weighs as often as the training
texts hold it, plus one, and one more outcome stands for all words they do not hold.

1. One pass counts the words of all training texts, and which beginnings are neighbours.
2. In each training round every task updates its own copy of the weights along the
   gradient over all its texts. The copies are averaged, each row by how often a
   task met its feature, and the next round starts from there.
3. One pass scores all texts in sparse batches: only the rows of features that occur
   are read. Counts of the commonest words are broadcast, a number of fixed bound;
   the other words are joined with their counts.

Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.shared import by_size, mix, span_hashes, stage, word_spans

_BEGINNINGS, _CLASSES = 1024, 32
_BITS = 14
_STEP = 16384
_END = np.uint64(0x656E64)
_SALTS = np.array([0x51ED270B, 0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint64)


@dataclass
class Tokens:
    """The tokens of several texts, one after the other, each text closed by an end token."""

    words: np.ndarray
    beginnings: np.ndarray
    sizes: np.ndarray

    def features(self) -> np.ndarray:
        """For each token the weight rows of its history; an end token stands for what precedes a text."""
        last, second, third = (np.r_[np.full(k, _END), self.words][: len(self.words)] for k in (1, 2, 3))
        first = np.cumsum(self.sizes) - self.sizes
        for at, back in ((0, (second, third)), (1, (second, third)), (2, (third,))):
            for words in back:
                words[(first + at)[self.sizes > at]] = _END
        keys = np.stack([last, last * np.uint64(31) + second, second, third])
        return (mix(keys * np.uint64(2) + _SALTS[:, None]) >> np.uint64(64 - _BITS)).astype(np.uint16)


def tokens(texts: list[bytes | None]) -> Tokens:
    """Lower-cased (A-Z) words between ASCII white space, and an end token after each text."""
    raw = b"\n".join([x or b"" for x in texts]).lower()
    starts, ends = word_spans(raw)
    upto = np.searchsorted(starts, np.cumsum([len(x or b"") + 1 for x in texts]))
    data = np.frombuffer(raw + b" ", np.uint8).astype(np.int64)
    beginnings = (data[starts] * 31 + data[starts + 1] * 7) % (_BEGINNINGS - 1) + 1
    return Tokens(np.insert(span_hashes(raw, starts, ends), upto, _END), np.insert(beginnings, upto, 0), np.diff(upto, prepend=0) + 1)


def group_beginnings(pairs: np.ndarray, dimensions: int = 8, rounds: int = 30) -> np.ndarray:
    """The class of each beginning, from how often each stands before each other one.

    Beginnings become the leading eigenvectors of their scaled neighbour counts and are
    grouped by k-means that weighs them by frequency. Class 0 is the end token alone.
    """
    both = (pairs + pairs.T).astype(float)
    both[0], both[:, 0] = 0, 0
    often = both.sum(axis=1)
    scale = 1 / np.sqrt(often + 1)
    _, vectors = np.linalg.eigh(both * scale[:, None] * scale)
    places = vectors[:, ::-1][:, 1 : 1 + dimensions] * scale[:, None] * math.sqrt(often.sum() + 1)
    order = np.argsort(-often, kind="stable")
    centres = places[order[: _CLASSES - 1]].copy()
    for _ in range(rounds):
        classes = np.square(places[:, None] - centres).sum(axis=2).argmin(axis=1)
        for k in range(len(centres)):
            own = classes == k
            if often[own].sum():
                centres[k] = np.average(places[own], axis=0, weights=often[own])
    return np.r_[0, classes[1:] + 1]


def class_chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The probability of each class after each history."""
    chances = weights.take(features[0], axis=0)
    for own in features[1:]:
        chances += weights.take(own, axis=0)
    chances -= chances.max(axis=1, keepdims=True)
    np.exp(chances, out=chances)
    chances /= chances @ np.ones((_CLASSES, 1), np.float32)
    return chances


def update(weights: np.ndarray, seen: np.ndarray, moved: np.ndarray, features: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """One gradient step on a batch of tokens, smaller for features whose rows have moved much."""
    slope = class_chances(weights, features)
    slope[np.arange(len(classes)), classes] -= 1
    flat = features.ravel()
    count = np.bincount(flat, minlength=len(weights))
    rows = np.flatnonzero(count)
    # One sum for each class is faster than sorting the rows of slopes by feature.
    total = np.stack([np.bincount(flat, np.tile(own, len(features)), len(weights))[rows] for own in np.ascontiguousarray(slope.T)], axis=1)
    seen += count
    moved[rows] += np.square(total).mean(axis=1)
    weights[rows] -= rate * total / np.sqrt(moved[rows] + 1e-6)[:, None]


@dataclass
class LanguageModel:
    """What the training texts taught: word counts as a table, and arrays of fixed size for the tasks."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    common: np.ndarray
    common_counts: np.ndarray
    classes: np.ndarray
    class_sizes: np.ndarray
    weights: np.ndarray


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(word, beginning, n)`` of each distinct word; with beginning -1, pairs of neighbouring beginnings."""
    for batch in by_size(batches, 0, 1 << 25):
        found = tokens(batch.column(0).to_pylist())
        words, at, n = np.unique(found.words, return_index=True, return_counts=True)
        pairs, times = np.unique(found.beginnings[:-1] * _BEGINNINGS + found.beginnings[1:], return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[words.view(np.int64), pairs]), pa.array(np.r_[found.beginnings[at], np.full(len(pairs), -1)].astype(np.int32)), pa.array(np.r_[n, times])],
            ["word", "beginning", "n"],
        )


def _commonest(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` of the words with the largest counts, in order of their hash, and their counts."""
    level = F.floor(F.log2("n") * 16)
    levels = sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True)
    upto = np.cumsum([x["count"] for x in levels])
    fit = int(np.searchsorted(upto, most, side="right"))
    least = levels[fit - 1]["level"] if fit else math.inf
    found = words.where(level >= F.lit(least)).select("word", "n").toArrow()
    keys, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def _trained(texts: DataFrame, classes: np.ndarray, rate: float, rounds: int) -> np.ndarray:
    """The class weights after ``rounds`` passes over ``texts(text)``."""
    rows, block = 1 << _BITS, 1 << (_BITS - 6)
    weights = np.zeros((rows, _CLASSES), np.float32)
    for _ in range(rounds):
        start = texts.sparkSession.sparkContext.broadcast(weights)

        def learn_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen, moved, step = start.value.copy(), np.zeros(rows), np.zeros(rows, np.float32), 256
            for batch in by_size(batches, 0):
                found = tokens(batch.column(0).to_pylist())
                features, wanted = found.features(), classes[found.beginnings]
                at = 0
                while at < len(wanted):
                    update(own, seen, moved, features[:, at : at + step], wanted[at : at + step], rate)
                    at, step = at + step, min(_STEP, step + step // 16)  # small steps first, so that short corpora teach enough
            if seen.any():
                own *= seen[:, None]
                parts = [(i, seen[i : i + block].tobytes(), own[i : i + block].astype(np.float32).tobytes()) for i in range(0, rows, block)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*parts)], ["block", "seen", "weights"])

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list[np.ndarray]] = {}
            for batch in batches:
                for i, seen, own in zip(*(x.to_pylist() for x in batch.columns)):
                    total = sums.setdefault(i, [np.zeros(block), np.zeros(block * _CLASSES)])
                    total[0] += np.frombuffer(seen)
                    total[1] += np.frombuffer(own, np.float32)
            for i, (seen, own) in sums.items():
                mean = own.reshape(block, -1) / np.maximum(seen, 1)[:, None]
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([mean.astype(np.float32).tobytes()])], ["block", "weights"])

        shards = texts.mapInArrow(learn_shard, "block long, seen binary, weights binary")
        for i, own in shards.repartition(8, "block").mapInArrow(add_up, "block long, weights binary").collect():
            weights[i : i + block] = np.frombuffer(own, np.float32).reshape(block, -1)
    return weights


def learn(docs: DataFrame, common: int = 1 << 18, shard_tokens: int = 1 << 22, rate: float = 0.15, rounds: int = 1) -> LanguageModel:
    """The model of all texts of ``docs(text)``; a null text is empty.

    ``common`` bounds the words that are broadcast with their counts. Small inputs are
    trained in fewer tasks, so that each sees about ``shard_tokens`` tokens. Without
    texts every class is equally likely and every word unknown.
    """
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(_count_rows, "word long, beginning int, n long")
    counts = stage(counted.groupBy("word", "beginning").agg(F.sum("n").alias("n")))
    words = counts.where("beginning >= 0")
    by_beginning = words.groupBy("beginning").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()
    pairs = np.zeros(_BEGINNINGS**2)
    found = counts.where("beginning < 0").select("word", "n").toArrow()
    pairs[found["word"].to_numpy()] = found["n"].to_numpy()
    classes = group_beginnings(pairs.reshape(_BEGINNINGS, -1))
    sizes = np.ones(_CLASSES)
    for beginning, n, distinct in by_beginning:
        sizes[classes[beginning]] += n + distinct
    n_tokens = sum(x["n"] for x in by_beginning)
    weights = _trained(texts.coalesce(max(1, n_tokens // shard_tokens)), classes, rate, rounds)
    return LanguageModel(words.select("word", "n"), n_tokens, sum(x["distinct"] for x in by_beginning), *_commonest(words, common), classes, sizes, weights)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for every row of ``docs(doc_id, text)``.

    ``score`` is the log10-probability of the text's tokens; ``base_score`` is that of
    word counts alone, each raised by one. A null or empty text is just its end token.
    Repeated rows are scored alike.
    """
    arrays = model.common, np.log10(model.common_counts + 1.0), model.classes, np.log10(model.class_sizes), model.weights
    shared = docs.sparkSession.sparkContext.broadcast(arrays)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, logs, classes, sizes, weights = shared.value
        for batch in by_size(batches, 1):
            found = tokens(batch.column(1).to_pylist())
            features, wanted = found.features(), classes[found.beginnings]
            chance = -sizes[wanted]
            for at in range(0, len(wanted), _STEP):
                own = wanted[at : at + _STEP]
                chances = class_chances(weights, features[:, at : at + _STEP])[np.arange(len(own)), own]
                chance[at : at + _STEP] += np.log10(np.maximum(chances, 1e-30))
            place = np.searchsorted(common, found.words)
            place[place == len(common)] = 0
            known = common[place] == found.words if len(common) else np.zeros(len(place), bool)
            first = np.cumsum(found.sizes) - found.sizes
            held = np.zeros(len(known))
            held[known] = logs[place[known]]
            rare = np.flatnonzero(~known)
            of = np.repeat(np.arange(len(first)), found.sizes)[rare]
            order = np.lexsort((found.words[rare], of))
            of, words = of[order], found.words[rare][order]
            new = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (words[1:] != words[:-1])][: len(of)])
            offsets = pa.array(np.searchsorted(of[new], np.arange(len(first) + 1)).astype(np.int32))
            columns = [
                batch.column(0), pa.array(found.sizes.astype(np.int64)), pa.array(np.add.reduceat(known.astype(np.int64), first)),
                pa.array(np.add.reduceat(held, first)), pa.array(np.add.reduceat(chance, first)),
                pa.ListArray.from_arrays(offsets, pa.array(words[new].view(np.int64))), pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.r_[new, len(of)]))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_common", "held", "chance", "words", "times"])

    schema = "doc_id long, n_tokens long, n_common long, held double, chance double, words array<long>, times array<long>"
    scored = stage(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("x")).select("row", "x.words", "x.times")
    found = rare.join(model.counts, rare["words"] == model.counts["word"]).groupBy("row")
    found = found.agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare"))

    def plus(own: str, more: str) -> Column:
        return F.col(own) + F.coalesce(F.col(more), F.lit(0))

    base = plus("held", "rare") - F.col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1)
    return scored.drop("words", "times").join(found, "row", "left").select(
        "doc_id", "n_tokens", plus("n_common", "n_rare").alias("n_known"), base.alias("base_score"), (plus("held", "rare") + F.col("chance")).alias("score")
    )
