"""Importance resampling of documents towards a target distribution of n-grams.

N-grams fall into hashed buckets. A bucket's gain is the logarithm of how much commoner it
is in the target texts than in all documents. A document's weight is the mean gain of its
n-grams; Gumbel noise from a hash of its id is added, and drawing the highest sums
samples without replacement in proportion to the weights.

Tasks intern the n-grams of each batch in an open-addressed table: an XXH64 key leads to a slot,
the bytes are compared there, and a slot holds the n-gram's bucket and count. Each
distinct n-gram is hashed to its bucket once, and occurrences gather the gains of their slots.

Ranks need no global sort: scores are whole numbers in a narrow range, so the number of
documents above each score is a small table, and ties are ordered score by score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.shared import by_size, stage

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass
class Interned:
    """The n-grams of a batch: one slot for each distinct one, and each occurrence's slot."""

    buckets: np.ndarray
    counts: np.ndarray
    slots: np.ndarray


def intern(grams: list[bytes], buckets: int) -> Interned:
    """Enter ``grams`` in a table with at least twice as many slots, probing one slot further while another n-gram is there."""
    size = 1 << max(4, (2 * len(grams)).bit_length())
    held = np.full(size, -1, np.int64)
    keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
    texts = np.empty(len(grams), object)
    texts[:] = grams
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    left = np.arange(len(grams))
    while len(left):
        at = slots[left]
        free = held[at] < 0
        held[at[free]] = left[free]
        there = held[at]
        same = keys[there] == keys[left]
        same[same] = texts[there[same]] == texts[left[same]]
        left = left[~same]
        slots[left] = (slots[left] + 1) & (size - 1)
    used = np.flatnonzero(held >= 0)
    bucket = np.zeros(size, np.int64)
    bucket[used] = np.fromiter((zlib.crc32(grams[i]) % buckets for i in held[used].tolist()), np.int64, len(used))
    return Interned(bucket, np.bincount(slots, minlength=size), slots)


def ngrams(raw: bytes | None, longest: int) -> tuple[list[bytes], int]:
    """All runs of 1 to ``longest`` words of a text, lower-cased from A to Z, and its number of words."""
    words = _WORD.findall((raw or b"").lower())
    return words + [b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)], len(words)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many n-grams of all ``texts(text)`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in by_size(batches, 0):
            own = intern([x for raw in batch.column(0).to_pylist() for x in ngrams(raw, longest)[0]], buckets)
            total += np.bincount(own.buckets, own.counts, buckets).astype(np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for at, n in texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[at] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target to its share in the source, all counts raised by one."""
    n = float(len(source))
    return np.floor(1000 * np.log((target + 1.0) * (source.sum() + n) / ((source + 1.0) * (target.sum() + n)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` for every row of ``docs(doc_id, text)``."""

    def weigh_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            found = [ngrams(raw, longest) for raw in batch.column(1).to_pylist()]
            own = intern([x for grams, _ in found for x in grams], len(gains))
            n = np.array([len(grams) for grams, _ in found])
            total = np.r_[0, np.cumsum(gains[own.buckets][own.slots])]
            upto = np.cumsum(n)
            weight = (total[upto] - total[upto - n]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([words for _, words in found], pa.int64()), pa.array(n, pa.int64()), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(weigh_texts, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs(doc_id, text)``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn towards
    the n-grams of ``target(text)``; they are ranked from 1, the others have no rank. Ties go to the smaller
    ``doc_id``. Null and empty texts have no n-grams and weight 0. Repeated rows are drawn
    separately with the same score; a null ``doc_id`` gets the noise of an empty one and comes first in ties.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stage(weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise).withColumn("open", F.col("n_words") >= min_words))
    # Whole scores lie between about -45,000 and 65,000, which bounds this table.
    levels = scored.where("open").groupBy("score").count()
    above = levels.withColumn("above", F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")).select("score", "above")
    drawn = F.lit(percent) * scored.where("open").agg(F.count("*").alias("n")).scalar() / 100
    within = F.row_number().over(Window.partitionBy("open", "score").orderBy("doc_id", "n_features", "weight"))
    place = F.when(F.col("open"), F.col("above") + within)
    ranked = scored.join(F.broadcast(above), "score", "left").withColumn("place", place)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= F.floor(drawn), F.col("place")).cast("long").alias("rank"))
