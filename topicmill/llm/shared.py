"""Helpers shared by the training-data operators."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.session import ensure_checkpoint_dir

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
_GAP = np.zeros(256, np.int8)
_GAP[[9, 10, 11, 12, 13, 32]] = 1

_BLOCK, _LONG = 1 << 15, 64
_P, _Q = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


_UP = _powers(_P, _BLOCK + _LONG + 1)
_DOWN = _powers(pow(_P, -1, 1 << 64), _BLOCK + _LONG + 1)


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage so that a result used twice is computed once, and a lost
    executor costs no recomputation. The checkpoint folder's owner cleans it up.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int) -> list[tuple[str, int]]:
    """At most ``rows`` labelled texts outside the held-out fifth, chosen by a hash of their id.

    The bound holds what is gathered on the driver below ``rows * max_chars``
    characters; texts longer than ``max_chars`` are not learned from (they are
    still scored). A document labelled both 0 and 1 counts as 1.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    found = (
        docs.select("doc_id", "text").where(F.col("text").isNotNull() & (F.length("text") <= max_chars))
        .join(chosen, "doc_id").select("doc_id", "text", "_label").dropDuplicates(["doc_id"])
        .orderBy("doc_id").toArrow().to_pydict()
    )
    return list(zip(found["text"], found["_label"]))


def word_spans(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the whitespace-separated words of UTF-8 text."""
    gap = np.ones(len(raw) + 2, np.int8)
    gap[1:-1] = _GAP[np.frombuffer(raw, np.uint8)]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the SplitMix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes wherever they stand."""
    data, out = np.frombuffer(raw, np.uint8), np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = int(np.searchsorted(starts, low + _BLOCK))
        own = slice(at, to)
        part = data[low : low + _BLOCK + _LONG].astype(np.uint64)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * _UP[: len(part)], out=sums[1:])
        s, e = starts[own] - low, np.minimum(ends[own] - low, len(part))
        out[own] = (sums[e] - sums[s]) * _DOWN[s]
        at = to
    for i in np.flatnonzero(ends - starts > _LONG):
        out[i] = int.from_bytes(hashlib.blake2b(raw[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * np.uint64(_Q) + words[j : j + n]
    return mix(out)


def slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (``np.minimum`` or ``np.maximum``) over each run of ``width`` values."""
    out, done = values, 1
    while 2 * done <= width:
        out, done = pick(out[:-done], out[done:]), 2 * done
    rest = width - done
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def by_size(batches: Iterator[pa.RecordBatch], column: int, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``column`` (strings or bytes) holds about ``most`` bytes at the utmost, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        low = 0
        while low < batch.num_rows:
            before = sizes[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(sizes, before + most, side="right")))
            yield batch.slice(low, high - low)
            low = high
