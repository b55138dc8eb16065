"""Documents as rows of term counts, and tables of one weight row per term.

Training reads each document as one row, ``(doc_id, terms, n)``, with its distinct
terms and their counts side by side; a document never spans two rows, so a task
updates it without a shuffle. The hottest document has one entry for each term of
the vocabulary at most.

A term table, one row of k weights for each term, is small next to the corpus. Up
to ``BROADCAST_CELLS`` weights it is held as one array and broadcast. Beyond that it stays a
table, and each document is joined with the rows of its own terms.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from topicmill.functions.text import split_at_whitespace
from topicmill.operators.vocabulary import BROADCAST_VOCAB_MAX, token_vocab_counts
from topicmill.session import shuffle_partitions

# Tasks run this module's functions in workers that need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Term tables of up to this many weights (160 MB) are broadcast.
BROADCAST_CELLS = 20_000_000
#: Weights that a task works on at a time (16 MB), unless one document has more.
CHUNK_CELLS = 2_000_000
#: Pairs of a document and a term that it works on at a time, so that each topic's row of them stays in the processor's cache.
CHUNK_PAIRS = 1 << 16


def document_bags(counts: DataFrame) -> DataFrame:
    """``(doc_id, terms array<int>, n array<double>)`` from ``(doc_id, term_id, n)`` rows, one per document and term."""
    known = counts.where(F.col("term_id").isNotNull() & (F.col("n") > 0))
    pair = F.struct(F.col("term_id").cast("int").alias("term_id"), F.col("n").cast("double").alias("n"))
    bags = known.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.collect_list(pair).alias("pairs"))
    return bags.select("doc_id", F.col("pairs.term_id").alias("terms"), F.col("pairs.n").alias("n"))


def term_totals(tokens: DataFrame) -> DataFrame:
    """``(term, term_count, n_rows)``: how often each term occurs in the lists of ``tokens``, and how many of them hold it.

    ``tokens`` may also have texts in place of lists; see :func:`token_bags`.
    Tasks add up their rows in batches, so only distinct terms are aggregated and shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_split, batches):
            for rows, sizes in _slices(batch, "tokens", CHUNK_CELLS):
                terms = rows.column("tokens").flatten().dictionary_encode()
                place, found = terms.indices.to_numpy(), len(terms.dictionary)
                in_rows = np.sort(np.repeat(np.arange(len(sizes)), sizes) * found + place)
                once = in_rows[np.flatnonzero(np.diff(in_rows, prepend=-1))]
                counts = (np.bincount(x, minlength=found).astype(np.int64) for x in (place, once % max(found, 1)))
                found = pa.RecordBatch.from_arrays([terms.dictionary, *map(pa.array, counts)], ["term", "n", "rows"])
                yield found.filter(pc.not_equal(terms.dictionary, "")) if texts else found

    texts = _are_texts(tokens)
    parts = tokens.select("tokens").mapInArrow(count, "term string, n bigint, rows bigint")
    return parts.groupBy("term").agg(F.sum("n").alias("term_count"), F.sum("rows").alias("n_rows"))


def token_bags(tokens: DataFrame, vocab: DataFrame, vocab_size: int) -> DataFrame:
    """``(doc_id, terms array<int>, n array<double>)`` from ``(doc_id, tokens)`` rows, one for every document.

    Only terms of ``vocab(term_id, term)`` are kept, and a document without any has empty lists. Rows that share an
    id are one document. Each task counts the terms of its own rows, so what is shuffled is at most
    one row for each document and batch, however often the id or a term occurs.

    ``tokens`` may also have texts in place of lists, which are then split at ASCII white space in the tasks:
    Spark moves a text as a whole but a list word by word.
    """
    tokens = tokens.select(F.col("doc_id").cast("bigint").alias("doc_id"), "tokens")
    if vocab_size > BROADCAST_VOCAB_MAX:
        if _are_texts(tokens):
            tokens = tokens.select("doc_id", split_at_whitespace("tokens").alias("tokens"))
        pair = F.when(F.col("term_id").isNotNull(), F.struct(F.col("term_id").cast("int").alias("term_id"), F.col("n").cast("double").alias("n")))
        found = token_vocab_counts(tokens, vocab, vocab_size).groupBy("doc_id").agg(F.collect_list(pair).alias("pairs"))
        return found.select("doc_id", F.col("pairs.term_id").alias("terms"), F.col("pairs.n").alias("n"))
    known = vocab.select("term", F.col("term_id").cast("int").alias("term_id")).toArrow().combine_chunks()
    words = tokens.sparkSession.sparkContext.broadcast([known.column(i).combine_chunks() for i in range(2)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, ids = words.value
        for batch in map(_split, batches):
            for rows, sizes in _slices(batch, "tokens", CHUNK_CELLS):
                at = pc.index_in(rows.column("tokens").flatten(), value_set=terms)
                held = at.is_valid().to_numpy(zero_copy_only=False)
                found = ids.take(at.drop_null()).to_numpy()
                yield _merged(rows.column("doc_id"), np.repeat(np.arange(len(sizes)), sizes)[held], found, np.ones(len(found)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for rows, sizes in _slices(batch, "terms", CHUNK_CELLS):
                if last is not None:
                    rows = pa.concat_batches([last, rows])
                    sizes = np.r_[len(last.column("terms")[0]), sizes]
                whole = _merged(rows.column("doc_id"), np.repeat(np.arange(len(sizes)), sizes), _flat(rows.column("terms")), _flat(rows.column("n")))
                # The last document may go on in the next rows.
                last = whole.slice(whole.num_rows - 1)
                yield whole.slice(0, whole.num_rows - 1)
        if last is not None:
            yield last

    row = "doc_id bigint, terms array<int>, n array<double>"
    parts = tokens.mapInArrow(count, row).repartition(shuffle_partitions(tokens.sparkSession), "doc_id")
    return parts.sortWithinPartitions("doc_id").mapInArrow(merge, row)


def _are_texts(tokens: DataFrame) -> bool:
    return tokens.schema["tokens"].dataType == StringType()


def _split(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``batch`` with its texts as lists of words; white space at the ends of a text leaves empty words."""
    at = batch.schema.get_field_index("tokens")
    return batch if pa.types.is_list(batch.column(at).type) else batch.set_column(at, "tokens", pc.ascii_split_whitespace(batch.column(at)))


def _merged(ids: pa.Array, row: np.ndarray, terms: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One row for each distinct id, in order of appearance; ``row`` is the place in ``ids`` that a term and its count belong to."""
    names = ids.dictionary_encode(null_encoding="encode")
    key = names.indices.to_numpy().astype(np.int64)[row] << 32 | terms
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
    n = np.add.reduceat(n[order], first) if len(first) else np.empty(0)
    upto = pa.array(np.r_[0, np.cumsum(np.bincount(key[first] >> 32, minlength=len(names.dictionary)))].astype(np.int32))
    lists_of = [pa.ListArray.from_arrays(upto, pa.array(x)) for x in ((key[first] & 0xFFFFFFFF).astype(np.int32), n)]
    return pa.RecordBatch.from_arrays([names.dictionary, *lists_of], ["doc_id", "terms", "n"])


def _slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of ``batch`` in parts whose lists in ``column`` hold up to ``most`` entries, or one longer row, and the sizes of these lists."""
    sizes = pc.list_value_length(batch.column(column)).to_numpy()
    upto, low = np.cumsum(sizes, dtype=np.int64), 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(upto, (upto[low - 1] if low else 0) + most, side="right")))
        yield batch.slice(low, high - low), sizes[low:high]
        low = high


@dataclass
class TermTable:
    """One row of ``k`` weights for each term, as an array where it is small enough and else as a table.

    Rows of the array are term ids, which count from 0 without gaps.
    """

    k: int
    array: np.ndarray | None = None
    table: DataFrame | None = None

    def to_frame(self, spark) -> DataFrame:
        """``(term_id bigint, weights array<double>)``; terms without any weight are left out."""
        if self.table is not None:
            return self.table
        held = np.flatnonzero(self.array.any(axis=1))
        rows = pa.table({"term_id": pa.array(held, pa.int64()), "weights": lists(self.array[held])})
        return spark.createDataFrame(rows, "term_id bigint, weights array<double>")

    def totals(self) -> np.ndarray:
        """The k column sums."""
        if self.array is not None:
            return self.array.sum(axis=0)
        row = self.table.agg(*[F.sum(F.col("weights")[i]) for i in range(self.k)]).collect()[0]
        return np.array([x or 0.0 for x in row])

    def part(self, columns: slice) -> TermTable:
        """Some neighbouring columns as a table of their own."""
        k = columns.stop - columns.start
        if self.array is not None:
            return TermTable(k, np.ascontiguousarray(self.array[:, columns]))
        return TermTable(k, table=self.table.select("term_id", F.slice("weights", columns.start + 1, k).alias("weights")))


def term_table(sums: DataFrame, k: int, size: int, store: Callable[[DataFrame], DataFrame]) -> TermTable:
    """The element-wise sums of ``sums(term_id, weights)``, lists or :func:`packed`; ``store`` writes a table that is too large for an array."""
    added = sums.repartition("term_id").mapInArrow(_add_up(k), "term_id bigint, weights array<double>")
    if size * k > BROADCAST_CELLS:
        return TermTable(k, table=store(added))
    found = added.toArrow()
    array = np.zeros((size, k))
    array[found["term_id"].to_numpy()] = _flat(found["weights"].combine_chunks()).reshape(-1, k)
    return TermTable(k, array=array)


def _flat(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def packed(column: pa.ListArray) -> pa.BinaryArray:
    """The numbers of each list as plain bytes."""
    values = column.flatten().to_numpy()
    ends = np.cumsum(np.r_[0, pc.list_value_length(column).to_numpy()]) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])


def unpacked(column: pa.Array, dtype: type) -> pa.Array:
    """The lists that :func:`packed` made bytes of; lists stay as they are."""
    if not pa.types.is_binary(column.type):
        return column
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(column.buffers()[2] or b"", np.uint8)[: ends[-1]].view(dtype)
    return pa.ListArray.from_arrays(pa.array(ends // values.itemsize), pa.array(values))


def with_lists(docs: DataFrame, column: str) -> DataFrame:
    """``doc_id`` and the lists of ``column``, which are :func:`packed` doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(1, column, unpacked(batch.column(1), np.float64))

    return docs.select("doc_id", column).mapInArrow(run, f"doc_id bigint, {column} array<double>")


def add_rows(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` and, for each, the sum of its ``rows``."""
    found, place = np.unique(keys, return_inverse=True)
    return found, np.stack([np.bincount(place, column, len(found)) for column in rows.T], axis=1)


def _add_up(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows = np.empty(0, np.int64), np.empty((0, k))
        for batch in batches:
            if batch.num_rows:
                keys, rows = add_rows(np.r_[keys, batch.column(0).to_numpy()], np.r_[rows, _flat(unpacked(batch.column(1), np.float64)).reshape(-1, k)])
        yield pa.RecordBatch.from_arrays([pa.array(keys), lists(rows)], ["term_id", "weights"])

    return run


@dataclass
class Chunk:
    """Some documents of a task: their rows, where each one's pairs begin, and every pair's document, term, count and term weights."""

    rows: pa.RecordBatch
    first: np.ndarray
    doc: np.ndarray
    terms: np.ndarray
    n: np.ndarray
    weights: np.ndarray


def with_terms(docs: DataFrame, terms: TermTable | None, k: int | None = None) -> tuple[DataFrame, Callable[[Iterator[pa.RecordBatch]], Iterator[Chunk]]]:
    """``docs(doc_id, terms, n, ...)`` ready for a task, and what the task reads its chunks with.

    Without ``terms`` the chunks carry no weights; ``k`` is then how many the caller makes for each pair."""
    k = terms.k if terms else k or 1
    shared = docs.sparkSession.sparkContext.broadcast(terms.array) if terms and terms.array is not None else None
    if terms and terms.table is not None:
        pairs = docs.select("doc_id", F.posexplode("terms").alias("at", "term_id")).join(terms.table, "term_id")
        own = F.transform(F.sort_array(F.collect_list(F.struct("at", "weights"))), lambda x: x["weights"])
        docs = docs.join(pairs.groupBy("doc_id").agg(F.flatten(own).alias("own")), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        for batch in batches:
            for name, dtype in (("terms", np.int32), ("n", np.float64)):
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, name, unpacked(batch.column(at), dtype))
            for rows, own in _slices(batch, "terms", min(CHUNK_CELLS // k, CHUNK_PAIRS)):
                ids = _flat(rows.column("terms"))
                if shared is not None:
                    weights = shared.value[ids]
                else:
                    weights = _flat(rows.column("own")).reshape(-1, k) if terms_joined else np.empty((len(ids), 0))
                yield Chunk(rows, np.cumsum(own) - own, np.repeat(np.arange(len(own)), own), ids, _flat(rows.column("n")), weights)

    terms_joined = "own" in docs.columns
    return docs, read
