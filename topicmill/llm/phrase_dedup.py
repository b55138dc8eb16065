"""Removal of passages that repeat, with sharded automata of recurring phrases.

A passage is a run of ``size`` consecutive words. A word goes when it lies in a
passage whose word sequence also starts earlier: in a document with a smaller
id, or further up in the same document.

1. Each passage is represented by one short phrase in it, the one with the
   smallest hash. Equal passages have equal phrases, and only about one phrase
   in seven is ever chosen. Phrases that occur once are dropped.
2. Each document is joined with the recurring phrases it was seen to hold. Tasks
   compile an Aho-Corasick automaton for each shard of documents, stream the
   shard's whole texts through it and so confirm and locate every occurrence.
3. Only passages that such a phrase represents are compared in full. The earliest start
   of each is found by aggregation and joined back.

Exact copies of a document share its phrases; only the first copy's passages
are compared, and later copies are repeats throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.shared import slide, span_hashes, window_hashes, word_spans

_PHRASE = 8
_SHARD_BYTES = 1 << 20


def _chosen(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Positions whose phrase is the smallest of some ``reach`` consecutive ones."""
    if len(hashes) < reach:
        return np.empty(0, np.int64)
    low = slide(hashes, reach, np.minimum)
    padded = np.r_[np.zeros(reach - 1, np.uint64), low, np.zeros(reach - 1, np.uint64)]
    return np.flatnonzero(hashes == slide(padded, reach, np.maximum))


def _phrases(raw: bytes) -> np.ndarray:
    return window_hashes(span_hashes(raw, *word_spans(raw)), _PHRASE)


def _phrase_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for raw in batch.column(1).to_pylist():
                hashes = _phrases(raw)
                found.append(hashes[_chosen(hashes, size - _PHRASE + 1)])
            keys = np.repeat(batch.column(0).to_numpy(), [len(x) for x in found])
            phrases = np.concatenate(found) if found else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(phrases.view(np.int64))], ["key", "phrase"])

    return run


def _passages(texts: list[bytes], phrases: list[np.ndarray], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text of a shard, the starts and hashes of the passages that a recurring phrase represents."""
    automaton, plain = ahocorasick.Automaton(), []
    for raw, own in zip(texts, phrases):
        words = raw.split()
        text = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.r_[0, ends[:-1]]
        hashes = span_hashes(text, starts, ends - 1)
        # Latin-1 maps each byte to one character, so places in the text are byte offsets.
        line = f" {text.decode('latin-1')} "
        for i in np.flatnonzero(np.isin(window_hashes(hashes, _PHRASE).view(np.int64), own)).tolist():
            automaton.add_word(line[starts[i] : ends[i + _PHRASE - 1] + 1], 1)
        plain.append((line, starts, hashes))
    if len(automaton):
        automaton.make_automaton()
    for line, starts, hashes in plain:
        n = len(hashes) - size + 1
        if n <= 0 or not len(automaton):
            yield np.empty(0, np.int64), np.empty(0, np.uint64)
            continue
        last = np.fromiter((end for end, _ in automaton.iter(line)), np.int64)
        first = np.searchsorted(starts, last) - _PHRASE  # the word that starts after the match is its end
        own = window_hashes(hashes, _PHRASE)
        located = np.full(len(own), np.iinfo(np.uint64).max)
        located[first] = own[first]
        # Equal passages are represented by equal phrases, so the others of a passage do not count.
        reach = size - _PHRASE + 1
        at = np.flatnonzero(slide(located, reach, np.minimum) == slide(own, reach, np.minimum))
        yield at, window_hashes(hashes, size)[at]


def _passage_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(x.as_buffer()) for x in batch.column(1)])
            for shard in np.unique(sizes // _SHARD_BYTES):
                rows = np.flatnonzero(sizes // _SHARD_BYTES == shard)
                part = batch.slice(rows[0], len(rows))
                phrases = [x.values.to_numpy() for x in part.column(2)]
                found = list(_passages(part.column(1).to_pylist(), phrases, size))
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(rows)), [len(a) for a, _ in found])))
                columns = [ids, pa.array(np.concatenate([a for a, _ in found]), pa.int64()), pa.array(np.concatenate([h for _, h in found]).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "passage"])

    return run


def _kept_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for raw, copy, starts in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                words = (raw or b"").split()
                n = len(words)
                if copy and n >= size:
                    words = []
                elif starts:
                    near = np.zeros(n + 1, np.int64)
                    at = np.unique(np.array(starts, np.int64))
                    near[at] += 1
                    near[at + size] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(near)[:n] == 0).tolist()]
                text = b" ".join(words)
                rows.append((n, n - len(words), text.decode(), hashlib.sha256(text).hexdigest()))
            n_words, removed, texts, digests = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string()), pa.array(digests, pa.string())],
                ["doc_id", "n_words", "n_removed", "text", "kept_sha256"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, text, kept_sha256)`` for every row of ``docs(doc_id, text)``.

    ``text`` holds the kept words joined by single spaces; ``kept_sha256`` is the
    hash of its UTF-8 bytes. Words are runs of bytes other than ASCII white
    space. Null and empty texts have no words. Repeated rows with one ``doc_id``
    are one document and are kept alike; a null ``doc_id`` counts as the
    smallest. ``size`` must be at least 8.
    """
    text = F.col("text").cast("binary")
    # Both uses below shuffle exactly this table on ``key``, so Spark sends the texts once.
    source = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("key"), F.crc32(text).alias("check"))
    full = source.where(F.col("text").isNotNull())
    chosen = full.select("key", "text").mapInArrow(_phrase_rows(size), "key long, phrase long")
    recurring = chosen.groupBy("phrase").agg(F.count("*").alias("n")).where("n > 1")
    held = chosen.join(recurring, "phrase").groupBy("key").agg(F.collect_set(F.struct("phrase", "n")).alias("held"))
    first = full.groupBy("key", "check").agg(F.min(_order("doc_id")).alias("first"), F.count("*").alias("n"))
    first = first.groupBy("key").agg(F.collect_list(F.struct("check", "first")).alias("firsts"), F.sum("n").alias("copies"))
    # A phrase that occurs once in each copy of one text, and nowhere else, repeats nothing.
    elsewhere = F.transform(F.filter("held", lambda x: x["n"] > F.col("copies")), lambda x: x["phrase"])

    def is_first(column: Column) -> Column:
        return F.exists(column, lambda x: (x["check"] == F.col("check")) & (x["first"] == _order("doc_id")))

    own = source.join(held.join(first, "key"), "key").where(is_first(F.col("firsts"))).select("doc_id", "text", elsewhere.alias("phrases")).where(F.size("phrases") > 0)
    passages = own.mapInArrow(_passage_rows(size), "doc_id long, start long, passage long")
    place = F.struct(_order("doc_id").alias("doc"), F.col("start"))
    earliest = passages.groupBy("passage").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    repeats = passages.join(earliest, "passage").where(place > F.col("earliest")).groupBy(_order("doc_id").alias("doc")).agg(F.collect_list("start").alias("starts"))
    named = first.select("key", F.explode("firsts").alias("f")).select("key", F.col("f.first").alias("doc"))
    starts = named.join(repeats, "doc").groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("doc", "starts"))).alias("by_doc"))
    told = first.drop("copies").join(starts, "key", "left")
    joined = source.join(told, "key", "left").select(
        "doc_id", "text", (F.col("text").isNotNull() & ~F.coalesce(is_first(F.col("firsts")), F.lit(True))).alias("copy"), F.col("by_doc")[_order("doc_id")].alias("starts")
    )
    return joined.mapInArrow(_kept_rows(size), "doc_id long, n_words long, n_removed long, text string, kept_sha256 string")


def _order(doc_id: str) -> Column:
    """A document id with null as the smallest value."""
    return F.coalesce(F.col(doc_id), F.lit(-(1 << 63)))
