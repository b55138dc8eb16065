"""Quality scores by nearest-neighbour voting over latent-semantic vectors.

A text becomes counts of hashed terms: pairs of neighbouring letters, and how
its words are written and repeated. Inverse document frequencies and a singular
value decomposition, both learned from a bounded labelled sample, turn counts
into short vectors. The labelled vectors are broadcast; each document's cosine
with all of them is computed exactly, in blocks, and its nearest neighbours
vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.shared import labelled_sample, span_hashes, word_spans

_PAIR_TERMS, _SHAPE_TERMS = 2048, 64
_TERMS = _PAIR_TERMS + _SHAPE_TERMS

#: Kinds of bytes: other, lower case, upper case, digit, blank, line feed, sentence mark, symbol, beyond ASCII.
_KIND = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:?'\"-()", b"!#*$%&|<>=~@^_+\\/[]{}", bytes(range(128, 256))), 1):
    _KIND[list(_bytes)] = _kind
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.int64)


def term_counts(raw: bytes) -> np.ndarray:
    """Counts of a text's terms; all zero for an empty text."""
    data = np.frombuffer(raw, np.uint8)
    out = np.zeros(_TERMS, np.float32)
    if not len(data):
        return out
    folded = _FOLD[data]
    out[:_PAIR_TERMS] = np.bincount((folded[:-1] * 31 + folded[1:]) % _PAIR_TERMS, minlength=_PAIR_TERMS)
    shape = out[_PAIR_TERMS:]
    shape[:9] = np.bincount(_KIND[data], minlength=9)
    starts, ends = word_spans(raw)
    if len(starts):
        words = span_hashes(raw, starts, ends)
        kinds = _KIND[data]
        shape[9:18] = 4 * np.bincount(kinds[starts], minlength=9)
        shape[18:27] = 4 * np.bincount(kinds[ends - 1], minlength=9)
        for gap in range(1, 4):  # words said again right away or shortly after
            shape[27 + gap] = 8 * np.count_nonzero(words[gap:] == words[:-gap])
        if len(words) > 5:
            runs = np.sort(words[:-4] + 3 * words[1:-3] + 5 * words[2:-2] + 7 * words[3:-1] + 11 * words[4:])
            shape[31] = 8 * np.count_nonzero(runs[1:] == runs[:-1])
        shape[32 + min(15, len(words).bit_length())] = 4
    return out


@dataclass(frozen=True)
class NeighbourModel:
    """Term weights, the projection to latent dimensions, and the labelled vectors."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weigh(counts, self.weights) @ self.projection)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each row's nearest neighbours."""
        if not len(self.vectors):
            return np.full(len(counts), 0.5)
        near = self.embed(counts) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, top, axis=1), 0.0) ** 8 + 1e-9
        return (votes * self.labels[top]).sum(axis=1) / votes.sum(axis=1)


def _weigh(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    total = np.maximum(counts[:, :_PAIR_TERMS].sum(axis=1, keepdims=True), 1.0)
    return _unit(np.sqrt(counts / total) * weights)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def learn(texts: Sequence[tuple[str, int]], dimensions: int = 64, neighbours: int = 15) -> NeighbourModel:
    """The model of ``(text, label)`` rows. Without rows every score is 0.5."""
    counts = np.array([term_counts(text.encode()) for text, _ in texts], np.float32).reshape(-1, _TERMS)
    weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
    rows = _weigh(counts, weights)
    _, vectors = np.linalg.eigh((rows.T @ rows).astype(np.float64))
    projection = vectors[:, ::-1][:, :dimensions].astype(np.float32)
    return NeighbourModel(weights, projection, _unit(rows @ projection), np.array([x for _, x in texts], np.float32), neighbours)


def score_quality(docs: DataFrame, model: NeighbourModel, block: int = 512) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, block):
                part = batch.slice(low, block)
                counts = np.stack([term_counts(raw or b"") for raw in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shared.value.scores(counts).astype(np.float64))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(score, "doc_id long, score double")


def keep_from(docs: DataFrame, model: NeighbourModel, least: float, block: int = 512) -> DataFrame:
    """The rows of ``docs(text, ...)`` that score ``least`` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, block):
                part = batch.slice(low, block)
                counts = np.stack([term_counts((text or "").encode()) for text in part.column(at).to_pylist()])
                yield part.filter(pa.array(shared.value.scores(counts) >= least))

    return docs.mapInArrow(keep, docs.schema)


def learn_from_tables(docs: DataFrame, labels: DataFrame, rows: int = 4_000, max_chars: int = 50_000) -> NeighbourModel:
    """The model of at most ``rows`` labelled texts outside the held-out fifth: that bounds what is broadcast."""
    return learn(labelled_sample(docs, labels, "quality", rows, max_chars))
