"""K-means over whole-number vectors, with Orchard's search for the nearest centroid.

Each centroid keeps the list of the others in order of their distance from it. A search
starts at some centroid and reads its list. When a centroid is closer to the vector, the
search goes on in that centroid's list; those it has seen are passed over. It stops when the
list is strictly beyond twice the vector's distance: by the triangle inequality nothing
further on is closer, or as close. All distances are exact, so a tie always goes to the smaller number.

Each round reads the vectors where they are and sends only one sum for each task, cluster and
component; the driver holds the centroids alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.shared import stage

#: Components beyond this do not come from an embedding, and their squares would not fit a long.
_LARGEST = 1 << 26
_BLOCK = 4096


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest row of ``centroids`` for each row of ``vectors``, and the squared distance."""
    exact = np.int64 if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) >= 1 << 20 else np.float64
    vectors, centroids = vectors.astype(exact), centroids.astype(exact)
    between = np.square(centroids[:, None] - centroids).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    reach = np.take_along_axis(between, lists, axis=1)
    best = np.zeros(len(vectors), np.int64)
    distance = np.square(vectors - centroids[0]).sum(axis=1)
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    place = np.zeros(len(vectors), np.int64)
    live = np.arange(len(vectors))
    while True:
        live = live[place[live] < len(centroids)]
        live = live[reach[best[live], place[live]] <= 4 * distance[live]]
        if not len(live):
            return best, distance.astype(np.int64)
        other = lists[best[live], place[live]]
        place[live] += 1
        new = ~visited[live, other]
        rows, other = live[new], other[new]
        visited[rows, other] = True
        away = np.square(vectors[rows] - centroids[other]).sum(axis=1)
        closer = (away < distance[rows]) | ((away == distance[rows]) & (other < best[rows]))
        rows = rows[closer]
        best[rows], distance[rows], place[rows] = other[closer], away[closer], 0


def whole_vectors(embeddings: DataFrame, size: int = 64, scale: int = 256) -> DataFrame:
    """``(vec_id, vector)`` of the rows of ``embeddings(vec_id, embedding)`` that have ``size`` finite components.

    Components are multiplied by ``scale`` and rounded down. Rows with a null, a component
    that is not finite or one beyond 2**26 after scaling are left out; repeated rows stay.
    """
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < _LARGEST, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return embeddings.where((F.size("embedding") == size) & fine).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for low in range(0, batch.num_rows, _BLOCK):
            part = batch.slice(low, _BLOCK)
            yield part, part.column(1).flatten().to_numpy().reshape(part.num_rows, -1).astype(np.int64)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """For each centroid the count of its vectors and their componentwise sums."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, block in _blocks(batches):
            own, _ = nearest(block, centroids)
            order = np.argsort(own, kind="stable")
            first = np.flatnonzero(np.diff(own[order], prepend=-1))
            total[own[order[first]]] += np.add.reduceat(np.c_[np.ones(len(own), np.int64), block][order], first)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "n"])

    total = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for at, n in vectors.mapInArrow(add_up, "at long, n long").groupBy("at").agg(F.sum(F.col("n").cast("decimal(38,0)"))).collect():
        total.ravel()[at] = int(n)
    return total


def cluster(embeddings: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every kept vector.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``,
    or all if there are fewer. Each of ``rounds`` assigns all vectors and moves each centroid
    to the mean of its own, rounded down; one without vectors stays. Rows with one
    ``vec_id`` are separate vectors; a null ``vec_id`` hashes as an empty one. Without
    kept vectors the result is empty. :func:`whole_vectors` says which are kept.
    """
    vectors = whole_vectors(embeddings)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = [x["vector"] for x in vectors.orderBy(rank, "vector").limit(k).collect()]
    centroids = np.array(chosen or np.empty((0, 1)), np.int64)
    for _ in range(rounds if chosen else 0):
        for i, (n, *sums) in enumerate(_sums(vectors, centroids)):
            if n:
                centroids[i] = [x // n for x in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in _blocks(batches):
            own, distance = nearest(block, centroids)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(own.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stage(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = {i: int(n) for i, n in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    digests = [hashlib.sha256(",".join(map(str, x.tolist())).encode()).hexdigest() for x in centroids]
    rows = [(i, n, sum(inertia.values()), digests[i]) for i, n in inertia.items()]
    about = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
