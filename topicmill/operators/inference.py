"""Topic mixtures for documents with the topics held fixed (variational
inference of the document's Dirichlet parameter gamma).

Model: lambda_wk (EM: N_wk; online: the variational topic parameter), values
below 1e-100 raised to 1e-100. B_wk = exp(psi(lambda_wk) - psi(sum_w lambda_wk)).
Per document, gamma starts at 1 and is updated at most ``max_iter`` times:

    t_k = exp(psi(gamma_k) - psi(sum_j gamma_j))
    gamma_k = alpha + t_k sum_w n_w B_wk / (sum_j t_j B_wj + 1e-100)

stopping after the first update whose mean absolute change is at most
``tol``. The mixture is gamma / sum gamma; a document with no known term gets
k zeros.

Plan: B is computed JVM-side from the topic table (k column sums, then a
digamma column expression). Counts are shuffled once on the document key;
each row picks up its term's B row with a broadcast join (bounded by the
model's vocabulary), rows are sorted by key within each partition, and a
NumPy function iterates all documents of an Arrow batch together. A document
is never split between two calls.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicmill.functions import special
from topicmill.functions.special import digamma, digamma_sql
from topicmill.session import shuffle_partitions

# The per-batch functions below run in Python workers, which need not have this
# package installed: ship them (and the digamma helper) by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(special)

# A topic table is broadcast to every task when V * (k + 1) doubles fit this
# budget (160 MB); larger tables are shuffle-joined.
BROADCAST_MODEL_MAX_CELLS = 20_000_000
# Smaller topic weights are raised to this, so that digamma stays finite.
LEAST_WEIGHT = 1e-100


def expected_topic_terms(topic_terms: DataFrame, k: int, keep_weights: bool = False) -> DataFrame:
    """``(term_id, b0..b{k-1})`` with B_wk = exp(psi(lambda_wk) - psi(sum_w lambda_wk)).

    The per-topic sums are aggregated apart and come in as one array, so no task
    sees the whole table and the compiled plan is the same for every model and
    every training iteration."""
    kept = ["weights"] if keep_weights else []
    lam = topic_terms.selectExpr(
        "CAST(term_id AS BIGINT) AS term_id", *kept,
        *[f"greatest(weights[{i}], {LEAST_WEIGHT!r}D) AS l{i}" for i in range(k)])
    totals = lam.agg(F.array(*[F.sum(f"l{i}") for i in range(k)]).alias("totals")).scalar()
    lam = lam.withColumn("totals", totals).selectExpr("term_id", *kept, *[f"l{i}" for i in range(k)],
                                                      *[f"totals[{i}] AS s{i}" for i in range(k)])
    return lam.selectExpr(
        "term_id", *kept, *[f"exp({digamma_sql(f'l{i}')} - {digamma_sql(f's{i}')}) AS b{i}" for i in range(k)])


def gamma_batch(doc_index: np.ndarray, n: np.ndarray, b: np.ndarray, n_docs: int, alpha: float,
                max_iter: int = 100, tol: float = 1e-3) -> np.ndarray:
    """Run the fixed point for ``n_docs`` documents at once.

    ``doc_index[p]`` is the document of pair p (sorted, every document has at
    least one pair), ``n[p]`` its count and ``b[p]`` its B row. Converged
    documents keep their gamma; the working arrays are compacted once a quarter
    of the documents in them have converged.
    """
    k = b.shape[1]
    gamma = np.ones((n_docs, k))
    ids = np.arange(n_docs)
    rows, bb, nn = doc_index, b, n
    live = np.ones(n_docs, dtype=bool)
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    for _ in range(max_iter):
        g = gamma[ids]
        t = np.exp(digamma(g) - digamma(g.sum(axis=1, keepdims=True)))
        denom = np.einsum("pk,pk->p", bb, t[rows]) + 1e-100
        s = np.add.reduceat(bb * (nn / denom)[:, None], starts, axis=0)
        new = alpha + t * s
        change = np.abs(new - g).mean(axis=1)
        # Documents already converged keep the gamma of their last update.
        gamma[ids[live]] = new[live]
        live &= change > tol
        if not live.any():
            break
        if live.sum() < 0.75 * live.size:
            keep_pair = live[rows]
            position = np.cumsum(live) - 1
            rows, bb, nn = position[rows[keep_pair]], bb[keep_pair], nn[keep_pair]
            ids = ids[live]
            live = np.ones(ids.size, dtype=bool)
            starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    return gamma


def _infer_partition(k: int, alpha: float, max_iter: int, tol: float, key: str):
    bcols = [f"b{i}" for i in range(k)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry: pd.DataFrame | None = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            keys = pdf[key].to_numpy()
            last = keys[-1]
            # The last document may continue in the next batch.
            tail = keys == last
            carry = pdf[tail]
            done = pdf[~tail]
            if len(done):
                yield _score(done, k, alpha, max_iter, tol, key, bcols)
        if carry is not None and len(carry):
            yield _score(carry, k, alpha, max_iter, tol, key, bcols)

    return run


def _check_contiguous(run_keys: np.ndarray) -> None:
    if len(pd.unique(run_keys)) != len(run_keys):
        raise RuntimeError("rows of a document reached the fixed point in more than one run")


def _score(pdf: pd.DataFrame, k: int, alpha: float, max_iter: int, tol: float, key: str,
           bcols: list[str]) -> pd.DataFrame:
    """Score the documents of a slice of rows sorted by key."""
    keys = pdf[key].to_numpy()
    change = np.r_[True, keys[1:] != keys[:-1]]
    doc_of_row = np.cumsum(change) - 1
    uniq = keys[change]
    _check_contiguous(uniq)
    known = pdf["term_id"].notna().to_numpy() & (pdf["n"].to_numpy() > 0)
    weights = np.zeros((uniq.size, k))
    if known.any():
        doc_index = doc_of_row[known]
        n = pdf["n"].to_numpy(dtype=np.float64)[known]
        b = pdf[bcols].to_numpy(dtype=np.float64)[known]
        has = np.unique(doc_index)
        remap = np.full(uniq.size, -1, dtype=np.int64)
        remap[has] = np.arange(has.size)
        gamma = gamma_batch(remap[doc_index], n, b, has.size, alpha, max_iter, tol)
        weights[has] = gamma / gamma.sum(axis=1, keepdims=True)
    return pd.DataFrame({key: uniq, "weights": list(weights)})


def documents_in_order(counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """``counts`` hash-partitioned on ``key`` (one shuffle), typed for the fixed point."""
    parts = shuffle_partitions(counts.sparkSession)
    return (counts.select(key, F.col("term_id").cast("bigint").alias("term_id"), F.col("n").cast("double").alias("n"))
            .repartition(parts, key))


def _doc_rows(counts: DataFrame, b: DataFrame, key: str, broadcast: bool = True) -> DataFrame:
    """Count rows with their B columns, each document's rows together.

    With ``broadcast`` the B table is a broadcast build side and the rows keep
    their document partitioning; otherwise (a topic table above the broadcast
    budget) rows and B are shuffle-joined on the term and then re-partitioned
    on the document key."""
    if broadcast:
        joined = documents_in_order(counts, key).join(F.broadcast(b), "term_id", "left")
    else:
        parts = shuffle_partitions(counts.sparkSession)
        typed = counts.select(key, F.col("term_id").cast("bigint").alias("term_id"),
                              F.col("n").cast("double").alias("n"))
        joined = typed.join(b, "term_id", "left").repartition(parts, key)
    # Sort after the join: Spark drops a sort below a join, since a join's
    # output has no order. The sort directly feeds the Python function, which
    # needs each document's rows together.
    return joined.sortWithinPartitions(key)


def fits_broadcast(model_terms: int | None, k: int) -> bool:
    """Whether a topic table of ``model_terms`` rows and k topics is within the
    broadcast budget (unknown sizes are not broadcast)."""
    return model_terms is not None and model_terms * (k + 1) <= BROADCAST_MODEL_MAX_CELLS


def infer_topics(counts: DataFrame, topic_terms: DataFrame, k: int, alpha: float, key: str = "doc_id",
                 max_iter: int = 100, tol: float = 1e-3, model_terms: int | None = None) -> DataFrame:
    """Mixtures ``(key, weights)`` for the documents in ``counts``.

    ``counts`` is ``(key, term_id, n)``; rows with a null ``term_id`` stand
    for unknown tokens and only make sure their document appears (with k zeros
    if it has no known term). ``model_terms`` bounds the topic table's rows;
    within the broadcast budget the table is broadcast, otherwise (or when
    unknown) it is shuffle-joined.
    """
    key_type = counts.schema[key].dataType
    rows = _doc_rows(counts, expected_topic_terms(topic_terms, k), key, broadcast=fits_broadcast(model_terms, k))
    schema = T.StructType([T.StructField(key, key_type), T.StructField("weights", T.ArrayType(T.DoubleType()))])
    return rows.mapInPandas(_infer_partition(k, float(alpha), int(max_iter), float(tol), key), schema)


def held_out_log_likelihood(counts: DataFrame, mixtures: DataFrame, topic_terms: DataFrame, k: int,
                            key: str = "doc_id") -> DataFrame:
    """One row ``(n_docs, n_tokens, perplexity)`` over documents with at least
    one known term, with phi_wk = lambda_wk / sum_w lambda_wk."""
    lam = topic_terms.select(F.col("term_id").cast("bigint").alias("term_id"), "weights")
    totals = lam.agg(*[F.sum(F.col("weights").getItem(i)).alias(f"s{i}") for i in range(k)]).collect()[0]
    phi = lam.select("term_id", *[(F.col("weights").getItem(i) / F.lit(float(totals[f"s{i}"]))).alias(f"p{i}")
                                  for i in range(k)])
    known = counts.where(F.col("term_id").isNotNull() & (F.col("n") > 0))
    # phi is joined without a hint: Spark broadcasts it only when its measured
    # size is under the session's broadcast threshold.
    joined = known.join(mixtures, key).join(phi, "term_id")
    dot = sum((F.col("weights").getItem(i) * F.col(f"p{i}") for i in range(1, k)),
              F.col("weights").getItem(0) * F.col("p0"))
    ll = joined.select(key, "n", (F.col("n") * F.log(dot)).alias("ll"))
    agg = ll.agg(F.count_distinct(key).alias("n_docs"), F.sum("n").cast("bigint").alias("n_tokens"),
                 F.sum("ll").alias("L"))
    return agg.select(F.col("n_docs").cast("bigint"), "n_tokens",
                      F.exp(-F.col("L") / F.col("n_tokens")).alias("perplexity"))
