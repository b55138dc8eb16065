"""Latent Dirichlet allocation by MAP expectation-maximisation, as Spark jobs.

Notation: ``n`` is the count of term w in document d, V the vocabulary size,
k the number of topics. Given responsibilities r (normalised over topics):

    N_dk = sum_w n r_dwk      N_wk = sum_d n r_dwk      N_k = sum_w N_wk

and one update replaces r by

    r_dwk ~ (N_wk + eta - 1) (N_dk + alpha - 1) / (N_k + V (eta - 1)).

r is never stored: it depends only on the previous N_dk and N_wk. Each update
reads the table of documents once. A row holds a document's terms, their counts and
N_dk, so the same task yields the new row and its share of N_wk; only these
shares are shuffled. See :mod:`topicmill.operators.bags` for term tables of any size.

Each update's documents are written to the session's checkpoint folder, in two slots
used in turn. With ``checkpoint_dir`` set, the state is also saved there as
Parquet every ``checkpoint_interval`` updates, and a rerun with the same arguments
resumes from the latest save.

The start is deterministic: r_dwk proportional to 1 + the integer value of the
first 8 hex digits of md5("<seed>:<doc_id>:<term_id>:<topic>").
"""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from topicmill.functions import hashing
from topicmill.operators import bags
from topicmill.operators.bags import Chunk, TermTable, add_rows, document_bags, lists, packed, term_table, unpacked, with_lists, with_terms
from topicmill.session import ensure_checkpoint_dir

# Tasks run this module's functions in workers that need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(hashing)

_ROW = "doc_id bigint, {pairs}, weights binary, ll array<double>, term_id bigint, sums binary"
#: From this many topics on, documents are worked on one at a time.
MANY_TOPICS = 32


@dataclass
class EMResult:
    """The state after the last update.

    ``docs``: ``(doc_id, terms, n, weights)``, the counts and N_dk of each document, each
    :func:`~topicmill.operators.bags.packed`; ``terms`` and ``n`` are lists if N_wk is too large for an array.
    ``terms``: N_wk. ``trace[i]``: summed log-likelihood after i updates.
    """

    k: int
    alpha: float
    eta: float
    vocab_size: int
    updates: int
    docs: DataFrame
    terms: TermTable
    trace: list[float] = field(default_factory=list)
    finished: bool = True


def _hash_start(chunk: Chunk, sizes: Sequence[int], seed: int) -> np.ndarray:
    """The unnormalised responsibilities of the start, one row for each topic of each model."""
    ids = chunk.rows.column("doc_id").cast(pa.string()).take(pa.array(chunk.doc))
    heads = pc.binary_join_element_wise(str(seed), ids, pa.array(chunk.terms).cast(pa.string()), "", ":")
    found = hashing.md5_starts(heads, [str(i) for i in range(max(sizes))])
    # A topic starts alike in models of any size.
    return np.concatenate([found[:k] for k in sizes]) + 1.0


@dataclass
class _Models:
    """The topics of one or more models side by side, and where each model's begin and end."""

    sizes: Sequence[int]

    def __post_init__(self):
        self.k = sum(self.sizes)
        ends = np.cumsum(self.sizes).tolist()
        self.parts = [slice(end - k, end) for k, end in zip(self.sizes, ends)]
        self.of_topic = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def totals(self, rows: np.ndarray) -> np.ndarray:
        """For each row the sum of each model's topics."""
        return np.stack([rows[:, part].sum(axis=1) for part in self.parts], axis=1)


def _share_out(chunk: Chunk, r: np.ndarray, scale: np.ndarray, models: _Models, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's N_dk and log-likelihoods from unnormalised ``r``, one row for each topic; N_wk is added to ``total``, or left in ``r`` without it."""
    ll = []
    for i, part in enumerate(models.parts):
        every = r[part].sum(axis=0)
        ll.append(np.add.reduceat(chunk.n * np.log(every / scale[chunk.doc, i]), chunk.first))
        r[part] *= chunk.n / every
    for sums, row in zip(total.T, r):
        sums += np.bincount(chunk.terms, row, len(total))
    return np.stack([np.add.reduceat(row, chunk.first) for row in r], axis=1), np.stack(ll, axis=1)


def _by_document(chunk: Chunk, shares: np.ndarray, theta: np.ndarray, scale: np.ndarray, models: _Models, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`_share_out` returns, one document at a time: with many topics, matrix products over a document's terms cost less than passes over all pairs."""
    weights, every = np.empty_like(theta), np.empty((len(chunk.terms), len(models.sizes)))
    own, topics = np.zeros((models.k, len(models.sizes))), np.arange(models.k)
    pairs = chunk.doc.astype(np.int64) << 32 | chunk.terms
    repeats = bool((np.diff(pairs) <= 0).any()) and len(np.unique(pairs)) < len(pairs)
    for i, (low, high) in enumerate(zip(chunk.first, np.r_[chunk.first[1:], len(chunk.terms)])):
        ids = chunk.terms[low:high]
        rows = shares.take(ids, axis=0)
        own[topics, models.of_topic] = theta[i]
        np.matmul(rows, own, out=every[low:high])
        pull = chunk.n[low:high, None] / every[low:high]
        weights[i] = theta[i] * (pull.T @ rows)[models.of_topic, topics]
        # The terms' own shares are multiplied in at the end.
        if repeats:
            np.add.at(total, ids, pull @ own.T)
        else:
            total[ids] += pull @ own.T
    return weights, np.add.reduceat(chunk.n[:, None] * np.log(every / scale[chunk.doc]), chunk.first, axis=0)


def _update(docs: DataFrame, terms: TermTable | None, sizes: Sequence[int], alpha: float, eta: float, vocab_size: int, seed: int) -> DataFrame:
    """One pass over ``docs``: their new rows, and each task's share of the term sums in rows of their own.

    The weights are those of models with ``sizes`` topics, side by side. ``ll`` has each model's log-likelihood of the
    state that was read. Without ``terms`` the pass makes the start state.
    """
    spark, models = docs.sparkSession, _Models(sizes)
    k = models.k
    divisor = terms.totals() + vocab_size * (eta - 1.0) if terms else None
    by_document = k >= MANY_TOPICS
    # With few topics they are worked on one after the other: each has its row, of terms here and of pairs in the tasks.
    shares = None
    if terms and terms.array is not None:
        found = (terms.array + (eta - 1.0)) / divisor
        shares = spark.sparkContext.broadcast(found if by_document else np.ascontiguousarray(found.T))
    docs, read = with_terms(docs, None if shares else terms, k)
    dense = vocab_size * k <= bags.BROADCAST_CELLS

    def term_rows(found: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.nulls(len(found), t) for t in schema.types[:5]), pa.array(found.astype(np.int64)), packed(lists(sums))], schema=schema)

    numbers = pa.list_(pa.float64())
    # Each update reads and writes every pair, and Spark moves bytes as a whole but lists number by number.
    types = (pa.binary(), pa.binary()) if dense else (pa.list_(pa.int32()), numbers)
    schema = pa.schema({"doc_id": pa.int64(), "terms": types[0], "n": types[1], "weights": pa.binary(), "ll": numbers, "term_id": pa.int64(), "sums": pa.binary()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By document the sums have a row for each term, else one for each topic.
        total = (np.zeros((vocab_size, k)) if by_document else np.zeros((k, vocab_size)).T) if dense else np.empty((0, 0))
        space = np.empty(0)  # used again for every chunk, as fresh memory costs more than the sums
        for chunk in read(batches):
            if divisor is None:
                r = _hash_start(chunk, sizes, seed)
                weights, ll = _share_out(chunk, r, np.ones((len(chunk.first), len(sizes))), models, total)
            else:
                own = unpacked(chunk.rows.column("weights"), np.float64).flatten().to_numpy().reshape(-1, k)
                theta, scale = own + (alpha - 1.0), models.totals(own) + np.multiply(sizes, alpha - 1.0)
                if shares and by_document:
                    weights, ll = _by_document(chunk, shares.value, theta, scale, models, total)
                else:
                    pairs = len(chunk.terms)
                    if space.size < (k + 1) * pairs:
                        space = np.empty((k + 1) * pairs)
                    r, mixed = space[: k * pairs].reshape(k, pairs), space[k * pairs : (k + 1) * pairs]
                    for i, row in enumerate(r):
                        if shares:
                            np.take(shares.value[i], chunk.terms, out=row, mode="clip")  # no id is out of range; other modes copy
                        else:
                            np.divide(chunk.weights[:, i] + (eta - 1.0), divisor[i], out=row)
                        row *= np.take(theta[:, i], chunk.doc, out=mixed, mode="clip")
                    weights, ll = _share_out(chunk, r, scale, models, total)
            ids, *kept = (chunk.rows.column(f.name) for f in list(schema)[:3])
            kept = [packed(x) if dense else x.cast(t) for x, t in zip(kept, types)]
            yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), *kept, packed(lists(weights)), lists(ll), *(pa.nulls(len(ll), t) for t in schema.types[5:])], schema=schema)
            if not dense:
                yield term_rows(*add_rows(chunk.terms, r.T))
        if dense:
            held = np.flatnonzero(total.any(axis=1))
            yield term_rows(held, total[held] * shares.value[held] if shares and by_document else np.ascontiguousarray(total[held]))

    return docs.mapInArrow(run, _ROW.format(pairs="terms binary, n binary" if dense else "terms array<int>, n array<double>"))


def _likelihoods(state: DataFrame, sizes: Sequence[int]) -> list[float]:
    """Each model's summed log-likelihood of the state before ``state``."""
    return [float(x or 0.0) for x in state.agg(*[F.sum(F.col("ll")[i]) for i in range(len(sizes))]).collect()[0]]


class _Slots:
    """Tables in the session's checkpoint folder, each written over the one before the last of its name."""

    def __init__(self, spark):
        self.spark, self.turn = spark, 0
        self.base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/topicmill-em-{uuid.uuid4().hex[:12]}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.base}/{name}-{self.turn % 2}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def split(self, both: DataFrame, k: int, vocab_size: int) -> tuple[DataFrame, TermTable]:
        """What :func:`_update` returns, written and taken apart: the documents, and the terms with their sums."""
        self.turn += 1
        both = self.store(both, "docs")
        sums = both.where("term_id IS NOT NULL").select("term_id", F.col("sums").alias("weights"))
        state = term_table(sums, k, vocab_size, lambda df: self.store(df, "terms"))
        return both.where("term_id IS NULL").drop("term_id", "sums"), state


def _check_params(k: int, alpha: float, eta: float, max_iter: int) -> None:
    if k < 2:
        raise ValueError("EM needs k > 1")
    if not alpha > 1.0 or not eta > 1.0:
        raise ValueError("EM needs alpha > 1 and eta > 1")
    if max_iter < 0:
        raise ValueError("max_iter must be >= 0")


def resolve_priors(k: int, alpha: float | None, eta: float | None, algorithm: str) -> tuple[float, float]:
    """Resolve the automatic priors (``None`` or -1): for EM alpha = 50/k + 1 and
    eta = 1.1; for online training both are 1/k."""
    algo = algorithm.lower()
    if alpha is None or alpha == -1:
        alpha = 50.0 / k + 1.0 if algo == "em" else 1.0 / k
    if eta is None or eta == -1:
        eta = 1.1 if algo == "em" else 1.0 / k
    return float(alpha), float(eta)


class _Saves:
    """Durable EM state saves under a user folder, with a manifest that names
    each complete save and the run it belongs to."""

    def __init__(self, spark, root: str, fingerprint: dict):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fingerprint = fingerprint

    def _manifest(self) -> str:
        return f"{self.root}/manifest"

    def latest(self) -> dict | None:
        try:
            rows = self.spark.read.json(self._manifest()).collect()
        except AnalysisException:
            return None
        best = None
        for r in rows:
            d = r.asDict()
            if any(d.get(key) != value for key, value in self.fingerprint.items()):
                raise ValueError(f"checkpoint folder {self.root} holds a different run: {d}")
            if best is None or d["update"] > best["update"]:
                best = d
        return best

    def save(self, update: int, doc_state: DataFrame, term_state: DataFrame, trace: list[float]) -> None:
        base = f"{self.root}/update={update:06d}"
        doc_state.write.mode("overwrite").parquet(f"{base}/doc")
        term_state.write.mode("overwrite").parquet(f"{base}/term")
        entry = dict(self.fingerprint, update=update, trace=list(trace), path=base)
        # The manifest row is written last: a save without it is ignored.
        self.spark.createDataFrame([entry]).coalesce(1).write.mode("append").json(self._manifest())

    def load(self, entry: dict) -> tuple[DataFrame, DataFrame]:
        base = entry["path"]
        return self.spark.read.parquet(f"{base}/doc"), self.spark.read.parquet(f"{base}/term")


def train_em(counts: DataFrame, vocab_size: int, k: int = 20, max_iter: int = 10, alpha: float | None = 5.0,
             eta: float | None = 5.0, seed: int = 0, checkpoint_dir: str | None = None,
             checkpoint_interval: int = 10, stop_after: int | None = None, with_trace: bool = False) -> EMResult:
    """Run ``max_iter`` EM updates from the hash start.

    ``counts`` is ``(doc_id, term_id, n)`` with one row per document and known
    term; ``vocab_size`` is V, and term ids lie below it. ``stop_after`` ends this run after that many
    updates (a time-sliced job); a rerun with the same ``checkpoint_dir``
    resumes from the latest save. ``with_trace`` records the log-likelihood of
    every state, including the last (one extra pass).
    """
    return train_em_from_bags(document_bags(counts), vocab_size, k, max_iter, alpha, eta, seed, checkpoint_dir, checkpoint_interval, stop_after, with_trace)


def train_em_from_bags(docs: DataFrame, vocab_size: int, k: int = 20, max_iter: int = 10, alpha: float | None = 5.0,
                       eta: float | None = 5.0, seed: int = 0, checkpoint_dir: str | None = None,
                       checkpoint_interval: int = 10, stop_after: int | None = None, with_trace: bool = False) -> EMResult:
    """:func:`train_em` for documents that :func:`~topicmill.operators.bags.document_bags` has grouped, so that several runs share them."""
    alpha, eta = resolve_priors(k, alpha, eta, "em")
    _check_params(k, alpha, eta, max_iter)
    if checkpoint_interval < 1:
        raise ValueError("checkpoint_interval must be >= 1")
    spark = docs.sparkSession
    slots = _Slots(spark)
    saves = start = None
    if checkpoint_dir:
        docs = slots.store(docs, "counts")
        pairs = docs.select("doc_id", F.explode(F.arrays_zip("terms", "n")).alias("x")).select("doc_id", "x.terms", "x.n")
        stats = pairs.agg(
            F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n"),
            F.sum(F.xxhash64("doc_id", "terms", "n").cast("decimal(38,0)")).cast("string").alias("content")).collect()[0]
        fingerprint = {"k": k, "alpha": alpha, "eta": eta, "seed": seed, "vocab_size": vocab_size,
                       "max_iter": max_iter, "rows": int(stats["rows"]), "tokens": float(stats["n"] or 0.0),
                       "content": stats["content"] or ""}
        saves = _Saves(spark, checkpoint_dir, fingerprint)
        start = saves.latest()

    trace: list[float] = []
    if start is not None:
        doc_state, term_state = saves.load(start)
        state = docs.join(doc_state, "doc_id")
        terms = term_table(term_state, k, vocab_size, lambda df: slots.store(df, "terms"))
        update, trace = int(start["update"]), list(start["trace"] or [])
    else:
        state, terms = slots.split(_update(docs, None, [k], alpha, eta, vocab_size, seed), k, vocab_size)
        update = 0
    done_this_run = 0
    while update < max_iter:
        if stop_after is not None and done_this_run >= stop_after:
            return EMResult(k, alpha, eta, vocab_size, update, state, terms, trace, finished=False)
        state, terms = slots.split(_update(state.select("doc_id", "terms", "n", "weights"), terms, [k], alpha, eta, vocab_size, seed), k, vocab_size)
        if with_trace or saves is not None:
            # What was summed belongs to the state before this update.
            trace += _likelihoods(state, [k])
        update += 1
        done_this_run += 1
        if saves is not None and update % checkpoint_interval == 0:
            saves.save(update, state.select("doc_id", "weights"), terms.to_frame(spark), trace)

    result = EMResult(k, alpha, eta, vocab_size, update, state, terms, trace)
    if with_trace:
        result.trace = trace + [log_likelihood(result)]
    return result


def log_likelihood(result: EMResult) -> float:
    """Summed training log-likelihood of the state, priors excluded:
    sum n ln sum_k phi_wk theta_dk with the smoothed phi and theta."""
    docs = result.docs.select("doc_id", "terms", "n", "weights")
    return _likelihoods(_update(docs, result.terms, [result.k], result.alpha, result.eta, result.vocab_size, 0), [result.k])[0]


def train_em_sizes(docs: DataFrame, vocab_size: int, sizes: Sequence[int], max_iter: int = 10, alpha: float = 5.0, eta: float = 5.0,
                   seed: int = 0) -> list[tuple[int, float, TermTable]]:
    """``(k, log-likelihood, N_wk)`` after :func:`train_em_from_bags` with each k of ``sizes``.

    The models are trained side by side: each update reads the documents once for all of them.
    """
    for k in sizes:
        _check_params(k, alpha, eta, max_iter)
    models, slots = _Models(sizes), _Slots(docs.sparkSession)
    state, terms = slots.split(_update(docs, None, sizes, alpha, eta, vocab_size, seed), models.k, vocab_size)
    for _ in range(max_iter):
        state, terms = slots.split(_update(state.select("doc_id", "terms", "n", "weights"), terms, sizes, alpha, eta, vocab_size, seed), models.k, vocab_size)
    fits = _likelihoods(_update(state.select("doc_id", "terms", "n", "weights"), terms, sizes, alpha, eta, vocab_size, seed), sizes)
    return [(k, fit, terms.part(part)) for k, fit, part in zip(sizes, fits, models.parts)]


def topic_terms_table(result: EMResult) -> DataFrame:
    """``(term_id bigint, weights array<double>)`` of N_wk."""
    return result.terms.to_frame(result.docs.sparkSession)


def topic_terms_long(result: EMResult) -> DataFrame:
    """``(term_id int, topic int, weight double)`` of N_wk."""
    return topic_terms_table(result).select(F.col("term_id").cast("int"), F.posexplode("weights").alias("topic", "weight"))


def doc_topics_raw(result: EMResult) -> DataFrame:
    """``(doc_id, weights)`` of N_dk for documents with at least one count."""
    return with_lists(result.docs, "weights")


def training_doc_topics(result: EMResult) -> DataFrame:
    """Each training document's mixture read from the EM state: N_dk / sum_j N_dj.
    No prior is added; documents without a known term do not appear."""
    total = F.aggregate("weights", F.lit(0.0), lambda a, x: a + x)
    return doc_topics_raw(result).withColumn("total", total).select("doc_id", F.transform("weights", lambda x: x / F.col("total")).alias("weights"))


def avg_log_likelihood(total: float, n_docs: int) -> float:
    return total / n_docs if n_docs else math.nan
