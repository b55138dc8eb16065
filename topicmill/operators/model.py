"""The topic model as three tables.

* ``vocab``: ``(term_id bigint, term string, term_count bigint, doc_count bigint)``
* ``topic_terms``: ``(term_id bigint, weights array<double>)`` -- for EM the
  expected count of the term in each topic (N_wk), for online training the
  variational parameter lambda_wk.
* ``params``: one row with ``k, alpha, eta, algorithm, max_iter, seed,
  tokenizer, vocab_size, stop_words, n_docs, trained_at``.

A freshly trained EM model also carries its per-document table ``doc_topics``
``(doc_id bigint, weights array<double>)`` of N_dk.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARAMS_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("eta", T.DoubleType()),
    T.StructField("algorithm", T.StringType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("seed", T.LongType()),
    T.StructField("tokenizer", T.StringType()),
    T.StructField("vocab_size", T.IntegerType()),
    T.StructField("stop_words", T.ArrayType(T.StringType())),
    T.StructField("n_docs", T.LongType()),
    T.StructField("trained_at", T.TimestampType()),
])


@dataclass(frozen=True)
class ModelParams:
    k: int
    alpha: float
    eta: float
    algorithm: str = "em"
    max_iter: int = 10
    seed: int = 0
    tokenizer: str = "whitespace"
    vocab_size: int = 0
    stop_words: tuple[str, ...] = ()
    n_docs: int = 0
    trained_at: _dt.datetime | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        at = self.trained_at or _dt.datetime.now(_dt.timezone.utc)
        row = (int(self.k), float(self.alpha), float(self.eta), self.algorithm, int(self.max_iter), int(self.seed),
               self.tokenizer, int(self.vocab_size), list(self.stop_words), int(self.n_docs), at)
        return spark.createDataFrame([row], PARAMS_SCHEMA)

    @classmethod
    def from_frame(cls, params: DataFrame) -> ModelParams:
        rows = params.limit(2).collect()
        if len(rows) != 1:
            raise ValueError("model params must hold exactly one row")
        r = rows[0].asDict()
        return cls(k=int(r["k"]), alpha=float(r["alpha"]), eta=float(r["eta"]), algorithm=r["algorithm"],
                   max_iter=int(r["max_iter"]), seed=int(r["seed"]), tokenizer=r["tokenizer"],
                   vocab_size=int(r["vocab_size"]), stop_words=tuple(r["stop_words"] or ()),
                   n_docs=int(r["n_docs"]), trained_at=r["trained_at"])


@dataclass
class TopicModel:
    params: ModelParams
    vocab: DataFrame
    topic_terms: DataFrame
    doc_topics: DataFrame | None = None
    extras: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return self.params.k

    def with_params(self, **changes) -> TopicModel:
        return replace(self, params=replace(self.params, **changes))

    def params_frame(self, spark: SparkSession | None = None) -> DataFrame:
        return self.params.to_frame(spark or self.vocab.sparkSession)


def model_from_tables(topic_terms: DataFrame, vocab: DataFrame, params: DataFrame) -> TopicModel:
    """Build a model from its three tables (as stored or as given)."""
    p = ModelParams.from_frame(params)
    tt = topic_terms.select(F.col("term_id").cast("bigint"), F.col("weights").cast("array<double>"))
    return TopicModel(params=p, vocab=vocab, topic_terms=tt)


def weights_array(prefix: str, k: int):
    """``array(prefix0, ..., prefix{k-1})`` of double columns."""
    return F.array(*[F.col(f"{prefix}{i}").cast("double") for i in range(k)])
