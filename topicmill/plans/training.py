"""Training jobs: EM and online topic models and what they report.

Functions named after a report take ``(spark, tables_dir)`` and read the
Parquet tables ``corpus_lines`` and ``stopword_lines`` (or ``documents`` and
``benchmark``) from ``tables_dir``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators import em, reports
from topicmill.operators.inference import infer_topics
from topicmill.operators.model import ModelParams, TopicModel
from topicmill.operators.tokens import tokenize
from topicmill.operators.vocabulary import token_vocab_counts
from topicmill.plans.corpus import LAUNCH_VOCAB_SIZE, TRAIN_VOCAB_SIZE, prepared_corpus
from topicmill.plans.pipeline import Prepared, documents_from_table, prepare
from topicmill.session import read_table

# The launcher's EM settings.
EM_K = 10
EM_ALPHA = 5.0
EM_ETA = 1.1
EM_UPDATES = 10
EM_SEED = 0


@dataclass
class Trained:
    """A prepared corpus with its trained EM state and model."""

    prepared: Prepared
    result: em.EMResult
    model: TopicModel
    n_docs: int


def model_from_em(prep: Prepared, result: em.EMResult, n_docs: int, seed: int, max_iter: int) -> TopicModel:
    params = ModelParams(k=result.k, alpha=result.alpha, eta=result.eta, algorithm="em", max_iter=max_iter,
                         seed=seed, tokenizer=prep.tokenizer, vocab_size=prep.vocab_size,
                         stop_words=tuple(prep.stop_words), n_docs=n_docs,
                         trained_at=_dt.datetime.now(_dt.timezone.utc))
    vocab = prep.vocab.select(F.col("term_id").cast("bigint"), "term", "term_count", "doc_count")
    return TopicModel(params=params, vocab=vocab, topic_terms=em.topic_terms_table(result),
                      doc_topics=em.doc_topics_raw(result))


def train_prepared(prep: Prepared, k: int = EM_K, alpha: float = EM_ALPHA, eta: float = EM_ETA,
                   max_iter: int = EM_UPDATES, seed: int = EM_SEED, with_trace: bool = False,
                   checkpoint_dir: str | None = None, checkpoint_interval: int = 10,
                   stop_after: int | None = None) -> Trained:
    n_docs = prep.n_docs()
    result = em.train_em_from_bags(prep.known(), prep.vocab_size, k=k, max_iter=max_iter, alpha=alpha, eta=eta, seed=seed,
                                   with_trace=with_trace, checkpoint_dir=checkpoint_dir,
                                   checkpoint_interval=checkpoint_interval, stop_after=stop_after)
    return Trained(prep, result, model_from_em(prep, result, n_docs, seed, max_iter), n_docs)


def train_corpus(spark: SparkSession, tables_dir: str, size: int = TRAIN_VOCAB_SIZE, **kw) -> Trained:
    return train_prepared(prepared_corpus(spark, tables_dir, size), **kw)


def em_topic_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.topic_terms_long(train_corpus(spark, tables_dir).result)


def em_doc_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.training_doc_topics(train_corpus(spark, tables_dir).result)


def em_avg_log_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = train_corpus(spark, tables_dir)
    value = em.avg_log_likelihood(em.log_likelihood(t.result), t.n_docs)
    return spark.createDataFrame([(value,)], "avg_log_likelihood double")


def em_log_likelihood_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = train_corpus(spark, tables_dir, with_trace=True)
    rows = [(i, em.avg_log_likelihood(v, t.n_docs)) for i, v in enumerate(t.result.trace)]
    return spark.createDataFrame(rows, "iteration int, avg_log_likelihood double")


def top_topics_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    mixtures = em.training_doc_topics(train_corpus(spark, tables_dir).result)
    return reports.top_topics_per_document(mixtures, 1)


def top_documents_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    mixtures = em.training_doc_topics(train_corpus(spark, tables_dir).result)
    return reports.top_documents_per_topic(mixtures, 10)


def resume_em_after_stop(spark: SparkSession, tables_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """EM with state saved every 2 updates to ``checkpoint_dir`` (a fresh
    folder below the session's checkpoint folder by default): a first run
    stops after 5 updates, a second run with the same arguments resumes from
    the save after update 4 and finishes."""
    from topicmill.plans.scoring import scratch_folder

    checkpoint_dir = checkpoint_dir or scratch_folder(spark, "em-saves")
    prep = prepared_corpus(spark, tables_dir)
    args = dict(k=EM_K, alpha=EM_ALPHA, eta=EM_ETA, max_iter=EM_UPDATES, seed=EM_SEED,
                checkpoint_dir=checkpoint_dir, checkpoint_interval=2)
    first = em.train_em_from_bags(prep.known(), prep.vocab_size, stop_after=5, **args)
    if first.finished:
        raise RuntimeError("the first run was expected to stop early")
    second = em.train_em_from_bags(prep.known(), prep.vocab_size, **args)
    return em.topic_terms_long(second)


def heaviest_words(model: TopicModel, n: int) -> DataFrame:
    """``(topic, rank, term, weight)``: each topic's ``n`` heaviest words with
    weight N_wk / N_k, ties by the smaller term id."""
    described = reports.describe_topics(model.topic_terms, model.vocab, n)
    return described.select("topic", "rank", "term", "weight")


def entry_document_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics of the shared ``documents`` table from a small EM run (k = 4, 3 updates)."""
    docs = documents_from_table(read_table(spark, tables_dir, "documents"))
    prep = prepare(docs, size=TRAIN_VOCAB_SIZE)
    t = train_prepared(prep, k=4, alpha=5.0, eta=1.1, max_iter=3, seed=0)
    return heaviest_words(t.model, 10)


def _score_table(model: TopicModel, docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Mixtures of ``docs`` (``key``, ``text``) under ``model`` with the whitespace tokenizer."""
    toks = tokenize(docs.select(key, "text"), model.params.tokenizer)
    counts = token_vocab_counts(toks, model.vocab, model.params.vocab_size, key)
    return infer_topics(counts, model.topic_terms, model.k, model.params.alpha, key=key,
                        model_terms=model.params.vocab_size)


def documents_heldout_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on documents with ``doc_id % 5 != 0``, score the rest."""
    table = read_table(spark, tables_dir, "documents")
    train_docs = documents_from_table(table.where(F.col("doc_id") % 5 != 0))
    held = documents_from_table(table.where(F.col("doc_id") % 5 == 0))
    t = train_prepared(prepare(train_docs, size=TRAIN_VOCAB_SIZE))
    return _score_table(t.model, held)


def benchmark_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on all documents, score the benchmark texts."""
    docs = documents_from_table(read_table(spark, tables_dir, "documents"))
    t = train_prepared(prepare(docs, size=TRAIN_VOCAB_SIZE))
    items = documents_from_table(read_table(spark, tables_dir, "benchmark"), id_col="item_id")
    return _score_table(t.model, items).withColumnRenamed("doc_id", "item_id")


def _launch(spark: SparkSession, tables_dir: str, folder: str, algorithm: str = "em"):
    from topicmill.plans import jobs
    from topicmill.plans.corpus import corpus_lines, extra_stop_words

    outputs = jobs.TrainOutputs(
        model=f"{folder}/model", vocabulary=f"{folder}/vocabulary", doc_topics=f"{folder}/doc_topics",
        topic_words=f"{folder}/topic_words", top_topics=f"{folder}/top_topics",
        quarantine=f"{folder}/quarantine", parsed=f"{folder}/parsed")
    lines = corpus_lines(spark, tables_dir).select("path", "line_no", "value")
    return jobs.train(lines, outputs, extra_stop_words(spark, tables_dir), algorithm=algorithm, k=EM_K,
                      alpha=EM_ALPHA, eta=EM_ETA, max_iter=EM_UPDATES, vocab_size=LAUNCH_VOCAB_SIZE,
                      words_per_topic=200, top_topics_per_document=1, seed=EM_SEED)


def train_em_from_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The training job with the launcher's settings and all outputs written;
    returns each topic's 200 heaviest words."""
    from topicmill.plans.scoring import scratch_folder

    result = _launch(spark, tables_dir, folder or scratch_folder(spark, "train-em"), "em")
    return result.topic_words


def train_online_from_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The training job with the online optimiser; each topic's 200 heaviest words."""
    from topicmill.plans.scoring import scratch_folder

    result = _launch(spark, tables_dir, folder or scratch_folder(spark, "train-online"), "online")
    return result.topic_words


def online_doc_topics(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every training document's mixture under the online-trained model,
    written as ``id [w0,...]`` lines and returned."""
    from topicmill.plans.scoring import scratch_folder

    result = _launch(spark, tables_dir, folder or scratch_folder(spark, "online-mixtures"), "online")
    return result.doc_topics


def write_top_topics_file(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write every training document's top topic into one tab-separated file
    and read it back."""
    from topicmill.plans.scoring import scratch_folder
    from topicmill.sinks import text_sinks

    folder = folder or scratch_folder(spark, "top-topics")
    mixtures = em.training_doc_topics(train_corpus(spark, tables_dir).result)
    text_sinks.write_top_topics(reports.top_topics_per_document(mixtures, 1), folder, single_file=True)
    return text_sinks.parse_top_topics_lines(spark.read.text(folder))
