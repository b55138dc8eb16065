"""Jobs that use a saved model: prediction, vocabulary checks and reports.

Functions named after a report take ``(spark, tables_dir)``. The saved model
is the three tables ``topic_terms``, ``model_vocab`` and ``model_params`` in
``tables_dir``; new text is ``score_lines`` (lines to score) or
``text_files`` (whole files). Outputs that are written as files go to a fresh
folder below the session's checkpoint folder and are read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import day_of_path, source_of_path
from topicmill.operators import reports
from topicmill.operators.inference import held_out_log_likelihood, infer_topics
from topicmill.operators.model import TopicModel, model_from_tables
from topicmill.operators.tokens import tokenize
from topicmill.operators.vocabulary import out_of_vocabulary as oov_counts
from topicmill.operators.vocabulary import token_vocab_counts, unknown_terms
from topicmill.plans.pipeline import documents_from_lines
from topicmill.session import ensure_checkpoint_dir, read_table, spread
from topicmill.sinks import text_sinks
from topicmill.sources.model_store import load_model, save_model
from topicmill.sources.text_files import vocabulary_from_lines

LINE_KEY = "line_key"


def saved_model(spark: SparkSession, tables_dir: str) -> TopicModel:
    return model_from_tables(read_table(spark, tables_dir, "topic_terms"),
                             read_table(spark, tables_dir, "model_vocab"),
                             read_table(spark, tables_dir, "model_params"))


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for written outputs, below the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/topicmill-{name}-{uuid.uuid4().hex[:12]}"


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ``score_lines`` (bad and short lines left out)."""
    return documents_from_lines(spread(read_table(spark, tables_dir, "score_lines")))


def model_counts(model: TopicModel, docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, term_id, n)`` of ``docs`` (``key``, ``text``) against the model's
    vocabulary with the model's tokenizer; unknown tokens kept as null ids."""
    toks = tokenize(docs.select(key, "text"), model.params.tokenizer)
    return token_vocab_counts(toks, model.vocab, model.params.vocab_size, key)


def mixtures(model: TopicModel, counts: DataFrame, key: str = "doc_id") -> DataFrame:
    return infer_topics(counts, model.topic_terms, model.k, model.params.alpha, key=key,
                        model_terms=model.params.vocab_size)


def predict(model: TopicModel, docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Mixtures of documents ``(key, text)``; rows sharing a key merge."""
    return mixtures(model, model_counts(model, docs, key), key)


def _with_line_key(docs: DataFrame) -> DataFrame:
    key = F.concat_ws("/", F.col("line_no").cast("string"), F.col("doc_id").cast("string"), F.col("path"))
    return docs.select(key.alias(LINE_KEY), "text")


def _split_line_key(df: DataFrame) -> DataFrame:
    parts = F.split(F.col(LINE_KEY), "/", 3)
    return df.select(parts[2].alias("path"), parts[0].cast("bigint").alias("line_no"),
                     parts[1].cast("bigint").alias("doc_id"), *[c for c in df.columns if c != LINE_KEY])


def predict_lines(model: TopicModel, docs: DataFrame) -> DataFrame:
    """Mixtures of parsed lines scored one by one: ``(path, line_no, doc_id, weights)``."""
    return _split_line_key(predict(model, _with_line_key(docs), LINE_KEY))


def predict_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    return predict(model, score_documents(spark, tables_dir))


def score_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    counts = model_counts(model, score_documents(spark, tables_dir))
    return counts.where(F.col("term_id").isNotNull()).select("doc_id", F.col("term_id").cast("bigint"),
                                                             F.col("n").cast("bigint"))


def out_of_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    toks = tokenize(score_documents(spark, tables_dir).select("doc_id", "text"), model.params.tokenizer)
    return oov_counts(toks, model.vocab, model.params.vocab_size)


def unknown_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    toks = tokenize(score_documents(spark, tables_dir).select("doc_id", "text"), model.params.tokenizer)
    return unknown_terms(toks, model.vocab, model.params.vocab_size, list(model.params.stop_words))


def heldout_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    counts = model_counts(model, score_documents(spark, tables_dir))
    mix = mixtures(model, counts)
    return held_out_log_likelihood(counts, mix, model.topic_terms, model.k)


def _known_line_mixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    lines = predict_lines(model, score_documents(spark, tables_dir))
    return lines.where(F.aggregate("weights", F.lit(0.0), lambda a, x: a + x) > 0)


def topic_share_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _known_line_mixtures(spark, tables_dir).withColumn("source", source_of_path("path"))
    long = lines.select("source", F.posexplode("weights").alias("topic", "w"))
    return long.groupBy("source", "topic").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"),
                                               F.avg("w").alias("mean_weight")).select(
        "source", F.col("topic").cast("int"), "n_lines", "mean_weight")


def dominant_topic_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _known_line_mixtures(spark, tables_dir)
    tagged = lines.select(day_of_path("path").alias("day"), reports.dominant_topic("weights").alias("topic"))
    return tagged.groupBy("day", "topic").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))


def predict_whole_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    files = spread(read_table(spark, tables_dir, "text_files")).select("path", F.col("content").alias("text"))
    return predict(model, files, key="path")


def tokenize_single_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize(score_documents(spark, tables_dir).select("path", "line_no", "doc_id", "text"), "single_space")


def read_vocabulary_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary_from_lines(read_table(spark, tables_dir, "vocab_lines"))


def legacy_vocabulary_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    left = read_table(spark, tables_dir, "model_vocab").select("term", F.col("term_id").cast("bigint"))
    right = read_vocabulary_file(spark, tables_dir).select("term", F.col("term_id").alias("legacy_id"))
    both = left.join(right, "term", "full_outer")
    differ = F.col("term_id").isNull() | F.col("legacy_id").isNull() | (F.col("term_id") != F.col("legacy_id"))
    return both.where(differ).select("term", "term_id", "legacy_id")


def predict_legacy_text_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy predictor: text vocabulary, single-space tokens, ids below
    the model's vocabulary size, one mixture per line."""
    model = saved_model(spark, tables_dir)
    return predict_with_text_vocabulary(model, read_vocabulary_file(spark, tables_dir), score_documents(spark, tables_dir))


def predict_with_text_vocabulary(model: TopicModel, lookup: DataFrame, docs: DataFrame) -> DataFrame:
    """Mixtures of parsed lines scored one by one, with the ids of ``lookup(term, term_id)``.

    Texts are split at single spaces; ids from the model's vocabulary size on are ignored.
    """
    toks = tokenize(_with_line_key(docs), "single_space")
    bound = int(model.params.vocab_size)
    counts = token_vocab_counts(toks, lookup, bound, LINE_KEY, max_terms=bound)
    return _split_line_key(mixtures(model, counts, LINE_KEY))


def model_topic_term_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    return reports.topic_term_matrix(model.topic_terms, model.vocab)


def describe_model_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    return reports.describe_topics(model.topic_terms, model.vocab, 10)


def model_topic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    return reports.topic_labels(reports.describe_topics(model.topic_terms, model.vocab, 20))


def term_dominant_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    return reports.term_dominant_topic(model.topic_terms, model.vocab)


def model_round_trip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Save the given model to a fresh folder and load it back from there."""
    model = saved_model(spark, tables_dir)
    folder = folder or scratch_folder(spark, "model")
    save_model(model, folder)
    loaded = load_model(spark, folder)
    p = loaded.params
    return loaded.vocab.select(F.col("term_id").cast("bigint"), "term", "term_count").join(
        loaded.topic_terms, "term_id").select(
        "term_id", "term", "term_count", "weights", F.lit(p.k).cast("int").alias("k"),
        F.lit(p.alpha).cast("double").alias("alpha"))


def write_vocabulary_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or scratch_folder(spark, "vocab")
    text_sinks.write_vocabulary(read_table(spark, tables_dir, "model_vocab"), folder)
    return text_sinks.read_vocabulary_lines(spark.read.text(folder))


def write_doc_topics_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or scratch_folder(spark, "mixtures")
    text_sinks.write_doc_topics(predict_from_lines(spark, tables_dir), folder)
    return text_sinks.parse_doc_topics_lines(spark.read.text(folder))


def write_topic_words_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or scratch_folder(spark, "topic-words")
    text_sinks.write_topic_words(describe_model_topics(spark, tables_dir), folder)
    return text_sinks.parse_topic_words_lines(spark.read.text(folder))
