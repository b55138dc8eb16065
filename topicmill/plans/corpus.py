"""Jobs over the training corpus: validation, tokens, vocabulary and counts.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
Parquet tables ``corpus_lines`` and ``stopword_lines`` (and the other inputs
named below), and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import source_of_path
from topicmill.operators import parsing, sketches
from topicmill.operators.tokens import remove_stopwords, stop_list, tokenize
from topicmill.operators.vocabulary import (
    corpus_summary as summarize,
)
from topicmill.operators.vocabulary import (
    doc_term_counts,
    top_terms_per_group,
    vocabulary_by_frequency as fit_vocabulary,
)
from topicmill.plans.pipeline import Prepared, documents_from_lines, prepare
from topicmill.session import read_table, spread
from topicmill.sources.text_files import stopwords_from_lines

TRAIN_VOCAB_SIZE = 10000
LAUNCH_VOCAB_SIZE = 64285


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "corpus_lines"))


def extra_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stopwords_from_lines(read_table(spark, tables_dir, "stopword_lines"))


def parsed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents_from_lines(corpus_lines(spark, tables_dir)).select("path", "line_no", "doc_id", "text")


def training_stop_list(spark: SparkSession, tables_dir: str) -> list[str]:
    return stop_list(extra_stop_words(spark, tables_dir))


def prepared_corpus(spark: SparkSession, tables_dir: str, size: int | None = TRAIN_VOCAB_SIZE) -> Prepared:
    docs = parsed_corpus(spark, tables_dir)
    return prepare(docs, size=size, extra_stop_words=extra_stop_words(spark, tables_dir))


def filter_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = corpus_lines(spark, tables_dir)
    return parsing.filter_lines(lines).select("path", "line_no", "value")


def parse_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_corpus(spark, tables_dir)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = corpus_lines(spark, tables_dir).select("path", "line_no", "value")
    return parsing.quarantine_lines(lines)


def line_quality_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.line_quality_by_source(corpus_lines(spark, tables_dir))


def repeated_doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.repeated_doc_ids(parsed_corpus(spark, tables_dir))


def read_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extra_stop_words(spark, tables_dir)


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize(parsed_corpus(spark, tables_dir), "whitespace")


def remove_stopwords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = tokenize(parsed_corpus(spark, tables_dir), "whitespace")
    return remove_stopwords(toks, training_stop_list(spark, tables_dir))


def _clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return remove_stopwords_query(spark, tables_dir)


def vocabulary_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_vocabulary(doc_term_counts(_clean_tokens(spark, tables_dir)), TRAIN_VOCAB_SIZE)


def preprocess_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_corpus(spark, tables_dir).counts.select(
        "doc_id", F.col("term_id").cast("int"), F.col("n").cast("bigint"))


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepared_corpus(spark, tables_dir)
    return summarize(prep.bags, prep.counts, prep.vocab)


def top_terms_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = _clean_tokens(spark, tables_dir).withColumn("source", source_of_path("path"))
    return top_terms_per_group(toks, "source", 20)


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = _clean_tokens(spark, tables_dir).withColumn("source", source_of_path("path"))
    return sketches.approx_distinct_per_group(toks, "source")


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitters(_clean_tokens(spark, tables_dir), support=0.001)


def approx_doc_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = tokenize(parsed_corpus(spark, tables_dir), "whitespace")
    return sketches.doc_length_quantiles(toks, [0.5, 0.9, 0.99, 0.999])
