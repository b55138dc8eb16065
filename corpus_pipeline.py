"""From raw documents to packed training sequences, stage by stage.

Each stage is ``(name, function)``; the function takes ``(spark, docs, tables)``
and returns the documents it keeps, in the columns of ``docs``. The last one
returns where each piece of each document stands in a training sequence.
``tables`` is the folder of the label and benchmark tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm import decontaminate, packing, pseudonyms, quality_neighbours, simhash_dedup
from topicmill.llm.queries import pseudonym_key, tokenizer_path
from topicmill.llm.shared import stage
from topicmill.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that score below 0.3 for quality."""
    model = quality_neighbours.learn_from_tables(docs, read_table(spark, tables, "labels"))
    return quality_neighbours.keep_from(docs, model, 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component."""
    return simhash_dedup.first_of_each(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, tables, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4,096 tokens, ids included."""
    return packing.pack(packing.tokenized_pieces(docs, tokenizer_path(), with_ids=True))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table, each on what the one before wrote."""
    docs = read_table(spark, tables, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, tables))
    return docs
