"""Corpus lines to documents: filtering, id parsing and quarantine.

A corpus line is ``<id><space or tab><text>``. Lines without two fields are
dropped as ``too_few_fields``; lines whose id is not a signed 64-bit integer
are set aside as ``bad_id``. Every other line becomes one document row. Lines
that share an id stay separate rows here; the counting step merges them.

All of it is narrow, row-local column work: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.text import doc_id_of, has_id_and_text, line_text, source_of_path

TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"

_ON_BAD_ID = ("quarantine", "drop", "error")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``doc_id``, ``text`` and ``reason`` to each line.

    ``reason`` is null for a line that parses, else ``too_few_fields`` or
    ``bad_id``. ``doc_id`` and ``text`` are null unless the line parses.
    """
    kept = has_id_and_text("value")
    doc_id = doc_id_of("value")
    return (
        lines.withColumn("__kept", kept)
        .withColumn("doc_id", F.when(F.col("__kept"), doc_id))
        .withColumn(
            "reason",
            F.when(~F.col("__kept"), F.lit(TOO_FEW_FIELDS)).when(F.col("doc_id").isNull(), F.lit(BAD_ID)),
        )
        .withColumn("text", F.when(F.col("reason").isNull(), line_text("value")))
        .drop("__kept")
    )


def filter_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that hold an id and some text; all columns unchanged."""
    return lines.where(has_id_and_text("value"))


def parse_documents(lines: DataFrame, on_bad_id: str = "quarantine") -> DataFrame:
    """Split kept lines into ``doc_id`` and ``text``.

    ``on_bad_id``: ``"quarantine"`` or ``"drop"`` leave bad-id lines out (see
    :func:`quarantine_lines` for the side output); ``"error"`` fails the job
    on the first one. Returns the input's columns except ``value``, plus
    ``doc_id`` and ``text``.
    """
    if on_bad_id not in _ON_BAD_ID:
        raise ValueError(f"on_bad_id must be one of {_ON_BAD_ID}, got {on_bad_id!r}")
    kept = filter_lines(lines)
    doc_id = doc_id_of("value")
    if on_bad_id == "error":
        doc_id = F.coalesce(doc_id, F.raise_error(F.concat(F.lit("bad document id in line: "), F.col("value"))).cast("bigint"))
    out = kept.withColumn("doc_id", doc_id).where(F.col("doc_id").isNotNull())
    others = [c for c in lines.columns if c != "value"]
    return out.select(*others, "doc_id", line_text("value").alias("text"))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every line that yields no document, with ``reason``; columns of the
    input plus ``reason``."""
    classified = classify_lines(lines)
    return classified.where(F.col("reason").isNotNull()).select(*lines.columns, "reason")


def write_parsed_and_quarantine(lines: DataFrame, parsed_path: str, quarantine_path: str,
                                mode: str = "errorifexists") -> None:
    """Validate lines and write the two outputs side by side as Parquet.

    Each output is one pass without a shuffle, which costs less than keeping the whole corpus for both."""
    parse_documents(lines).write.mode(mode).parquet(parsed_path)
    quarantine_lines(lines).write.mode(mode).parquet(quarantine_path)


def line_quality_by_source(lines: DataFrame) -> DataFrame:
    """Per source folder: lines, short lines, bad ids, parsed lines and
    distinct line values. One shuffle on source, with partial aggregation."""
    classified = classify_lines(lines).withColumn("source", source_of_path("path"))
    return classified.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason") == TOO_FEW_FIELDS).alias("n_short"),
        F.count_if(F.col("reason") == BAD_ID).alias("n_bad_id"),
        F.count_if(F.col("reason").isNull()).alias("n_parsed"),
        F.count_distinct(F.coalesce(F.col("value"), F.lit(""))).alias("n_distinct_values"),
    )


def repeated_doc_ids(docs: DataFrame) -> DataFrame:
    """Document ids that occur on two or more parsed lines, with the number of
    lines, distinct texts and distinct files among them.

    Lines are first reduced per (doc_id, text) and per (doc_id, path), so a
    hot id is split across tasks before its per-id totals are formed.
    """
    per_text = docs.groupBy("doc_id", "text").agg(F.count(F.lit(1)).alias("n"))
    by_text = per_text.groupBy("doc_id").agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_texts"))
    by_file = docs.select("doc_id", "path").distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_files"))
    return (
        by_text.where(F.col("n_lines") >= 2)
        .join(by_file, "doc_id")
        .select("doc_id", F.col("n_lines").cast("bigint"), F.col("n_texts").cast("bigint"),
                F.col("n_files").cast("bigint"))
    )
