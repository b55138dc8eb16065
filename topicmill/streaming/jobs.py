"""Structured Streaming jobs over files arriving in folders.

Corpus lines come from Spark's file stream source: files are picked up oldest
first (by modification time), at most ``max_bytes_per_trigger`` of them per micro-batch,
and the set of processed files is recorded in the query's checkpoint folder, so a
restarted query neither loses nor repeats a file. The number of micro-batches, each of
which has a fixed cost, thus follows from the data and not from the number of files. Whole files, and raw files that
may be empty or very large, come from ``sources.arriving_files``.

Sinks that need batch-only operators (the scoring shuffle, writing two
outputs) use ``foreachBatch``. Each micro-batch writes into its own
``batch=<id>`` folder with overwrite, so a batch replayed after a failure
replaces its own output instead of duplicating it. The union of the batch
folders is the output table.

Running vocabulary counts are a Spark streaming aggregation whose state lives in the checkpoint folder; it emits
changed rows per batch (``update`` mode) into a change log, and
:func:`latest_rows` reads the current value of every key from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from topicmill.functions.text import day_of_path
from topicmill.operators import parsing, reports
from topicmill.operators.bags import term_totals
from topicmill.operators.model import TopicModel
from topicmill.operators.tokens import tokenize, without_stopwords
from topicmill.sources.arriving_files import number_lines
from topicmill.sources.text_files import file_path_column

BATCH_COL = "batch_id"
#: A micro-batch ends before the file that takes it over this size; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


@dataclass
class StreamRun:
    """Where a streaming job keeps its outputs and progress."""

    checkpoint: str


def _file_source(spark: SparkSession, max_bytes_per_trigger: int):
    # Files are taken oldest first; no file is skipped for its age, so a file
    # delivered late is still read.
    return (spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
            .option("maxBytesPerTrigger", max_bytes_per_trigger).option("latestFirst", "false")
            .option("maxFileAge", "36500d"))


def line_file_stream(spark: SparkSession, folder: str, root: str | None = None,
                     max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """New text files below ``folder`` as lines ``(path, line_no, value)``.

    Each file is read whole and split at line feeds, so line numbers are exact;
    a final line feed does not make an extra empty line.
    """
    with _few_listing_tasks(spark):
        files = (_file_source(spark, max_bytes_per_trigger).load(folder)
                 .select(file_path_column(root).alias("path"), F.col("value")))
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    lines = files.select("path", F.posexplode(F.when(F.col("value") == "", F.array().cast("array<string>"))
                                              .otherwise(F.split(body, "\n", -1))).alias("pos", "value"))
    return lines.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value")


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batch folders of an output written by these jobs."""
    log = _written(spark, folder)
    return spark.createDataFrame([], schema) if log is None else log.drop(BATCH_COL)


def _written(spark: SparkSession, folder: str) -> DataFrame | None:
    """The batches in ``folder``, or None before the first one; other errors are raised."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_rows(spark: SparkSession, folder: str, keys: list[str], schema: str) -> DataFrame:
    """The last emitted row of every key in a change log."""
    log = _written(spark, folder)
    if log is None:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return log.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn", BATCH_COL)


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List many files in as many tasks as run at once; Spark would start one for each file of every micro-batch."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _run(spark: SparkSession, writer, once: bool):
    with _few_listing_tasks(spark):
        query = writer.start()
        if once:
            query.awaitTermination()
    return query


def validate_lines(lines: DataFrame, parsed_out: str, quarantine_out: str, run: StreamRun, once: bool = True):
    """Send parsed documents and bad lines of arriving files to two outputs."""
    def batch(df: DataFrame, batch_id: int) -> None:
        classified = parsing.classify_lines(df).persist()
        _write_batch(classified.where(F.col("reason").isNull()).select("path", "line_no", "doc_id", "text"),
                     parsed_out, batch_id)
        _write_batch(classified.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason"),
                     quarantine_out, batch_id)
        classified.unpersist()

    writer = lines.writeStream.foreachBatch(batch).option("checkpointLocation", run.checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return _run(lines.sparkSession, writer, once)


def take_in_files(lines: DataFrame, parsed_out: str, quarantine_out: str, files_out: str, run: StreamRun, once: bool = True):
    """Take in the files of ``arriving_lines`` and account for each of their lines.

    Parsed documents and bad lines go to two outputs with path and line number.
    ``files_out`` gets one row per file: ``n_lines``, of which ``n_short`` have no
    id and text, ``n_bad_id`` no valid id, and ``n_parsed`` became documents, with
    the first and last line that did not. A file without lines has zeros."""
    def batch(df: DataFrame, batch_id: int) -> None:
        arrived = df.persist()
        classified = parsing.classify_lines(number_lines(arrived)).persist()
        in_file = F.col("line_no") > 0
        _write_batch(classified.where(in_file & F.col("reason").isNull()).select("path", "line_no", "doc_id", "text"),
                     parsed_out, batch_id)
        _write_batch(classified.where(in_file & F.col("reason").isNotNull()).select("path", "line_no", "value", "reason"),
                     quarantine_out, batch_id)
        bad_line = F.when(in_file & F.col("reason").isNotNull(), F.col("line_no"))
        _write_batch(classified.groupBy("path").agg(
            F.count_if(in_file).alias("n_lines"),
            F.count_if(in_file & (F.col("reason") == parsing.TOO_FEW_FIELDS)).alias("n_short"),
            F.count_if(in_file & (F.col("reason") == parsing.BAD_ID)).alias("n_bad_id"),
            F.count_if(in_file & F.col("reason").isNull()).alias("n_parsed"),
            F.min(bad_line).alias("first_bad_line"), F.max(bad_line).alias("last_bad_line"),
        ), files_out, batch_id)
        classified.unpersist()
        arrived.unpersist()

    writer = lines.writeStream.foreachBatch(batch).option("checkpointLocation", run.checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return _run(lines.sparkSession, writer, once)


def _by_day(mixtures: DataFrame) -> DataFrame:
    known = mixtures.where(F.aggregate("weights", F.lit(0.0), lambda a, x: a + x) > 0)
    tagged = known.select(day_of_path("path").alias("day"), reports.dominant_topic("weights").alias("topic"))
    return tagged.groupBy("day", "topic").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))


def score_lines(model: TopicModel, lines: DataFrame, mixtures_out: str, quarantine_out: str | None, run: StreamRun,
                once: bool = True, days_out: str | None = None):
    """Score every parsed line of arriving files alone (ids are not merged,
    since a later file may repeat one) and append ``(path, line_no, doc_id,
    weights)``; bad lines go to ``quarantine_out``.

    ``days_out`` gets each batch's number of lines by the day of their folder
    and their dominant topic, for :func:`daily_topic_counts`. A batch that is
    replayed replaces its counts."""
    from topicmill.plans.scoring import predict_lines

    def batch(df: DataFrame, batch_id: int) -> None:
        kept = df.persist()
        if quarantine_out:
            _write_batch(parsing.quarantine_lines(kept.select("path", "line_no", "value")), quarantine_out, batch_id)
        docs = parsing.parse_documents(kept.select("path", "line_no", "value"))
        _write_batch(predict_lines(model, docs), mixtures_out, batch_id)
        if days_out:
            mixtures = df.sparkSession.read.parquet(f"{mixtures_out}/{BATCH_COL}={batch_id}")
            _write_batch(_by_day(mixtures), days_out, batch_id)
        kept.unpersist()

    writer = lines.writeStream.foreachBatch(batch).option("checkpointLocation", run.checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return _run(lines.sparkSession, writer, once)


def score_files(model: TopicModel, files: DataFrame, mixtures_out: str, run: StreamRun, once: bool = True):
    """Score each arriving whole file; append ``(path, weights)``."""
    from topicmill.plans.scoring import predict

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(predict(model, df.select("path", "text"), key="path"), mixtures_out, batch_id)

    writer = files.writeStream.foreachBatch(batch).option("checkpointLocation", run.checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return _run(files.sparkSession, writer, once)


def vocabulary_counts(lines: DataFrame, stop_words: list[str], counts_out: str, run: StreamRun, once: bool = True):
    """Running ``(term, term_count, n_lines)`` of parsed lines' training
    tokens. Each line contributes its tokens to ``term_count`` and its
    distinct tokens to ``n_lines``; the sums are streaming state."""
    docs = parsing.parse_documents(lines.select("path", "line_no", "value"))
    totals = without_stopwords(term_totals(tokenize(docs.select("text"), "whitespace")), stop_words)
    counts = totals.withColumnRenamed("n_rows", "n_lines")

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(df, counts_out, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(batch)
              .option("checkpointLocation", run.checkpoint))
    if once:
        writer = writer.trigger(availableNow=True)
    return _run(lines.sparkSession, writer, once)


def daily_topic_counts(spark: SparkSession, days_folder: str) -> DataFrame:
    """``(day, topic, n_lines)`` over all batches that :func:`score_lines` wrote
    to ``days_out``. Files of any day can arrive at any time."""
    batches = read_batches(spark, days_folder, "day date, topic int, n_lines bigint")
    return batches.groupBy("day", "topic").agg(F.sum("n_lines").cast("bigint").alias("n_lines"))
