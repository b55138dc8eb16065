"""Text sources: corpus lines, whole files, stop-word files and the legacy
vocabulary format.

Every reader takes paths as arguments and returns a DataFrame; nothing is
read on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicmill.functions.text import stopword_pieces


def split_paths(paths: str | Iterable[str]) -> list[str]:
    """Accept a comma-separated string of paths or an iterable of paths."""
    if isinstance(paths, str):
        items = paths.split(",")
    else:
        items = list(paths)
    out = [p.strip() for p in items if p and p.strip()]
    if not out:
        raise ValueError("no input paths given")
    return out


_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _bare_path(path: str) -> str:
    """A path without scheme and authority, without a trailing slash."""
    bare = re.sub(_SCHEME, "", path.strip())
    return "/" + bare.strip("/")


def file_path_column(root: str | None = None):
    """The path of the file a row came from, relative to ``root`` when the file lies below it."""
    return relative_path(F.col("_metadata.file_path"), root)


def relative_path(uri: Column, root: str | None = None) -> Column:
    """The path in a file's URI, decoded and made relative to ``root`` when it lies below it."""
    decoded = F.try_url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    bare = F.regexp_replace(decoded, _SCHEME, "")
    if not root:
        return bare
    prefix = _bare_path(root) + "/"
    return F.when(bare.startswith(prefix), F.substr(bare, F.lit(len(prefix) + 1))).otherwise(bare)


def read_lines(spark: SparkSession, paths: str | Iterable[str], root: str | None = None) -> DataFrame:
    """Every line of every file under the given files or folders, repeats kept.

    Returns ``(path, value)``; ``path`` is relative to ``root`` when given.
    Folders are read recursively. Lines are split by Spark's line reader, so
    large files are split across tasks.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(split_paths(paths))
    return df.select(file_path_column(root).alias("path"), F.col("value"))


def read_whole_files(spark: SparkSession, paths: str | Iterable[str], root: str | None = None) -> DataFrame:
    """One row per file: ``(doc_id, path, text)``.

    ``text`` is the whole file exactly (line breaks, CR LF and a byte-order
    mark kept; an empty file gives an empty string). The binary file source is
    used because the text source returns no row for an empty file. ``doc_id`` is
    ``xxhash64`` of the relative path, so it is stable across runs.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(split_paths(paths))
    found = files.select(file_path_column(root).alias("path"), F.decode("content", "UTF-8").alias("text"))
    # Spark lists zero-length files but does not scan them.
    listed = spark.createDataFrame([(uri,) for uri in files.inputFiles()], "uri string")
    listed = listed.select(relative_path(F.col("uri"), root).alias("path"))
    empty = listed.join(files.select(file_path_column(root).alias("path")), "path", "left_anti")
    df = found.unionByName(empty.withColumn("text", F.lit("")))
    return df.select(F.xxhash64("path").alias("doc_id"), "path", "text")


def stopwords_from_lines(lines: DataFrame) -> DataFrame:
    """Distinct stop words from stop-word file lines (a ``value`` column)."""
    words = lines.select(F.explode(stopword_pieces("value")).alias("word"))
    return words.distinct()


def read_stopwords(spark: SparkSession, paths: str | Iterable[str] | None) -> DataFrame:
    """Distinct words of the stop-word files; no path gives no words."""
    if not paths:
        return spark.createDataFrame([], "word string")
    return stopwords_from_lines(read_lines(spark, paths))


def vocabulary_from_lines(lines: DataFrame) -> DataFrame:
    """The legacy ``term index`` lookup from vocabulary lines.

    ``lines`` has ``path``, ``line_no`` and ``value``; the file order is
    ``(path, line_no)``. A value is split at every single space (trailing
    empty pieces dropped); the first piece is the term, the second the index.
    For a term on several lines the last line wins; an index that is not all
    ASCII digits leaves the term without an entry.
    """
    parts = F.split(F.regexp_replace(F.coalesce(F.col("value"), F.lit("")), " +$", ""), " ")
    pieces = lines.select(
        "path", "line_no",
        F.try_element_at(parts, F.lit(1)).alias("term"),
        F.try_element_at(parts, F.lit(2)).alias("idx"),
    ).where(F.col("idx").isNotNull())
    last = Window.partitionBy("term").orderBy(F.col("path").desc(), F.col("line_no").desc())
    latest = pieces.withColumn("__rn", F.row_number().over(last)).where(F.col("__rn") == 1)
    return latest.where(F.col("idx").rlike("^[0-9]+$")).select(
        "term", F.col("idx").try_cast("int").alias("term_id")
    ).where(F.col("term_id").isNotNull())


def read_vocabulary(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read a legacy ``term index`` vocabulary folder (files in id order)."""
    raw = spark.read.text(split_paths(paths)).select(file_path_column().alias("path"), "value")
    # Line numbers within a file are the order of the reader's rows.
    numbered = raw.withColumn("line_no", F.monotonically_increasing_id())
    return vocabulary_from_lines(numbered)
