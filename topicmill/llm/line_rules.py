"""Quality rules on words and lines, with line frequencies across documents.

Lines that many different documents of one host carry are navigation, banners
or footers. They are found by hashing normalised lines and counting distinct
documents for each host. They are removed, and a document that has too few words
left without them is rejected. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.shared import stage

_BLANKS = "\t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 5
_BROADCAST_BYTES = 32 << 20


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, _BLANKS, " " * len(_BLANKS)), " "), "")


def _has_word(line: Column) -> Column:
    return F.trim(F.translate(line, _BLANKS, " " * len(_BLANKS))) != ""


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), _has_word)


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case, without digits, punctuation and blanks."""
    return F.xxhash64(F.lower(F.translate(line, "0123456789.,;:!?()[]-_'\"" + _BLANKS + " ", "")))


def word_rules(docs: DataFrame) -> DataFrame:
    """Add word and line counts to ``docs(text, ...)``; null texts count as empty.

    ``word_chars`` are characters in words, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in runs of five that stand in the text more than
    once. ``base_failed`` marks texts under 10 words or with more than a fifth
    of their words in such runs.
    """
    text = F.coalesce("text", F.lit(""))
    # Each step refers to the arrays of the one before more than once, so they are computed once.
    out = docs.withColumns({"_words": _words(text), "_lines": _lines(text)})
    runs = F.transform("_words", lambda w, i: F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, _WINDOW))))
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "_runs": F.when(F.size("_words") >= _WINDOW, F.slice(runs, F.lit(1), F.greatest(F.size("_words") - (_WINDOW - 1), F.lit(0)))).otherwise(F.array().cast("array<bigint>")),
    })
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed))
    again = F.filter("_sorted", lambda x, i: (F.coalesce(F.get("_sorted", i - 1)["h"] == x["h"], F.lit(False))) | F.coalesce(F.get("_sorted", i + 1)["h"] == x["h"], F.lit(False)))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("next")),
        lambda acc, i: F.struct((acc["n"] + _WINDOW - F.greatest(acc["next"] - i, F.lit(0))).alias("n"), (i + _WINDOW).alias("next")),
    )["n"]
    out = out.withColumns({
        "word_chars": F.char_length(F.translate(text, _BLANKS + " ", "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, _SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    })
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return out.withColumn("base_failed", failed).drop("_words", "_lines", "_runs", "_sorted")


def _host(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _small(df: DataFrame, hashes: Column) -> DataFrame:
    """``df(host, ...)`` written out, and sent to every executor in joins if its hosts and ``hashes`` of 8 bytes are small."""
    df = stage(df)
    size = df.select(F.sum(F.octet_length("host") + 8 * hashes + 64)).first()[0]
    return F.broadcast(df) if (size or 0) <= _BROADCAST_BYTES else df


def frequent_lines(docs: DataFrame, host: str, least: int = 10) -> DataFrame:
    """``(host, doc, lines)``: for each text, by its hash, those of its lines that too many documents of its host carry.

    A line is above the limit in ``least`` or more distinct documents, however
    many the host has. Copies with equal text count as one document. Lines are
    given as hashes; texts without such lines have no row.
    """
    own = docs.where(F.col("text").isNotNull()).select(_host(host).alias("host"), F.xxhash64("text").alias("doc"), F.array_distinct(F.transform(_lines(F.col("text")), line_hash)).alias("lines"))
    lines = stage(own.select("host", "doc", F.explode("lines").alias("line")))
    frequent = lines.groupBy("host", "line").agg(F.count_distinct("doc").alias("n")).where(F.col("n") >= least).select("host", "line")
    return lines.join(_small(frequent, F.lit(1)), ["host", "line"]).groupBy("host", "doc").agg(F.collect_set("line").alias("lines"))


def judge_lines(docs: DataFrame, host: str, least: int = 10, min_words: int = 10) -> DataFrame:
    """``docs`` with the columns of ``word_rules``, ``clean_text``, ``n_common_words`` and ``kept``.

    ``clean_text`` is the text without the lines above the limit of
    ``frequent_lines``, and ``n_common_words`` are the words it lost. A document
    is kept if it passes the word rules and has ``min_words`` words in
    ``clean_text``. ``text`` stays as it is. Documents without a
    host form one group. Every row is returned.
    """
    common = _small(frequent_lines(docs, host, least), 1 + F.size("lines")).withColumnsRenamed({"host": "_host", "doc": "_doc", "lines": "_common"})
    judged = docs.join(common, (_host(host) == F.col("_host")) & (F.xxhash64("text") == F.col("_doc")), "left")
    clean = F.filter(F.split("text", "\n"), lambda x: ~(_has_word(x) & F.array_contains("_common", line_hash(x))))
    judged = judged.withColumn("clean_text", F.when(F.col("_common").isNull(), F.col("text")).otherwise(F.array_join(clean, "\n")))
    left = F.when(F.col("_common").isNull(), F.col("n_words")).otherwise(F.size(_words(F.coalesce("clean_text", F.lit("")))))
    judged = word_rules(judged).withColumn("n_common_words", (F.col("n_words") - left).cast("long")).drop("_host", "_doc", "_common")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_common_words") >= min_words))
