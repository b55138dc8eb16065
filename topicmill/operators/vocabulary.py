"""Vocabularies, term counts and the corpus-level reports built from them.

Token rows are reduced early: every pipeline first groups by
``(doc_id, term)`` (map-side partial aggregation, then a shuffle hashed on both
columns), so a hot document id is spread over many tasks and a document never
contributes more than one row per distinct term afterwards.

Joins against a vocabulary broadcast it only when its size is bounded by a
cap the caller chose; otherwise they fall back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicmill.session import checkpoint

# A vocabulary with at most this many terms is broadcast to every task.
# 2M terms of ~16 bytes plus an id is well under the default 8 GB broadcast limit
# and small next to executor memory.
BROADCAST_VOCAB_MAX = 2_000_000


def _lookup(vocab: DataFrame, size_bound: int | None) -> DataFrame:
    """Broadcast ``vocab`` when its row count is known to be small."""
    if size_bound is not None and size_bound <= BROADCAST_VOCAB_MAX:
        return F.broadcast(vocab)
    return vocab


def explode_tokens(tokens: DataFrame, key: str = "doc_id", col: str = "tokens") -> DataFrame:
    """One row per token: ``(key, term)``."""
    return tokens.select(key, F.explode(col).alias("term"))


def doc_term_counts(tokens: DataFrame, key: str = "doc_id", col: str = "tokens", keep_empty: bool = False) -> DataFrame:
    """``(key, term, n)``: occurrences of each term per document. Lines that
    share a key merge into one document. With ``keep_empty`` a document with
    no token at all keeps one row ``(key, null, 0)``, so the table also counts
    documents."""
    if keep_empty:
        flat = tokens.select(key, F.explode_outer(col).alias("term"))
        return flat.groupBy(key, "term").agg(F.count("term").alias("n"))
    return explode_tokens(tokens, key, col).groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))


def term_stats(doc_terms: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(term, term_count, doc_count)`` from per-document term counts."""
    return doc_terms.where(F.col("term").isNotNull()).groupBy("term").agg(
        F.sum("n").cast("bigint").alias("term_count"),
        F.count(F.lit(1)).cast("bigint").alias("doc_count"),
    )


def dense_ids(df: DataFrame, order: list, id_col: str = "term_id") -> DataFrame:
    """Number the rows of ``df`` 0, 1, 2, ... in ``order`` without moving the
    whole table to one task.

    The table is range-partitioned and sorted, checkpointed so that both passes
    see the same rows, counted per partition (one small row per partition goes
    to the driver), and numbered with each partition's offset.
    """
    sorted_df = checkpoint(df.orderBy(*order).withColumn("__pid", F.spark_partition_id())
                           .withColumn("__mid", F.monotonically_increasing_id()))
    sizes = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")).collect()
    offsets = []
    running = 0
    for row in sorted(sizes, key=lambda r: r["__pid"]):
        offsets.append((row["__pid"], running - row["__first"]))
        running += row["__n"]
    spark = df.sparkSession
    offs = spark.createDataFrame(offsets, "__pid int, __off bigint")
    out = sorted_df.join(F.broadcast(offs), "__pid").withColumn(id_col, (F.col("__mid") + F.col("__off")).cast("int"))
    return out.drop("__pid", "__mid", "__off")


def most_frequent(stats: DataFrame, size: int | None = 10000) -> DataFrame:
    """The ``size`` rows of ``stats(term, term_count, ...)`` with the highest counts and their ``term_id``, 0 the most frequent.

    Ties go to the smaller term in code-point order. ``size`` of ``None`` or -1 keeps every term.
    """
    order = [F.col("term_count").desc(), F.col("term").asc()]
    if size is None or size < 0:
        return dense_ids(stats, order)
    if size == 0:
        raise ValueError("vocabulary size must be positive, None or -1")
    # Sort plus limit plans as a per-partition top-k and a bounded merge.
    top = stats.orderBy(*order).limit(size)
    return top.withColumn("term_id", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def vocabulary_by_frequency(doc_terms: DataFrame, size: int | None = 10000) -> DataFrame:
    """The ``size`` terms of :func:`most_frequent` as ``(term_id, term, term_count, doc_count)``."""
    return most_frequent(term_stats(doc_terms), size).select("term_id", "term", "term_count", "doc_count")


def vocabulary_alphabetical(doc_terms: DataFrame) -> DataFrame:
    """Every term, with ids in ascending code-point order of the term."""
    stats = term_stats(doc_terms)
    return dense_ids(stats, [F.col("term").asc()]).select("term_id", "term", "term_count", "doc_count")


def count_terms(doc_terms: DataFrame, vocab: DataFrame, vocab_size: int | None = None,
                key: str = "doc_id", max_terms: int | None = None) -> DataFrame:
    """``(key, term_id, n)`` for known terms; unknown terms are dropped.

    ``vocab`` is ``(term_id, term)``; ``vocab_size`` is an upper bound on its
    rows used to decide on a broadcast. ``max_terms`` keeps only ids below it.
    """
    lookup = vocab.select("term", "term_id")
    if max_terms is not None:
        lookup = lookup.where((F.col("term_id") >= 0) & (F.col("term_id") < max_terms))
    joined = doc_terms.join(_lookup(lookup, vocab_size), "term")
    return joined.select(key, "term_id", F.col("n").cast("bigint").alias("n"))


def token_vocab_counts(tokens: DataFrame, vocab: DataFrame, vocab_size: int | None, key: str = "doc_id",
                       max_terms: int | None = None) -> DataFrame:
    """Count each document's tokens against ``vocab`` keeping unknown tokens.

    Returns ``(key, term_id, n)`` where ``term_id`` is null for the
    document's unknown tokens (their total count) and a document without any
    token has one row ``(key, null, 0)``. Every document therefore has at least
    one row, which lets later steps keep it without a join back to the
    documents.
    """
    lookup = vocab.select("term", "term_id")
    if max_terms is not None:
        lookup = lookup.where((F.col("term_id") >= 0) & (F.col("term_id") < max_terms))
    exploded = tokens.select(key, F.explode_outer("tokens").alias("term"))
    if vocab_size is not None and vocab_size <= BROADCAST_VOCAB_MAX:
        joined = exploded.join(F.broadcast(lookup), "term", "left")
        return joined.groupBy(key, "term_id").agg(F.count("term").alias("n"))
    # A shuffled join gathers each term in one task, so a document sends a term only once.
    counted = exploded.groupBy(key, "term").agg(F.count("term").alias("n"))
    return counted.join(lookup, "term", "left").groupBy(key, "term_id").agg(F.sum("n").alias("n"))


def out_of_vocabulary(tokens: DataFrame, vocab: DataFrame, vocab_size: int | None, key: str = "doc_id") -> DataFrame:
    """Per document: all tokens and those the vocabulary does not know."""
    counts = token_vocab_counts(tokens, vocab, vocab_size, key)
    return counts.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("n_tokens"),
        F.sum(F.when(F.col("term_id").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_oov"),
    )


def unknown_terms(tokens: DataFrame, vocab: DataFrame, vocab_size: int | None, stop_words: list[str],
                  key: str = "doc_id") -> DataFrame:
    """Distinct tokens unknown to the vocabulary and not stop words, with
    their occurrences and the number of documents containing them."""
    lowered = sorted({w.lower() for w in stop_words})
    per_doc = doc_term_counts(tokens, key)
    known = vocab.select("term")
    unknown = per_doc.join(_lookup(known, vocab_size), "term", "left_anti")
    stops = F.array(*[F.lit(w) for w in lowered]) if lowered else F.array().cast("array<string>")
    totals = unknown.groupBy("term").agg(
        F.sum("n").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).cast("bigint").alias("n_docs")
    )
    return totals.where(~F.array_contains(stops, F.lower(F.col("term"))))


def corpus_summary(docs: DataFrame, counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row: documents, vocabulary terms, document-term pairs and tokens."""
    zero = F.lit(0).cast("bigint")
    parts = (
        docs.select("doc_id").distinct()
        .select(F.lit(1).cast("bigint").alias("n_docs"), zero.alias("n_terms"), zero.alias("n_pairs"),
                zero.alias("n_tokens"))
        .unionByName(vocab.select(zero.alias("n_docs"), F.lit(1).cast("bigint").alias("n_terms"),
                                  zero.alias("n_pairs"), zero.alias("n_tokens")))
        .unionByName(counts.select(zero.alias("n_docs"), zero.alias("n_terms"), F.lit(1).cast("bigint").alias("n_pairs"),
                                   F.col("n").cast("bigint").alias("n_tokens")))
    )
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                       for c in ("n_docs", "n_terms", "n_pairs", "n_tokens")])


def top_terms_per_group(tokens: DataFrame, group: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent terms of each group, ties by term.

    Returns ``(group, rank, term, n)``. Counting is a grouped aggregate with
    partial aggregation; the ranking window keeps only ``n`` rows per group
    (Spark plans it with a per-partition group limit).
    """
    counts = tokens.select(group, F.explode("tokens").alias("term")).groupBy(group, "term").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(group, F.col("rank").cast("int"), "term", F.col("n").cast("bigint"))


def tfidf(doc_terms: DataFrame, n_docs: int | DataFrame, max_df: float = 0.95, min_df: int = 2,
          max_features: int | None = 1000, key: str = "path") -> DataFrame:
    """tf-idf weights after document-frequency pruning, L2-normalised per
    document: ``raw = n * (ln((1 + N) / (1 + df)) + 1)``.

    ``doc_terms`` is ``(key, term, n)``. Terms with ``min_df <= df <=
    max_df * N`` are kept, then the ``max_features`` with the highest total
    count (ties by term). Returns ``(key, term, weight)``.
    """
    if isinstance(n_docs, DataFrame):
        n_docs = n_docs.collect()[0][0]
    n = float(n_docs)
    stats = term_stats(doc_terms.withColumnRenamed(key, "doc_id"))
    kept = stats.where((F.col("doc_count") >= min_df) & (F.col("doc_count") <= F.lit(max_df * n)))
    if max_features is not None:
        kept = kept.orderBy(F.col("term_count").desc(), F.col("term").asc()).limit(max_features)
        kept = F.broadcast(kept)
    idf = F.log(F.lit(1.0 + n) / (F.lit(1.0) + F.col("doc_count"))) + F.lit(1.0)
    raw = doc_terms.join(kept.select("term", idf.alias("idf")), "term").withColumn("raw", F.col("n") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight"))
