"""Reports over a model's topic table and document mixtures.

Per-group top-n uses ``row_number`` over a window partitioned by the group
with ``rank <= n``; Spark plans this with a per-partition group limit before
the shuffle, so only n rows per group and partition move. Per-document top
topics sort inside the row: no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def topic_term_matrix(topic_terms: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """``(topic, term_id, term, weight, prob)``: every topic and term with the
    raw weight and the weight divided by the topic's total.

    The topic totals are k numbers; they are computed as a grouped aggregate
    and joined back with a broadcast of k rows. The vocabulary is joined
    without a hint: Spark broadcasts it only when its measured size is under
    the session's broadcast threshold.
    """
    long = topic_terms.select(F.col("term_id").cast("bigint").alias("term_id"),
                              F.posexplode("weights").alias("topic", "weight"))
    totals = long.groupBy("topic").agg(F.sum("weight").alias("__total"))
    out = long.join(F.broadcast(totals), "topic").withColumn("prob", F.col("weight") / F.col("__total"))
    if vocab is not None:
        out = out.join(vocab.select(F.col("term_id").cast("bigint"), "term"), "term_id", "left")
    else:
        out = out.withColumn("term", F.lit(None).cast("string"))
    return out.select(F.col("topic").cast("int"), "term_id", "term", "weight", "prob")


def describe_topics(topic_terms: DataFrame, vocab: DataFrame | None = None, n: int = 10) -> DataFrame:
    """The ``n`` heaviest terms of each topic: ``(topic, rank, term_id, term,
    weight)`` with weight normalised per topic; ties by smaller term id."""
    matrix = topic_term_matrix(topic_terms, None)
    w = Window.partitionBy("topic").orderBy(F.col("prob").desc(), F.col("term_id").asc())
    top = matrix.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    if vocab is not None:
        top = top.drop("term").join(vocab.select(F.col("term_id").cast("bigint"), "term"), "term_id", "left")
    return top.select("topic", F.col("rank").cast("int"), "term_id", "term", F.col("prob").alias("weight"))


def topic_labels(described: DataFrame) -> DataFrame:
    """One line per topic, ``Topic #i: w1 w2 ...`` heaviest first, from the
    output of :func:`describe_topics`."""
    grouped = described.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("t"))
    words = F.array_join(F.transform("t", lambda x: x["term"]), " ")
    return grouped.select("topic", F.concat(F.lit("Topic #"), F.col("topic").cast("string"), F.lit(": "), words)
                          .alias("label"))


def term_dominant_topic(topic_terms: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """Each term's heaviest topic (ties to the smaller topic) and its share of
    the term's total weight. Row-local: no shuffle apart from the vocabulary
    lookup."""
    zipped = F.arrays_zip(F.col("weights").alias("w"), F.sequence(F.lit(0), F.size("weights") - 1).alias("t"))
    # Sort by weight descending, topic ascending; the first element wins.
    ordered = F.array_sort(zipped, lambda a, b: F.when(a["w"] > b["w"], -1).when(a["w"] < b["w"], 1)
                           .otherwise(F.when(a["t"] < b["t"], -1).when(a["t"] > b["t"], 1).otherwise(0)))
    best = ordered.getItem(0)
    total = F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + x)
    out = topic_terms.select(F.col("term_id").cast("bigint").alias("term_id"), best["t"].cast("int").alias("topic"),
                             (best["w"] / total).alias("share"))
    if vocab is not None:
        out = out.join(vocab.select(F.col("term_id").cast("bigint"), "term"), "term_id", "left")
    else:
        out = out.withColumn("term", F.lit(None).cast("string"))
    return out.select("term_id", "term", "topic", "share")


def top_topics_per_document(doc_topics: DataFrame, n: int = 1, key: str = "doc_id") -> DataFrame:
    """The ``min(n, k)`` heaviest topics of each document, ties to the smaller
    topic: ``(key, rank, topic, weight)``. Weights are not renormalised."""
    zipped = F.arrays_zip(F.col("weights").alias("w"), F.sequence(F.lit(0), F.size("weights") - 1).alias("t"))
    ordered = F.array_sort(zipped, lambda a, b: F.when(a["w"] > b["w"], -1).when(a["w"] < b["w"], 1)
                           .otherwise(F.when(a["t"] < b["t"], -1).when(a["t"] > b["t"], 1).otherwise(0)))
    kept = F.slice(ordered, 1, n)
    return doc_topics.select(key, F.posexplode(kept).alias("pos", "z")).select(
        key, (F.col("pos") + 1).cast("int").alias("rank"), F.col("z.t").cast("int").alias("topic"),
        F.col("z.w").alias("weight"))


def top_documents_per_topic(doc_topics: DataFrame, n: int = 10, key: str = "doc_id") -> DataFrame:
    """For every topic, the ``n`` documents with the largest weight on it
    (ties to the smaller id): ``(topic, rank, key, weight)``."""
    long = doc_topics.select(key, F.posexplode("weights").alias("topic", "weight"))
    w = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col(key).asc())
    top = long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return top.select(F.col("topic").cast("int"), F.col("rank").cast("int"), key, "weight")


def dominant_topic(weights: str = "weights"):
    """Column: position of the largest weight, ties to the smaller position;
    null for an all-zero mixture."""
    mx = F.array_max(weights)
    return F.when(mx > 0, F.array_position(weights, mx) - 1).cast("int")
