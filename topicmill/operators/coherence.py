"""How often a topic's heaviest terms stand in the same documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_coherence(described: DataFrame, tokens: DataFrame) -> DataFrame:
    """``(topic, n_pairs, coherence)`` for ``described(topic, rank, term)`` over ``tokens(doc_id, tokens)``.

    A pair's value is ln((documents with both terms + 1) / documents with the heavier one); pairs
    whose heavier term no document holds are left out, and ``coherence`` is the mean of
    the others, null without any. Rows of one ``doc_id`` are one document, and repeats
    within it count once.
    """
    # A few terms for each topic: tokens are cut down to them before anything is shuffled.
    ranked = described.select("topic", "rank", "term").collect()
    terms = F.array(*map(F.lit, sorted({r["term"] for r in ranked}))).cast("array<string>")
    held = tokens.select("doc_id", F.explode(F.array_intersect("tokens", terms)).alias("term")).distinct()
    top = F.broadcast(described.select("topic", "rank", "term"))
    ranks = held.join(top, "term").groupBy("doc_id", "topic").agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
    # Each document's ranks of a topic, paired with themselves and with all lower ones.
    high = ranks.select("topic", "ranks", F.explode("ranks").alias("high"))
    both = high.select("topic", "high", F.explode("ranks").alias("low")).where("low >= high").groupBy("topic", "high", "low").count()
    pairs = described.select("topic", F.col("rank").alias("high")).join(described.select("topic", F.col("rank").alias("low")), "topic").where("low > high")
    alone = both.where("low = high").select("topic", "high", F.col("count").alias("alone"))
    together = both.where("low > high").withColumnRenamed("count", "together")
    value = F.log((F.coalesce("together", F.lit(0)) + 1) / F.col("alone"))
    found = pairs.join(alone, ["topic", "high"], "left").join(together, ["topic", "high", "low"], "left").withColumn("value", value)
    return found.groupBy("topic").agg(F.count("value").alias("n_pairs"), F.avg("value").alias("coherence"))
