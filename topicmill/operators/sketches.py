"""Approximate corpus statistics in one pass with bounded memory.

* Distinct terms per group: HyperLogLog++ (``approx_count_distinct``) with
  1% relative standard deviation.
* Heavy-hitter terms: Spark's ``approx_top_k`` frequent-items sketch, merged
  across partitions; items are reported with their estimated counts.
* Document-length quantiles: ``percentile_approx`` (Greenwald-Khanna) with a
  rank error of 1/accuracy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(tokens: DataFrame, group: str, rsd: float = 0.01) -> DataFrame:
    """``(group, approx_terms)``: estimated distinct tokens per group."""
    terms = tokens.select(group, F.explode("tokens").alias("term"))
    return terms.groupBy(group).agg(F.approx_count_distinct("term", rsd).cast("bigint").alias("approx_terms"))


def heavy_hitters(tokens: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Terms with at least ``support`` of all tokens, with counts off by at
    most ``error`` of all tokens; terms below half the support are left out.

    The frequent-items sketch tracks ``ceil(4 / error)`` items: its count
    error is below 3.5 N / tracked. At most ``1 / support`` terms can reach the
    support, so twice that many candidates are kept.
    """
    tracked = int(2 ** math.ceil(math.log2(4.0 / error)))
    keep = int(math.ceil(2.0 / support))
    terms = tokens.select(F.explode("tokens").alias("term"))
    sketch = terms.agg(
        F.expr(f"approx_top_k(term, {keep}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    items = sketch.select(F.explode("top").alias("it"), "n").select(
        F.col("it.item").alias("term"), F.col("it.count").cast("bigint").alias("approx_count"), "n")
    threshold = F.col("n") * F.lit(0.75 * support)
    return items.where(F.col("approx_count") >= threshold).select("term", "approx_count")


def doc_length_quantiles(tokens: DataFrame, qs: list[float], accuracy: int = 100000,
                         key: str = "doc_id") -> DataFrame:
    """``(q, tokens)``: approximate quantiles of document length, where lines
    sharing a key form one document."""
    lengths = tokens.groupBy(key).agg(F.sum(F.size("tokens")).alias("len"))
    arr = lengths.agg(F.percentile_approx("len", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("tokens"))
    return arr.select(F.explode(pairs).alias("z")).select(F.col("z.q").alias("q"),
                                                        F.col("z.tokens").cast("bigint").alias("tokens"))
