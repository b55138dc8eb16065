"""URL filtering by rules and by gradient-boosted trees on lexical features.

Trees are trained from labelled URLs on how an address is written: its length
and depth, digits, hyphens, character entropy, parameters, and how often its
suffix was unwanted. Features and rules are Spark expressions; training and
scoring use Spark's own gradient-boosted trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.shared import stage

#: ``(host, path, verdict)``.
Rule = tuple[str, str, str]

FEATURES = ("url_length", "host_length", "depth", "host_labels", "digit_ratio", "hyphens", "longest_label", "vowel_ratio", "entropy", "parameters", "query_length", "suffix_rate")

_BROADCAST_ROWS = 100_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"(?s)^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def _entropy(text: Column) -> Column:
    """Bits a character, by the frequencies of the characters in ``text``."""
    counts = F.transform(F.array_distinct(F.filter(F.split(text, ""), lambda c: c != "")), lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text))
    return F.aggregate(counts, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``suffix`` and the features but ``suffix_rate`` to ``urls(url, ...)``."""
    host, path = url_parts(F.col("url"))
    url, count = F.coalesce("url", F.lit("")), lambda text, c: (F.length(text) - F.length(F.translate(text, c, ""))).cast("double")
    out = urls.withColumns({"host": host, "path": path})
    length = lambda text: F.greatest(F.length(text), F.lit(1))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return out.withColumns({
        "suffix": F.substring_index("host", ".", -1),
        "url_length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double"), "host_labels": count(F.col("host"), "."),
        "digit_ratio": count(url, "0123456789") / length(url), "hyphens": count(F.col("host"), "-_"),
        "longest_label": F.array_max(F.transform(F.split("host", r"\."), F.length)).cast("double"),
        "vowel_ratio": count(F.col("host"), "aeiou") / length(F.col("host")), "entropy": _entropy(F.col("host")),
        "parameters": F.when(query == "", 0.0).otherwise(count(query, "&") + 1), "query_length": F.length(query).cast("double"),
    })


def _with_suffix_rate(urls: DataFrame, suffixes: DataFrame, mean: float) -> DataFrame:
    known = suffixes.select(F.col("suffix").alias("_suffix"), F.col("rate").alias("_rate"))
    return urls.join(known, F.col("suffix") == F.col("_suffix"), "left").withColumn("suffix_rate", F.coalesce("_rate", F.lit(mean))).drop("_suffix", "_rate")


class UrlClassifier:
    """Gradient-boosted trees with ``suffixes(suffix, rate)``, the suffix statistics of all labelled URLs."""

    def __init__(self, model: GBTClassificationModel | None, suffixes: DataFrame | None, mean: float):
        self.model, self.suffixes, self.mean = model, suffixes, mean

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``unwanted``, the probability of label 1, to ``urls`` with lexical features."""
        if self.model is None:
            return urls.withColumn("unwanted", F.lit(self.mean))
        ready = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(_with_suffix_rate(urls, self.suffixes, self.mean))
        return self.model.transform(ready).withColumn("unwanted", vector_to_array("probability")[1]).drop("_features", "rawPrediction", "probability", "prediction", "suffix_rate")


def train_url_classifier(labelled: DataFrame, rows: int = 10_000, trees: int = 10) -> UrlClassifier:
    """Train from ``labelled(url, label)``, 1 for unwanted.

    Trees are grown on at most ``rows`` URLs, chosen by hash. The rate of label 1
    for each suffix, smoothed towards the mean, is that of all labelled URLs.
    Without both labels every URL gets the mean.
    """
    known = labelled.where(F.col("url").isNotNull() & F.col("label").isin(0, 1)).select("url", F.col("label").cast("double").alias("label"))
    counts = stage(known.groupBy(F.substring_index(url_parts(F.col("url"))[0], ".", -1).alias("suffix")).agg(F.count("*").alias("n"), F.sum("label").alias("ones")))
    total = counts.agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"), F.count("*").alias("suffixes")).first()
    mean = (total.ones or 0.0) / max(total.n or 0, 1)
    if not 0 < mean < 1:
        return UrlClassifier(None, None, mean)
    suffixes = counts.select("suffix", ((F.col("ones") + 10 * mean) / (F.col("n") + 10)).alias("rate"))
    if total.suffixes <= _BROADCAST_ROWS:
        suffixes = F.broadcast(suffixes)
    featured = stage(lexical_features(known.orderBy(F.xxhash64("url"), "label").limit(rows)))
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(_with_suffix_rate(featured, suffixes, mean))
    model = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=trees, maxDepth=4, seed=7).fit(ready.select("_features", "label"))
    return UrlClassifier(model, suffixes, mean)


def _matches(rule: Rule) -> Column:
    host, path, _ = rule
    return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)


def judge_urls(urls: DataFrame, rules: Sequence[Rule], classifier: UrlClassifier, block_from: float = 0.5) -> DataFrame:
    """Add ``host, path, rule, verdict`` and ``unwanted`` to every row of ``urls(url, ...)``.

    A rule fits its host and all hosts below it where the path starts with the
    rule's; the longest fitting rule decides. Other URLs are blocked from
    ``block_from`` on the classifier's scale. Null URLs have no host and are
    judged by the classifier like an empty one.
    """
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict", "unwanted")]
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    pick = lambda value: reduce(lambda chain, r: chain.when(_matches(r), value(r)), ordered, F.when(F.lit(False), F.lit(None).cast("string")))
    scored = classifier.score(lexical_features(urls.select(own)))
    return scored.withColumn("rule", pick(lambda r: r[0] + r[1])).withColumn(
        "verdict", F.coalesce(pick(lambda r: r[2]), F.when(F.col("unwanted") >= block_from, "block").otherwise("allow"))
    ).select(*own, "host", "path", "rule", "verdict", "unwanted")
