"""Approximate statistics checked against exact brute-force answers."""

import os

from pyspark.sql import functions as F

from topicmill.plans import corpus


def _tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_terms_within_five_percent(spark, data_root):
    d = _tables(data_root)
    approx = {r["source"]: r["approx_terms"] for r in corpus.approx_distinct_terms(spark, d).collect()}
    toks = corpus.remove_stopwords_query(spark, d).withColumn("source", F.split("path", "/")[1])
    exact = {r["source"]: r["n"] for r in toks.select("source", F.explode("tokens").alias("t"))
             .groupBy("source").agg(F.count_distinct("t").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for s, n in exact.items():
        assert abs(approx[s] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, data_root):
    d = _tables(data_root)
    got = {r["term"]: r["approx_count"] for r in corpus.approx_top_terms(spark, d).collect()}
    toks = corpus.remove_stopwords_query(spark, d).select(F.explode("tokens").alias("t"))
    exact = {r["t"]: r["n"] for r in toks.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    for term, n in exact.items():
        if n >= 0.001 * total:
            assert term in got
    for term, est in got.items():
        assert exact[term] >= 0.0005 * total
        assert abs(est - exact[term]) <= 0.0001 * total


def test_length_quantiles_rank_error(spark, data_root):
    d = _tables(data_root)
    got = {r["q"]: r["tokens"] for r in corpus.approx_doc_length_quantiles(spark, d).collect()}
    toks = corpus.tokenize_whitespace(spark, d)
    lengths = sorted(r["n"] for r in toks.groupBy("doc_id").agg(F.sum(F.size("tokens")).alias("n")).collect())
    n_docs = len(lengths)
    for q, value in got.items():
        below = sum(1 for x in lengths if x < value)
        upto = sum(1 for x in lengths if x <= value)
        # Some rank of the value lies within 0.001 D of q D.
        assert below - 0.001 * n_docs - 1 <= q * n_docs <= upto + 0.001 * n_docs + 1
