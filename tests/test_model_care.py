"""Choosing, watching, updating and judging topic models, against brute force and stated laws."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicmill.operators import bags, em
from topicmill.operators.coherence import topic_coherence
from topicmill.session import checkpoint


@pytest.fixture(scope="module")
def counts(spark):
    rows = [(d, t, (d * t) % 3 + 1) for d in range(40) for t in range(12) if (d + t) % 4 < 2 + d % 2]
    return spark.createDataFrame(rows, "doc_id long, term_id int, n int").persist()


def weights(df):
    return {r["term_id"]: r["weights"] for r in df.collect()}


def test_a_hundred_topics_share_out_every_count(spark, counts, scratch):
    result = em.train_em(counts, 12, k=100, max_iter=2, alpha=5.0, eta=1.1, checkpoint_dir=f"{scratch}/saves", checkpoint_interval=1)
    total = {r["term_id"]: r["n"] for r in counts.groupBy("term_id").agg(F.sum("n").alias("n")).collect()}
    rows = em.topic_terms_long(result).collect()
    assert len(rows) == 1200 and all(r["weight"] > 0 for r in rows)
    for t, n in total.items():
        assert sum(r["weight"] for r in rows if r["term_id"] == t) == pytest.approx(n)
    assert spark.read.parquet(f"{scratch}/saves/update=000002/doc").count() == 40


def test_coherence_counts_documents_once(spark):
    described = spark.createDataFrame([(0, 1, "a"), (0, 2, "b"), (0, 3, "c"), (1, 1, "x"), (1, 2, "a"), (2, 1, "none"), (2, 2, "a")], "topic int, rank int, term string")
    lines = [(1, ["a", "b", "a"]), (1, ["c"]), (2, ["a", "b"]), (3, ["b", "x"]), (4, ["a"]), (5, []), (6, None)]
    held = defaultdict(set)
    for d, tokens in lines:
        held[d] |= set(tokens or [])
    have = lambda *terms: sum(set(terms) <= own for own in held.values())
    value = lambda v, w: math.log((have(v, w) + 1) / have(v))
    wanted = {0: (3, (value("a", "b") + value("a", "c") + value("b", "c")) / 3), 1: (1, value("x", "a")), 2: (0, None)}
    for rows in (lines, lines + lines[:3]):
        found = topic_coherence(described, spark.createDataFrame(rows, "doc_id long, tokens array<string>")).collect()
        assert {r["topic"]: (r["n_pairs"], r["coherence"] and pytest.approx(r["coherence"])) for r in found} == wanted
