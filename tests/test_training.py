"""Training behaviour: partition independence, resume after a stop, planted
topics, and the job's option checks."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from topicmill.functions.hashing import md5_starts
from topicmill.functions.text import lowered
from topicmill.operators import bags, em
from topicmill.operators.tokens import tokenize
from topicmill.plans.pipeline import documents_from_table, prepare

WORDS = [[f"{theme}{i}" for i in range(20)] for theme in ("apple", "motor", "river")]


def _planted(spark, n_docs=300, length=50, seed=7):
    rnd = random.Random(seed)
    rows = [(d, " ".join(rnd.choice(WORDS[d % 3]) for _ in range(length))) for d in range(n_docs)]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def _theme_of(term):
    return next(i for i, ws in enumerate(WORDS) if term in ws)


def _top_themes(topic_terms, vocab, k):
    terms = {r["term_id"]: r["term"] for r in vocab.collect()}
    themes = []
    for t in range(k):
        ranked = sorted(topic_terms.collect(), key=lambda r: -r["weights"][t])[:10]
        themes.append({_theme_of(terms[r["term_id"]]) for r in ranked})
    return themes


def test_em_recovers_planted_topics(spark):
    prep = prepare(documents_from_table(_planted(spark)), size=None, use_stop_words=False)
    result = em.train_em(prep.counts, prep.vocab_size, k=3, max_iter=30, alpha=1.1, eta=1.1, seed=0)
    themes = _top_themes(em.topic_terms_table(result), prep.vocab, 3)
    assert all(len(t) == 1 for t in themes)
    assert {next(iter(t)) for t in themes} == {0, 1, 2}


def test_em_does_not_depend_on_partitioning(spark):
    prep = prepare(documents_from_table(_planted(spark, 60, 20)), size=None, use_stop_words=False)
    a = em.train_em(prep.counts.repartition(3), prep.vocab_size, k=3, max_iter=3, alpha=1.5, eta=1.2, seed=4)
    b = em.train_em(prep.counts.repartition(7).orderBy(F.rand(5)), prep.vocab_size, k=3, max_iter=3, alpha=1.5,
                    eta=1.2, seed=4)
    wa = {r["term_id"]: r["weights"] for r in em.topic_terms_table(a).collect()}
    wb = {r["term_id"]: r["weights"] for r in em.topic_terms_table(b).collect()}
    for t in wa:
        assert wa[t] == pytest.approx(wb[t], rel=1e-9)


def test_em_sums_are_consistent(spark):
    prep = prepare(documents_from_table(_planted(spark, 60, 20)), size=None, use_stop_words=False)
    result = em.train_em(prep.counts, prep.vocab_size, k=3, max_iter=2, alpha=1.5, eta=1.2, seed=4, with_trace=True)
    totals = {r["term_id"]: r["n"] for r in prep.counts.groupBy("term_id").agg(F.sum("n").alias("n")).collect()}
    for r in em.topic_terms_table(result).collect():
        assert sum(r["weights"]) == pytest.approx(totals[r["term_id"]])
    assert len(result.trace) == 3


def test_em_resumes_after_stop(spark, scratch):
    prep = prepare(documents_from_table(_planted(spark, 60, 20)), size=None, use_stop_words=False)
    args = dict(k=3, max_iter=6, alpha=1.5, eta=1.2, seed=4, checkpoint_dir=f"{scratch}/saves", checkpoint_interval=2)
    first = em.train_em(prep.counts, prep.vocab_size, stop_after=3, **args)
    assert not first.finished and first.updates == 3
    resumed = em.train_em(prep.counts, prep.vocab_size, **args)
    assert resumed.finished and resumed.updates == 6
    plain = em.train_em(prep.counts, prep.vocab_size, k=3, max_iter=6, alpha=1.5, eta=1.2, seed=4)
    wa = {r["term_id"]: r["weights"] for r in em.topic_terms_table(resumed).collect()}
    wb = {r["term_id"]: r["weights"] for r in em.topic_terms_table(plain).collect()}
    for t in wa:
        assert wa[t] == pytest.approx(wb[t], rel=1e-9)


def test_em_rejects_priors_at_or_below_one(spark):
    counts = spark.createDataFrame([(1, 0, 1)], "doc_id bigint, term_id int, n bigint")
    with pytest.raises(ValueError):
        em.train_em(counts, 1, k=2, alpha=1.0, eta=1.1)


def test_start_hash_equals_md5():
    heads = [f"{seed}:{doc}:{term}:" for seed in (0, 42) for doc in (0, 7, -(2**63), 2**63 - 1, 12345) for term in (0, 99, 9999)]
    tails = [str(i) for i in (0, 9, 10, 99, 100, 9999)]
    expected = [[int(hashlib.md5((head + tail).encode()).hexdigest()[:8], 16) for head in heads] for tail in tails]
    assert md5_starts(pa.array(heads), tails).tolist() == expected


def test_start_state_is_made_in_bounded_pieces(spark, monkeypatch):
    docs = spark.createDataFrame([(d, list(range(50)), [1.0] * 50) for d in range(40)], "doc_id bigint, terms array<int>, n array<double>").coalesce(1)
    monkeypatch.setattr(bags, "CHUNK_CELLS", 10_000)
    _, read = bags.with_terms(docs.select("doc_id", "terms", "n"), None, 100)
    sizes = [len(chunk.terms) for chunk in read(docs.toArrow().to_batches())]
    assert sum(sizes) == 2000 and max(sizes) * 100 <= 10_000


def test_documents_are_counted_without_a_row_for_each_of_their_words(spark):
    """Rows that share an id are one document, also when they reach a task in several batches, and one without known terms stays."""
    rows = [(i % 3, [f"w{j % (i + 2)}" for j in range(6)] + ["new"]) for i in range(20)] + [(7, ["new"]), (8, [])]
    tokens = spark.createDataFrame(rows, "doc_id bigint, tokens array<string>")
    vocab = spark.createDataFrame([(i, f"w{i}") for i in range(6)], "term_id int, term string")
    expected = {d: Counter(int(t[1:]) for i, ts in rows if i == d for t in ts if t != "new") for d in (0, 1, 2, 7, 8)}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found = bags.token_bags(tokens, vocab, 6).collect()
        totals = {r["term"]: (r["term_count"], r["n_rows"]) for r in bags.term_totals(tokens).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(found) == 5
    assert {r["doc_id"]: dict(zip(r["terms"], r["n"])) for r in found} == expected
    words = {t for _, ts in rows for t in ts}
    assert totals == {w: (sum(ts.count(w) for _, ts in rows), sum(w in ts for _, ts in rows)) for w in words}


def test_documents_between_updates_hold_their_pairs_as_bytes(spark):
    counts = spark.createDataFrame([(d, t, (d * t) % 3 + 1) for d in range(6) for t in range(5)], "doc_id long, term_id int, n int")
    docs = em.train_em(counts, vocab_size=5, k=2, max_iter=1).docs
    assert [docs.schema[c].dataType.simpleString() for c in ("terms", "n")] == ["binary", "binary"]
    for row in docs.collect():
        pairs = dict(zip(np.frombuffer(row.terms, np.int32).tolist(), np.frombuffer(row.n).tolist()))
        assert pairs == {t: (row.doc_id * t) % 3 + 1 for t in range(5)}


def test_models_of_several_sizes_share_each_pass_over_the_documents(spark, monkeypatch):
    counts = spark.createDataFrame([(d, t, (d * t) % 3 + 1) for d in range(30) for t in range(9) if (d + t) % 3], "doc_id long, term_id int, n int").persist()
    passes = []
    update = em._update
    monkeypatch.setattr(em, "_update", lambda *a: passes.append(1) or update(*a))
    found = em.train_em_sizes(bags.document_bags(counts), 9, [2, 5, 3], 2, 5.0, 1.1)
    assert len(passes) == 4  # the start, two updates and the likelihoods
    for k, fit, terms in found:
        alone = em.train_em(counts, 9, k=k, max_iter=2, alpha=5.0, eta=1.1)
        assert terms.array == pytest.approx(alone.terms.array) and fit == pytest.approx(em.log_likelihood(alone))


def test_many_topics_are_trained_like_few(spark, monkeypatch):
    """Documents are worked on one at a time or all together, also when a term comes twice in one of them."""
    rows = [(d, t, (d * t) % 3 + 1) for d in range(30) for t in range(9) if (d + t) % 3]
    counts, found = spark.createDataFrame(rows + rows[:5], "doc_id long, term_id int, n int"), []
    for least in (1, 1000):
        monkeypatch.setattr(em, "MANY_TOPICS", least)
        result = em.train_em(counts, 9, k=4, max_iter=3, alpha=5.0, eta=1.1)
        assert result.docs.schema["weights"].dataType.simpleString() == "binary"
        mixtures = {r["doc_id"]: r["weights"] for r in em.training_doc_topics(result).collect()}
        found.append((result.terms.array, np.array([mixtures[d] for d in range(30)]), em.log_likelihood(result)))
    for a, b in zip(*found):
        assert a == pytest.approx(b)


def test_texts_are_counted_like_their_words(spark):
    texts = spark.createDataFrame([(1, " A b\t\nB c "), (2, ""), (1, "c\x0b d\x1ce \r\n"), (3, None)], "doc_id bigint, text string")
    vocab = spark.createDataFrame([(0, "b"), (1, "c"), (2, " d\x1ce")], "term_id int, term string")
    found = []
    for words in (texts.select("doc_id", lowered("text").alias("tokens")), tokenize(texts, "whitespace")):
        held = {r["doc_id"]: dict(zip(r["terms"], r["n"])) for r in bags.token_bags(words, vocab, 3).collect()}
        found.append((held, sorted(map(tuple, bags.term_totals(words).collect()))))
    assert found[0] == found[1] and found[0][0] == {1: {0: 2, 1: 2, 2: 1}, 2: {}, 3: {}}
