"""Small hand-built inputs with known results, odd rows included."""

import math

import pytest
from pyspark.sql import functions as F

from topicmill.operators import em, parsing, reports
from topicmill.operators.inference import infer_topics
from topicmill.operators.tokens import remove_stopwords, stop_list, tokenize
from topicmill.operators.vocabulary import corpus_summary, token_vocab_counts, tfidf
from topicmill.plans.pipeline import prepare
from topicmill.sources.text_files import read_lines, read_whole_files, stopwords_from_lines, vocabulary_from_lines

LINES = [
    ("1 a b", (1, "a b")), ("2\ta b", (2, "a b")), ("7  a", (7, " a")), ("9 a\tb  c ", (9, "a\tb  c ")),
    ("+8 a", (8, "a")), ("010 a", (10, "a")), ("１２ a", (12, "a")), ("-5 x", (-5, "x")),
    ("", None), ("3", None), ("4 ", None), ("5  \t", None), (" \t ", None), ("7 ", None),
    (" 6 a", "bad_id"), ("x a", "bad_id"), ("1.5 a", "bad_id"), ("99999999999999999999 a", "bad_id"),
    ("7  ", (7, " ")), (None, None),
]


def _lines(spark, values):
    return spark.createDataFrame([("f.txt", i + 1, v) for i, v in enumerate(values)],
                                 "path string, line_no bigint, value string")


def test_line_parsing(spark):
    df = _lines(spark, [v for v, _ in LINES])
    parsed = {r["line_no"]: (r["doc_id"], r["text"]) for r in parsing.parse_documents(df).collect()}
    bad = {r["line_no"]: r["reason"] for r in parsing.quarantine_lines(df).collect()}
    for i, (_, want) in enumerate(LINES, start=1):
        if isinstance(want, tuple):
            assert parsed[i] == want
            assert i not in bad
        elif want == "bad_id":
            assert bad[i] == "bad_id" and i not in parsed
        else:
            assert bad[i] == "too_few_fields" and i not in parsed


def test_bad_id_fails_when_configured(spark):
    df = _lines(spark, ["1 a", "x a"])
    with pytest.raises(Exception):
        parsing.parse_documents(df, on_bad_id="error").collect()


def test_tokenizers(spark):
    text = "The Cat,  sat\tON (mat) 故宫 a_b x 3.14"
    df = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    got = {name: tokenize(df, name).first()["tokens"] for name in ("whitespace", "single_space", "words")}
    assert got["whitespace"] == ["the", "cat,", "sat", "on", "(mat)", "故宫", "a_b", "x", "3.14"]
    assert got["single_space"] == ["The", "Cat,", "sat\tON", "(mat)", "故宫", "a_b", "x", "3.14"]
    assert got["words"] == ["the", "cat", "sat", "on", "mat", "故宫", "a_b", "14"]


def test_no_break_spaces_do_not_split(spark):
    df = spark.createDataFrame([(1, "a b c　d")], "doc_id bigint, text string")
    assert tokenize(df, "whitespace").first()["tokens"] == ["a b", "c　d"]


def test_stopword_file_parsing(spark):
    lines = spark.createDataFrame([("|AMP nbsp",), ("   |x|y z",), ("# note",), ("",), ("lt　gt",), ("\t|",)],
                                  "value string")
    words = sorted(r["word"] for r in stopwords_from_lines(lines).collect())
    assert words == sorted(["AMP", "nbsp", "x|y", "z", "#", "note", "lt　gt"])


def test_stopword_removal_ignores_case_and_keeps_repeats(spark):
    df = spark.createDataFrame([(1, ["the", "Apple", "noise", "apple", "NOISE"])], "doc_id bigint, tokens array<string>")
    out = remove_stopwords(df, stop_list(["Noise"])).first()["tokens"]
    assert out == ["Apple", "apple"]


def _f3(spark, scratch):
    a = "1 Apple banana apple the fruit\n2\tbanana fruit apple apple\n3 engine wheel engine car\n"
    b = "4 car wheel engine and noise\n5 the and noise\n6\n7 \n8 故宫 apple car\n"
    for name, body in (("a.txt", a), ("b.txt", b)):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as f:
            f.write(body)
    lines = read_lines(spark, f"{scratch}/a.txt,{scratch}/b.txt").withColumn("line_no", F.lit(None).cast("bigint"))
    docs = parsing.parse_documents(lines)
    return prepare(docs, size=None, extra_stop_words=["noise"])


def test_two_theme_corpus(spark, scratch):
    prep = _f3(spark, scratch)
    vocab = [(r["term_id"], r["term"], r["term_count"], r["doc_count"]) for r in prep.vocab.orderBy("term_id").collect()]
    assert vocab == [(0, "apple", 5, 3), (1, "car", 3, 3), (2, "engine", 3, 2), (3, "banana", 2, 2),
                     (4, "fruit", 2, 2), (5, "wheel", 2, 2), (6, "故宫", 1, 1)]
    counts = {}
    for r in prep.counts.collect():
        counts.setdefault(r["doc_id"], {})[r["term_id"]] = r["n"]
    assert counts[1] == counts[2] == {0: 2, 3: 1, 4: 1}
    assert counts[3] == {1: 1, 2: 2, 5: 1}
    assert counts[8] == {0: 1, 1: 1, 6: 1}
    assert 5 not in counts
    s = corpus_summary(prep.docs, prep.counts, prep.vocab).first()
    assert (s["n_docs"], s["n_terms"], s["n_pairs"], s["n_tokens"]) == (6, 7, 15, 18)
    doc_terms = prep.doc_terms.select(F.col("doc_id").alias("path"), "term", "n")
    w = {r["term"]: r["weight"] for r in tfidf(doc_terms, 6, max_df=1.0, min_df=1, max_features=None).collect()
         if r["path"] == 1}
    assert w["apple"] == pytest.approx(0.766634, abs=1e-6)
    assert w["banana"] == pytest.approx(0.454022, abs=1e-6)


@pytest.mark.parametrize("updates,ll,doc1,doc8", [
    (0, -5.502835, 0.580949, 0.338562),
    (1, -5.400134, 0.619908, 0.317874),
    (20, -3.953220, 0.998977, 0.359484),
])
def test_em_on_two_theme_corpus(spark, scratch, updates, ll, doc1, doc8):
    prep = _f3(spark, scratch)
    result = em.train_em(prep.counts, prep.vocab_size, k=2, max_iter=updates, alpha=1.1, eta=1.1, seed=0)
    assert em.avg_log_likelihood(em.log_likelihood(result), 6) == pytest.approx(ll, abs=1e-6)
    mix = {r["doc_id"]: r["weights"] for r in em.training_doc_topics(result).collect()}
    assert mix[1][0] == pytest.approx(doc1, abs=1e-6)
    assert mix[8][0] == pytest.approx(doc8, abs=1e-6)
    assert 5 not in mix
    for w in mix.values():
        assert sum(w) == pytest.approx(1.0)


def _f5_model(spark):
    vocab = spark.createDataFrame(
        [(i, t) for i, t in enumerate(["apple", "car", "engine", "banana", "fruit", "wheel", "故宫"])],
        "term_id bigint, term string")
    weights = [[5.0, 0.0], [1.0, 2.0], [0.0, 3.0], [2.0, 0.0], [2.0, 0.0], [0.0, 2.0], [0.0, 1.0]]
    topic_terms = spark.createDataFrame(list(enumerate(weights)), "term_id bigint, weights array<double>")
    return vocab, topic_terms


def test_describe_fixed_model(spark):
    vocab, topic_terms = _f5_model(spark)
    got = {(r["topic"], r["rank"]): (r["term"], round(r["weight"], 6))
           for r in reports.describe_topics(topic_terms, vocab, 3).collect()}
    assert got[(0, 1)] == ("apple", 0.5)
    assert got[(1, 1)] == ("engine", 0.375)
    assert {got[(0, 2)][0], got[(0, 3)][0]} == {"banana", "fruit"}


@pytest.mark.parametrize("text,tokenizer,unknown,mixture", [
    ("apple banana apple", "whitespace", 0, [0.788462, 0.211538]),
    ("Apple car engine", "whitespace", 0, [0.437763, 0.562237]),
    ("Apple car engine", "single_space", 1, [0.280186, 0.719814]),
    ("apple\tcar wheel", "single_space", 1, [0.34375, 0.65625]),
    ("unknown words", "whitespace", 2, [0.0, 0.0]),
])
def test_inference_on_fixed_model(spark, text, tokenizer, unknown, mixture):
    vocab, topic_terms = _f5_model(spark)
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    counts = token_vocab_counts(tokenize(docs, tokenizer), vocab, 7)
    n_unknown = sum(r["n"] for r in counts.collect() if r["term_id"] is None)
    assert n_unknown == unknown
    got = infer_topics(counts, topic_terms, 2, 1.1, max_iter=100, tol=0.0).first()["weights"]
    assert got == pytest.approx(mixture, abs=1e-6)


def test_legacy_vocabulary_reader(spark):
    lines = spark.createDataFrame([("p", 1, "cat  5"), ("p", 2, "1 000 7"), ("p", 3, "mat 9"), ("p", 4, "1 234 7"),
                                   ("p", 5, "dog x"), ("p", 6, "000 000")], "path string, line_no bigint, value string")
    got = {r["term"]: r["term_id"] for r in vocabulary_from_lines(lines).collect()}
    assert got == {"1": 234, "mat": 9, "000": 0}


def test_whole_files_keep_bytes(spark, scratch):
    import os
    os.makedirs(f"{scratch}/files/a", exist_ok=True)
    # Made-up file contents for the test: a byte-order mark, CR LF and an empty file.
    with open(f"{scratch}/files/a/x.txt", "w", encoding="utf-8", newline="") as f:
        f.write("﻿line one\r\nline two\n")
    open(f"{scratch}/files/a/empty.txt", "w").close()
    got = {r["path"]: (r["doc_id"], r["text"]) for r in read_whole_files(spark, f"{scratch}/files", root=scratch).collect()}
    assert got["files/a/x.txt"][1] == "﻿line one\r\nline two\n"
    assert got["files/a/empty.txt"][1] == ""
    assert got["files/a/x.txt"][0] != got["files/a/empty.txt"][0]


def test_digamma_matches_known_values():
    from topicmill.functions.special import digamma
    euler = 0.5772156649015329
    assert digamma([1.0])[0] == pytest.approx(-euler, abs=1e-10)
    assert digamma([0.5])[0] == pytest.approx(-euler - 2 * math.log(2), abs=1e-10)


def test_scoring_together_equals_scoring_alone(spark):
    import random
    rnd = random.Random(3)
    vocab, topic_terms = _f5_model(spark)
    words = ["apple", "car", "engine", "banana", "fruit", "wheel", "故宫", "zzz"]
    rows = [(d, " ".join(rnd.choice(words) for _ in range(rnd.randint(0, 12)))) for d in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    together = {r["doc_id"]: r["weights"] for r in
                infer_topics(token_vocab_counts(tokenize(docs, "whitespace"), vocab, 7), topic_terms, 2, 1.1).collect()}
    assert sorted(together) == list(range(40))
    for d in (0, 7, 19, 33):
        one = docs.where(F.col("doc_id") == d)
        alone = infer_topics(token_vocab_counts(tokenize(one, "whitespace"), vocab, 7), topic_terms, 2, 1.1).first()
        assert together[d] == pytest.approx(alone["weights"], abs=1e-12)


def test_shuffle_joined_topic_table_scores_like_broadcast(spark):
    vocab, topic_terms = _f5_model(spark)
    docs = spark.createDataFrame([(1, "apple banana apple"), (2, "car engine wheel car"), (3, "none here")],
                                 "doc_id bigint, text string")
    counts = token_vocab_counts(tokenize(docs, "whitespace"), vocab, 7)
    broadcast = {r["doc_id"]: r["weights"] for r in infer_topics(counts, topic_terms, 2, 1.1, model_terms=7).collect()}
    shuffled = {r["doc_id"]: r["weights"] for r in infer_topics(counts, topic_terms, 2, 1.1, model_terms=None).collect()}
    assert broadcast.keys() == shuffled.keys() == {1, 2, 3}
    for d in broadcast:
        assert broadcast[d] == pytest.approx(shuffled[d], abs=1e-12)
