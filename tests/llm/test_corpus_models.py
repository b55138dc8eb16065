"""Clustering, resampling and language-model scores against brute force on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicmill.llm import centroid_clusters, importance_sampling, language_model

SYLLABLES = ("ta", "ri", "mo", "sé", "ku", "len", "dor", "vak")


def prose(seed, n, start=""):
    draw = random.Random(seed)
    return " ".join(start + "".join(draw.choices(SYLLABLES, k=draw.choice((1, 1, 2, 3)))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, 15 + i % 30)) for i in range(120)]
    rows += [(500, None), (501, ""), (502, " \t\n"), (503, prose(3, 40_000)), (None, prose(4, 30)), (7, prose(7, 22)), (7, prose(7, 22)), (504, "Ta,ri MO... 12% ŠÉ x")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"score": F.lit("x"), "word": F.lit(1), "row": F.lit(2), "n": F.lit(None)}).repartition(5).persist()


def same(found, wanted):
    key = lambda r: [(x is not None, x) for x in r]
    assert sorted(map(tuple, found), key=key) == sorted(wanted, key=key)


def test_clusters_match_plain_k_means(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(0, 1, (6, 64))
    vectors = [(i, (centres[i % 6] + draw.normal(0, 0.3, 64)).astype(np.float32).tolist()) for i in range(400)]
    vectors += [(i + 1000, v) for i, v in vectors[:50]] + [(3, vectors[3][1]), (None, vectors[5][1])]
    odd = [(2000, None), (2001, [0.5] * 63), (2002, [0.5] * 63 + [None]), (2003, [0.5] * 63 + [float("nan")]), (2004, [0.5] * 63 + [float("inf")]), (2005, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("x"))
    kept = sorted(((hashlib.sha256(f"2:{'' if i is None else i}".encode()).hexdigest(), [math.floor(256 * x) for x in v], i) for i, v in vectors), key=lambda x: x[:2])
    centroids = [v for _, v, _ in kept[:9]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(3):
        own = [nearest(v)[1] for _, v, _ in kept]
        for k in range(9):
            mine = [v for (_, v, _), at in zip(kept, own) if at == k]
            if mine:
                centroids[k] = [sum(x) // len(mine) for x in zip(*mine)]
    last = [(i, *nearest(v)[::-1]) for _, v, i in kept]
    tight = Counter()
    for _, k, d in last:
        tight[k] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    same(centroid_clusters.cluster(table, k=9, rounds=3).collect(), [(i, k, d, tight[k], sum(tight.values()), digest[k]) for i, k, d in last])
    assert centroid_clusters.cluster(table.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [3, 50, 1 << 21])
def test_the_nearest_centroid_is_exact_with_ties(spread):
    draw = np.random.default_rng(spread)
    vectors, centroids = draw.integers(-spread, spread, (500, 3)), draw.integers(-spread, spread, (30, 3))
    away = np.square(vectors[:, None] - centroids).sum(axis=2)
    own, distance = centroid_clusters.nearest(vectors, np.r_[centroids, centroids])
    assert (own == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_interned_ngrams_keep_their_counts_when_keys_collide(monkeypatch):
    grams = [b"%d" % (i % 97) for i in range(1000)]
    for digest in (importance_sampling.xxhash.xxh64_intdigest, len):
        monkeypatch.setattr(importance_sampling.xxhash, "xxh64_intdigest", digest)
        table = importance_sampling.intern(grams, 1000)
        times = Counter(grams)
        assert [table.counts[s] for s in table.slots] == [times[x] for x in grams]
        assert [table.buckets[s] for s in table.slots] == [zlib.crc32(x) % 1000 for x in grams]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_brute_force(spark, docs, longest):
    target = spark.createDataFrame([(prose(i, 20, "ta"),) for i in range(9)] + [(None,)], "text string").withColumn("doc_id", F.lit(1))

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    bucket = lambda x: zlib.crc32(x.encode()) % 10_000
    table = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    source = Counter(bucket(x) for _, _, own in table for x in own)
    wanted = Counter(bucket(x) for r in target.collect() for x in features(r.text)[1])
    s, t = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000))))
    rows = []
    for i, words, own in table:
        weight = sum(gain(bucket(x)) for x in own) // max(len(own), 1)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(able[: 10 * len(able) // 100], 1):
        row[4] = rank
    same(importance_sampling.resample(docs, target, longest=longest).collect(), [tuple(r[:5]) for r in rows])
    assert importance_sampling.resample(docs.limit(0), target).count() == 0


def spans(text):
    return [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))] + [None]


def test_word_counts_behind_the_language_model_match_brute_force(docs):
    seen = docs.where("doc_id % 3 > 0")
    counts = Counter(w for r in seen.collect() for w in spans(r.text))
    n, v = sum(counts.values()), len(counts)
    wanted = []
    for r in docs.collect():
        own = spans(r.text)
        wanted.append((r.doc_id, len(own), sum(counts[w] > 0 for w in own), round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), 5)))
    for common in (20, 1 << 18):  # with and without words that are joined
        model = language_model.learn(seen, common=common)
        assert (model.n_tokens, model.n_distinct) == (n, v)
        found = language_model.score_texts(docs, model).collect()
        same([(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in found], wanted)
        assert all(r.score < 0 for r in found)


def test_probabilities_after_a_history_sum_to_one(docs):
    """Over all classes, and within a class over its words and the one outcome for unseen words."""
    model = language_model.learn(docs)
    features = language_model.tokens([b"ta ri mo", b"", b"x"]).features()
    assert language_model.class_chances(model.weights, features).sum(axis=1) == pytest.approx(1, abs=1e-5)
    within = np.zeros(len(model.class_sizes))
    found = language_model.tokens([r.text.encode() for r in docs.where("text is not null").collect()])
    n = dict(map(tuple, model.counts.collect()))
    for word, beginning in set(zip(found.words.view(np.int64).tolist(), found.beginnings.tolist())):
        within[model.classes[beginning]] += n[word] + 1
    assert (within + 1).tolist() == model.class_sizes.tolist()


def test_histories_help_on_held_out_texts(spark):
    """Texts of two invented languages: after words of one, its other words are likelier."""
    rows = [(i, prose(i, 200, "ab" if i % 2 else "xy")) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = language_model.learn(table.where("doc_id < 250"))
    found = language_model.score_texts(table.where("doc_id >= 250"), model).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert found[0] > found[1] + 0.25 * found[2]


def test_a_language_model_without_texts_scores_all_the_same(docs):
    found = language_model.score_texts(docs, language_model.learn(docs.limit(0))).collect()
    assert len(found) == docs.count() and all(r.n_known == 0 and r.base_score == 0 for r in found)
    assert language_model.score_texts(docs.limit(0), language_model.learn(docs)).count() == 0
