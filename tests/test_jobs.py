"""The end-to-end jobs: training from folders with every output, and
prediction from folders with the saved model."""

import os

import pytest
from pyspark.sql import functions as F

from topicmill.operators.vocabulary import token_vocab_counts
from topicmill.sources.text_files import read_whole_files


def _corpus(root):
    os.makedirs(f"{root}/corpus/a", exist_ok=True)
    os.makedirs(f"{root}/corpus/b", exist_ok=True)
    os.makedirs(f"{root}/incoming", exist_ok=True)
    with open(f"{root}/corpus/a/x.txt", "w", encoding="utf-8") as f:
        f.write("1 Apple banana apple the fruit\n2\tbanana fruit apple apple\n3 engine wheel engine car\nx bad id\n")
    with open(f"{root}/corpus/b/y.txt", "w", encoding="utf-8") as f:
        f.write("4 car wheel engine and noise\n5 the and noise\n6\n8 apple car\n1 fruit banana\n")
    with open(f"{root}/stop.txt", "w", encoding="utf-8") as f:
        f.write("|Noise\n")
    with open(f"{root}/incoming/new.txt", "w", encoding="utf-8") as f:
        f.write("10 apple banana fruit\n11 engine car\n12 unknown words\n")


def test_whole_files_include_empty_ones(spark, scratch):
    os.makedirs(f"{scratch}/whole/a b", exist_ok=True)
    for name, text in (("a b/full+1.txt", "one\r\ntwo"), ("a b/none%.txt", ""), ("empty.txt", "")):
        with open(f"{scratch}/whole/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    found = read_whole_files(spark, f"{scratch}/whole", root=f"{scratch}/whole").collect()
    assert {(r["path"], r["text"]) for r in found} == {("a b/full+1.txt", "one\r\ntwo"), ("a b/none%.txt", ""), ("empty.txt", "")}
    with pytest.raises(Exception):
        read_whole_files(spark, f"{scratch}/no-such-folder")


def test_large_vocabularies_count_like_small_ones(spark):
    tokens = spark.createDataFrame([(1, ["a", "a", "b", "x"]), (1, ["a", "y"]), (2, []), (3, ["x"])], "doc_id long, tokens array<string>")
    vocab = spark.createDataFrame([("a", 0), ("b", 1)], "term string, term_id int")
    rows = lambda bound: sorted((tuple(r) for r in token_vocab_counts(tokens, vocab, bound).collect()), key=str)
    assert rows(None) == rows(2) == sorted([(1, 0, 3), (1, 1, 1), (1, None, 2), (2, None, 0), (3, None, 1)], key=str)
