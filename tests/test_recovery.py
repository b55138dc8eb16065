"""Interrupted and repeated work: streams, EM saves and model overwrites."""

import os

import pytest
from pyspark.sql import functions as F

from topicmill.operators import em
from topicmill.streaming import jobs


def _put(folder, name, text):
    path = os.path.join(str(folder), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_final_blank_lines_are_lines(spark, tmp_path):
    _put(tmp_path, "in/a.txt", "1 word\n\n\n")
    run = jobs.StreamRun(checkpoint=str(tmp_path / "state"))
    jobs.validate_lines(jobs.line_file_stream(spark, str(tmp_path / "in")), str(tmp_path / "good"), str(tmp_path / "bad"), run)
    assert jobs.read_batches(spark, str(tmp_path / "good"), "path string").count() == 1
    assert jobs.read_batches(spark, str(tmp_path / "bad"), "path string").count() == 2


def test_many_small_files_are_not_listed_by_a_task_each(spark, tmp_path):
    for i in range(40):
        _put(tmp_path, f"in/{i}.txt", f"{i} word\n")
    lines, run = jobs.line_file_stream(spark, str(tmp_path / "in")), jobs.StreamRun(checkpoint=str(tmp_path / "state"))
    query = jobs.validate_lines(lines, str(tmp_path / "good"), str(tmp_path / "bad"), run)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 40
    assert jobs.read_batches(spark, str(tmp_path / "good"), "path string").count() == 40


def test_daily_counts_take_any_day_and_survive_a_replay(spark, tmp_path):
    mixtures = [("in/dt=2026-04-01/a.txt", [0.9, 0.1]), ("in/dt=2026-01-01/b.txt", [0.2, 0.8]), ("in/dt=2027-12-31/c.txt", [0.9, 0.1])]
    for batch in (0, 1, 2, 1):  # batch 1 is written again, as after a failure
        df = spark.createDataFrame([mixtures[batch]], "path string, weights array<double>")
        jobs._write_batch(jobs._by_day(df), str(tmp_path / "days"), batch)
    rows = {(str(r.day), r.topic, r.n_lines) for r in jobs.daily_topic_counts(spark, str(tmp_path / "days")).collect()}
    assert rows == {("2026-04-01", 0, 1), ("2026-01-01", 1, 1), ("2027-12-31", 0, 1)}


def test_unreadable_batches_are_an_error(spark, tmp_path):
    assert jobs.read_batches(spark, str(tmp_path / "none"), "a int").count() == 0
    _put(tmp_path, "broken/batch_id=0/part-0.parquet", "not parquet")
    with pytest.raises(Exception):
        jobs.read_batches(spark, str(tmp_path / "broken"), "a int").count()


@pytest.mark.parametrize("stop", [1, 2])
def test_em_resumes_after_odd_and_even_updates(spark, tmp_path, stop):
    counts = spark.createDataFrame([(d, t, (d * t) % 3 + 1) for d in range(6) for t in range(5)], "doc_id long, term_id int, n int")
    settings = dict(vocab_size=5, k=2, max_iter=4)
    whole = em.topic_terms_table(em.train_em(counts, **settings)).orderBy("term_id").collect()
    saves = dict(checkpoint_dir=str(tmp_path / "saves"), checkpoint_interval=1)
    em.train_em(counts, **settings, **saves, stop_after=stop)
    again = em.topic_terms_table(em.train_em(counts, **settings, **saves)).orderBy("term_id").collect()
    for a, b in zip(whole, again):
        assert a.weights == pytest.approx(b.weights, abs=1e-9)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("topicmill_em")]
    moved = counts.withColumn("term_id", (F.col("term_id") + 1) % 5)
    with pytest.raises(ValueError):
        em.train_em(moved, **settings, **saves)


def test_many_small_files_are_one_micro_batch(spark, tmp_path):
    for i in range(20):
        _put(tmp_path, f"in/{i}.txt", f"{i} word\nbad\n")

    def once():
        lines = jobs.line_file_stream(spark, str(tmp_path / "in"))
        jobs.validate_lines(lines, str(tmp_path / "good"), str(tmp_path / "bad"), jobs.StreamRun(str(tmp_path / "state")))

    once()
    assert len(list((tmp_path / "good").glob("batch_id=*"))) == 1
    _put(tmp_path, "in/late.txt", "20 word\n")
    once()
    good = jobs.read_batches(spark, str(tmp_path / "good"), "doc_id bigint").select("doc_id").collect()
    assert sorted(r.doc_id for r in good) == list(range(21))
    assert jobs.read_batches(spark, str(tmp_path / "bad"), "path string").count() == 20
