"""Files that arrive in a folder: every line of every file once, with its number."""

import io
import os
import random
import re

import pytest

from topicmill.sources.arriving_files import arriving_lines, arriving_texts, piece_lines
from topicmill.streaming.jobs import StreamRun, read_batches, take_in_files

ACCOUNT = "path string, n_lines bigint, n_short bigint, n_bad_id bigint, n_parsed bigint, first_bad_line bigint, last_bad_line bigint"


def plain_lines(raw: bytes) -> list[bytes]:
    lines = re.split(rb"\r\n|\r|\n", raw.removeprefix(b"\xef\xbb\xbf"))
    return lines[:-1] if lines[-1] == b"" else lines


def test_pieces_hold_every_line_once():
    draw = random.Random(5)
    for _ in range(3000):
        raw = draw.choice([b"", b"\xef\xbb\xbf"]) + b"".join(draw.choice([b"a", b"bc", b"\n", b"\r", b"\r\n", "é".encode()]) for _ in range(draw.randrange(25)))
        size = draw.randrange(4, 12)
        found = [x for low in range(0, max(len(raw), 1), size) for x in piece_lines(io.BytesIO(raw), low, min(low + size, len(raw)))]
        assert found == plain_lines(raw), (raw, size)


@pytest.fixture
def deliver(scratch):
    def write(name: str, raw: bytes, modified: int) -> None:
        path = f"{scratch}/in/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(raw)
        os.utime(path, (modified, modified))

    return write


def test_intake_accounts_for_every_line_across_a_restart(spark, scratch, deliver):
    def once():
        lines = arriving_lines(spark, f"{scratch}/in", log=f"{scratch}/arrived", root=f"{scratch}/in", piece_bytes=64)
        take_in_files(lines, f"{scratch}/parsed", f"{scratch}/bad", f"{scratch}/files", StreamRun(f"{scratch}/checkpoint"))

    large = b"".join(b"%d word%d\n" % (i, i) if i % 7 else b"x%d bad\r\n" % i for i in range(1, 101))
    deliver("a/large.txt", large, 2_000)
    deliver("a/empty.txt", b"", 2_000)
    deliver("a/mark only.txt", b"\xef\xbb\xbf", 2_000)
    once()
    once()  # nothing new
    deliver("b/late + old%20.txt", b"\xef\xbb\xbf1 one\r\r2\rx3 three", 1_000)  # older than what was read before
    deliver("b/ends only.txt", b"\n\n", 3_000)
    once()

    files = {r["path"]: tuple(r)[1:] for r in read_batches(spark, f"{scratch}/files", ACCOUNT).collect()}
    assert read_batches(spark, f"{scratch}/files", ACCOUNT).count() == 5
    assert files == {
        "a/large.txt": (100, 0, 14, 86, 7, 98),
        "a/empty.txt": (0, 0, 0, 0, None, None),
        "a/mark only.txt": (0, 0, 0, 0, None, None),
        "b/late + old%20.txt": (4, 2, 1, 1, 2, 4),
        "b/ends only.txt": (2, 2, 0, 0, 1, 2),
    }
    parsed = read_batches(spark, f"{scratch}/parsed", "path string, line_no bigint, doc_id bigint, text string").collect()
    assert len(parsed) == 87
    assert all(r["line_no"] == r["doc_id"] and r["text"] == f"word{r['doc_id']}" for r in parsed if r["path"] == "a/large.txt")
    bad = read_batches(spark, f"{scratch}/bad", "path string, line_no bigint, value string, reason string").collect()
    assert sorted(r["line_no"] for r in bad if r["path"] == "a/large.txt") == list(range(7, 99, 7))
    assert len(bad) == 14 + 3 + 2


def test_whole_files_arrive_unchanged(spark, scratch, deliver):
    texts = {"one.txt": "\ufeffa\r\nb\r", "none.txt": "", "deep/er/two.txt": "é\n"}
    for name, text in texts.items():
        deliver(name, text.encode(), 1_000)
    files = arriving_texts(spark, f"{scratch}/in", log=f"{scratch}/arrived", root=f"{scratch}/in")
    query = files.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert {r["path"]: r["text"] for r in spark.read.parquet(f"{scratch}/out").collect()} == texts


def test_small_files_share_tasks(spark, scratch, deliver):
    for i in range(600):
        deliver(f"{i}.txt", b"%d word\n" % i, 1_000)
    lines = arriving_lines(spark, f"{scratch}/in", log=f"{scratch}/arrived", root=f"{scratch}/in")
    tasks = []
    query = lines.writeStream.foreachBatch(lambda df, _: tasks.append((df.rdd.getNumPartitions(), df.count(), df.select("path").distinct().count())))
    query.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    (parts, rows, files), = tasks
    assert spark.sparkContext.defaultParallelism <= parts <= 20
    assert rows == files == 600
