"""A stream source for text files that arrive in a folder, whatever their size.

Spark's own file stream skips empty files and numbers no lines. This source
delivers every file once, empty ones included. Large files are read in pieces by
several tasks, and each line tells its piece, so that exact line numbers follow.
Small files share a task, as each task costs time and reports to the driver.

Which files each micro-batch takes is written to a log folder before the batch
starts. The offset of the stream is the number of the last list. After a stop, a
batch reads the same files again, and no file is lost or repeated, not even one
whose modification time lies before those already read.

Files should be moved into the folder complete. Storage is read through
``pyarrow.fs``, which knows local and mounted folders, HDFS, S3 and GCS.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.window import Window

PIECE_BYTES = 32 << 20
#: Opening a file takes about as long as reading this much.
OPEN_BYTES = 256 << 10
_ROWS = 1 << 14
_LINE_END = re.compile(rb"\r\n?|\n")
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def piece_lines(file, low: int, high: int) -> list[bytes]:
    """The lines of an open binary file that start at offsets from ``low`` to before ``high``.

    A line ends at LF, CR LF or CR, or at the end of the file. A byte-order mark
    at the start of the file is left out; a first piece must reach beyond it.
    """
    before = 1 if low else 0  # the byte before tells whether a line starts at ``low``
    file.seek(low - before)
    data = file.read(high - low + before)
    if low:
        end = _LINE_END.search(data)
        start = end.end() if end else len(data)
    else:
        start = len(_BYTE_ORDER_MARK) if data.startswith(_BYTE_ORDER_MARK) else 0
    if start >= len(data):
        return []
    parts = [data[start:]]
    if not data.endswith((b"\n", b"\r")):  # the last line goes on in the next piece
        while block := file.read(1 << 16):
            end = _LINE_END.search(block)
            parts.append(block[: end.start()] if end else block)
            if end:
                break
    return b"".join(parts).splitlines()


@dataclass
class _Piece:
    path: str
    modified: float
    low: int
    high: int


@dataclass
class _Pieces(InputPartition):
    """What one task reads."""

    pieces: list[_Piece]


def shared_out(pieces: list[_Piece], most: int, tasks: int) -> list[_Pieces]:
    """``pieces`` in order, for at least ``tasks`` tasks where there is enough to read, of about ``most`` bytes at most."""
    costs = [piece.high - piece.low + OPEN_BYTES for piece in pieces]
    room = min(most, sum(costs) // tasks)
    parts, held = [], 0
    for piece, cost in zip(pieces, costs):
        if not parts or held + cost > room:
            parts.append(_Pieces([]))
            held = 0
        parts[-1].pieces.append(piece)
        held += cost
    return parts


class _ArrivingLines(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.folder, self.log, self.root = options["path"], options["log"], options.get("root")
        self.whole = options.get("whole") == "true"
        self.piece = int(options.get("pieceBytes", PIECE_BYTES))
        self.tasks = int(options.get("tasks", 1))

    def _lists(self) -> list[int]:
        storage, log = fs.FileSystem.from_uri(self.log)
        names = (x.base_name for x in storage.get_file_info(fs.FileSelector(log, allow_not_found=True)))
        return sorted(int(name[:-5]) for name in names if re.fullmatch(r"\d+\.json", name))

    def _list(self, number: int) -> list[tuple[str, float, int]]:
        storage, log = fs.FileSystem.from_uri(self.log)
        with storage.open_input_stream(f"{log}/{number}.json") as file:
            return json.loads(file.read())

    def initialOffset(self) -> dict:
        return {"list": 0}

    def latestOffset(self) -> dict:
        known = self._lists()
        last = known[-1] if known else 0
        if not hasattr(self, "seen"):
            self.seen, self.read_to = set(), 0
        for number in (n for n in known if n > self.read_to):
            self.seen.update(path for path, _, _ in self._list(number))
        self.read_to = last
        storage, folder = fs.FileSystem.from_uri(self.folder)
        found = storage.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
        new = sorted(
            (x.mtime.timestamp(), x.path, x.size) for x in found
            if x.type == fs.FileType.File and x.path not in self.seen and not x.base_name.startswith((".", "_"))
        )
        if not new:
            return {"list": last}
        storage, log = fs.FileSystem.from_uri(self.log)
        storage.create_dir(log, recursive=True)
        with storage.open_output_stream(f"{log}/{last + 1}.part") as file:
            file.write(json.dumps([(path, modified, size) for modified, path, size in new]).encode())
        storage.move(f"{log}/{last + 1}.part", f"{log}/{last + 1}.json")
        return {"list": last + 1}

    def partitions(self, start: dict, end: dict) -> list[_Pieces]:
        pieces = [
            _Piece(path, modified, low, size if self.whole else min(low + self.piece, size))
            for number in range(start["list"] + 1, end["list"] + 1)
            for path, modified, size in self._list(number)
            for low in ([0] if self.whole else range(0, max(size, 1), self.piece))
        ]
        return shared_out(pieces, self.piece, self.tasks)

    def read(self, partition: _Pieces) -> Iterator[pa.RecordBatch]:
        storage, _ = fs.FileSystem.from_uri(self.folder)
        for piece in partition.pieces:
            yield from self._read_piece(storage, piece)

    def _read_piece(self, storage: fs.FileSystem, piece: _Piece) -> Iterator[pa.RecordBatch]:
        with storage.open_input_file(piece.path) as file:
            lines = [file.read()] if self.whole else piece_lines(file, piece.low, piece.high)
        name = piece.path
        if self.root:
            name = name.removeprefix(fs.FileSystem.from_uri(self.root)[1].rstrip("/") + "/")
        modified = datetime.fromtimestamp(piece.modified, timezone.utc)
        # A file without lines is told by one row with number 0.
        first, lines = (1, lines) if lines or piece.low else (0, [None])
        for at in range(0, len(lines), _ROWS):
            own = [None if line is None else line.decode("utf-8", "replace") for line in lines[at : at + _ROWS]]
            n = len(own)
            columns = [
                pa.array([name] * n), pa.array([modified] * n, pa.timestamp("us", "UTC")), pa.array([piece.low] * n, pa.int64()),
                pa.array(range(at + first, at + first + n), pa.int64()), pa.array(own, pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["path", "modified_at", "piece", "line_in_piece", "value"])


class ArrivingFiles(DataSource):
    """Options: ``path``, the folder; ``log``, where the lists of files are kept; ``root``, to which paths are relative; ``pieceBytes``; ``tasks``, how many should have work at least; ``whole``, true for one row per file."""

    @classmethod
    def name(cls) -> str:
        return "arriving_files"

    def schema(self) -> str:
        return "path string, modified_at timestamp, piece bigint, line_in_piece bigint, value string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ArrivingLines(dict(self.options))


def _arriving(spark: SparkSession, folder: str, log: str, root: str | None, **options: str) -> DataFrame:
    spark.dataSource.register(ArrivingFiles)
    options |= {"log": log, "tasks": str(spark.sparkContext.defaultParallelism)} | ({"root": root} if root else {})
    return spark.readStream.format(ArrivingFiles.name()).options(**options).load(folder)


def arriving_texts(spark: SparkSession, folder: str, log: str, root: str | None = None) -> DataFrame:
    """A stream of all files that arrive below ``folder`` as ``(path, text)``.

    ``text`` is the whole file exactly; an empty file gives an empty string.
    ``log`` belongs to one streaming query, like its checkpoint folder.
    """
    return _arriving(spark, folder, log, root, whole="true").select("path", F.col("value").alias("text"))


def arriving_lines(spark: SparkSession, folder: str, log: str, root: str | None = None, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """A stream of the lines of all files that arrive below ``folder``: ``(path, modified_at, piece, line_in_piece, value)``.

    ``log`` belongs to one streaming query, like its checkpoint folder.
    :func:`number_lines` turns a micro-batch into lines with their numbers.
    """
    return _arriving(spark, folder, log, root, pieceBytes=str(piece_bytes))


def number_lines(lines: DataFrame) -> DataFrame:
    """``(path, line_no, value)`` of a micro-batch of :func:`arriving_lines`.

    ``line_no`` counts from 1 within the file; a file without lines keeps its one
    row with number 0. Only lines after a file's first piece are shuffled, to meet
    the number of lines before their piece.
    """
    sizes = lines.groupBy("path", "piece").agg(F.max("line_in_piece").alias("n"))
    earlier = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("before", F.sum("n").over(earlier)).where("piece > 0").select("path", "piece", F.coalesce("before", F.lit(0)).alias("before"))
    later = lines.where("piece > 0").join(before, ["path", "piece"])
    return lines.where("piece = 0").select("path", F.col("line_in_piece").alias("line_no"), "value").unionByName(
        later.select("path", (F.col("line_in_piece") + F.col("before")).alias("line_no"), "value")
    )
