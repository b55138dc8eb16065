"""Best-two-fit packing of tokenised documents into fixed-length sequences.

Documents are tokenised once, in tasks; only piece lengths move afterwards.
Pieces are dealt evenly into groups of bounded size, and each group fills its
own sequences, so no task grows with the corpus and only the last sequence of
a group can be left part empty.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from topicmill.llm.shared import stage

_SUB_BATCH = 1 << 20
_MARKS = ".,;:!?*#$%&()[]\"|"


class CachedTokenizer:
    """Token ids of texts, looked up by blank-separated chunk.

    The tokenizer file must treat white space as a boundary that leaves no
    token, fold case and split letters from marks (as the word-end BPE
    vocabularies do); then a text's ids are those of
    its chunks, one after the other. When ``cached`` chunks are held, those that
    were not asked for since the last such time are forgotten.
    """

    def __init__(self, path: str, cached: int = 1 << 19):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer, self._most = Tokenizer.from_file(path), cached
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    @staticmethod
    def _one_word(chunk: str) -> bool:
        """Whether the tokenizer sees letters alone; some, such as the dotted capital I, become a letter and a mark."""
        return chunk.isalpha() if chunk.isascii() else unicodedata.normalize("NFC", chunk).lower().isalpha()

    def _parts(self, chunk: str) -> tuple[str, str]:
        """A word and the marks after it, which are tokens of their own; else the whole chunk."""
        word = chunk.rstrip(_MARKS)
        if not self._one_word(word):
            return chunk, ""
        return word.lower() if word.isascii() else word, chunk[len(word) :]

    def _encoded(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each part with its ids. Plain words skip all but the tokenizer's model; others go to it many at a time."""
        words, rest, merge = [], [], self._tokenizer.model.tokenize
        for x in parts:
            if x.isascii() and x.isalpha():  # lower case already
                yield x, array("I", [token.id for token in merge(x)]).tobytes()
            else:
                (words if self._one_word(x) else rest).append(x)
        lots = [words[i : i + 256] for i in range(0, len(words), 256)]
        for lot, found in zip(lots, self._tokenizer.encode_batch([" ".join(x) for x in lots], add_special_tokens=False)):
            raw, first = array("I", found.ids).tobytes(), np.flatnonzero(np.diff(found.word_ids, prepend=-1))
            if len(first) != len(lot):  # the tokenizer takes other characters for letters
                rest += lot
                continue
            at = [*(4 * first).tolist(), len(raw)]
            yield from ((x, raw[a:b]) for x, a, b in zip(lot, at, at[1:]))
        for x, found in zip(rest, self._tokenizer.encode_batch(rest, add_special_tokens=False)):
            yield x, array("I", found.ids).tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        chunks = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self._recent) > self._most:
            self._recent, self._older = {}, self._recent
        known, older = self._recent, self._older
        missing = [x for x in set().union(*chunks) if x not in known]
        known.update((x, older[x]) for x in missing if x in older)
        parts = {x: self._parts(x) for x in missing if x not in known}
        ids = {x: known.get(x) or older.get(x) for x in {part for pair in parts.values() for part in pair}}
        ids.update(self._encoded([x for x, found in ids.items() if found is None]))
        known.update((x, ids[word] + ids[marks]) for x, (word, marks) in parts.items())
        for own in chunks:
            yield b"".join(map(known.__getitem__, own))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer for all tasks of a worker process, which keep its cache warm."""
    return CachedTokenizer(path)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``size`` tokens of every row of ``docs(doc_id, text)``.

    Each document is its ids and ``end_id``; a null or empty text is just
    ``end_id``. Only longer documents are cut, into full pieces and a rest.
    Returns ``doc_id, piece, start, length, ids_crc32`` and, ``with_ids``, the
    ids themselves as little-endian 32-bit integers.
    """
    end = end_id.to_bytes(4, "little")
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.binary())] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            keys, texts, low = batch.column(0).to_pylist(), batch.column(1), 0
            while low < batch.num_rows:
                high, chars = low, 0
                while high < batch.num_rows and (chars < _SUB_BATCH or high == low):
                    chars, high = chars + len(texts[high].as_buffer() or b"") if texts[high].is_valid else chars, high + 1
                rows = []
                for key, ids in zip(keys[low:high], tokenizer.encode(texts[low:high].to_pylist())):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at : at + 4 * size]
                        rows.append((key, k, at // 4, len(part) // 4, zlib.crc32(part), part)[: len(schema)])
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)
                low = high

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, columns)


def best_two_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Positions of ``lengths`` (1 to ``size``) packed into bins of ``size``.

    A bin takes the longest piece that fits until none does. Then its smallest
    piece is exchanged for the two unpacked pieces that fill the gap it leaves
    most tightly, if they fill more of it than the piece did. Bit ``n`` of
    ``free`` says whether a piece of length ``n`` is left, which makes each
    search one operation on an integer; ``back`` holds the bits mirrored.
    """
    left: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        left.setdefault(n, []).append(i)
    free, back = sum(1 << n for n in left), sum(1 << (size - n) for n in left)

    def take(n: int) -> int:
        nonlocal free, back
        i = left[n].pop()
        if not left[n]:
            free, back = free ^ (1 << n), back ^ (1 << (size - n))
        return i

    def put_back(n: int, i: int) -> None:
        nonlocal free, back
        left[n].append(i)
        free, back = free | (1 << n), back | (1 << (size - n))

    bins = []
    while free:
        own, gap = [], size
        while fits := free & ((2 << gap) - 1):
            n = fits.bit_length() - 1
            own.append(take(n))
            gap -= n
        if gap and free:
            least = lengths[own[-1]]
            for total in range(gap + least, least, -1):
                pairs = free & (back >> (size - total))
                if total % 2 == 0 and len(left.get(total // 2, ())) < 2:
                    pairs &= ~(1 << (total // 2))
                if pairs:
                    n = pairs.bit_length() - 1
                    out = own.pop()
                    own += [take(n), take(total - n)]
                    put_back(least, out)
                    break
        bins.append(own)
    return bins


def pack(pieces: DataFrame, size: int = 4096, group_pieces: int = 16384) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces(length, ...)``.

    Offsets run from 0 without gaps. Other columns are passed through; those
    that are not numbers, such as token ids, stay out of the packing tasks and
    are joined back. An empty table stays empty; ``group_pieces`` bounds what
    one task packs at a time.
    """
    wide = [f.name for f in pieces.schema if not isinstance(f.dataType, NumericType)]
    if not wide:
        return _placed(stage(pieces), size, group_pieces)
    numbered = stage(pieces.withColumn("_row", F.monotonically_increasing_id()))
    # Written first, so that Spark knows its size and broadcasts it only where it is small.
    placed = stage(_placed(numbered.drop(*wide), size, group_pieces))
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return numbered.select("_row", *(c for c in wide if c in own)).join(placed, "_row").select(*own, "sequence_id", "offset")


def _placed(pieces: DataFrame, size: int, group_pieces: int) -> DataFrame:
    groups = max(1, round(pieces.count() / group_pieces))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group")
        sequence, offset = [0] * len(rows), [0] * len(rows)
        lengths = rows["length"].tolist()
        for k, own in enumerate(best_two_fit(lengths, size)):
            at = 0
            for i in own:
                sequence[i], offset[i] = key[0] << 32 | k, at
                at += lengths[i]
        return rows.assign(sequence_id=sequence, offset=offset)

    schema = pieces.limit(0).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    dealt = pieces.withColumn("_group", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("_group").applyInPandas(place, schema)
