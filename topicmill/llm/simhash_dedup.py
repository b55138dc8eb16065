"""SimHash near-duplicates with a Gray-order hierarchical index.

A document's fingerprint holds, for each of 64 bits, whether more than half of
its word shingles' hashes set that bit. Documents whose fingerprints differ in
few bits are linked, and linked documents form components.

Links are found exactly. The 64 bits are cut into one block more than the
allowed difference, so two linked fingerprints agree on a whole block. Each
fingerprint is sent once for each block, to the task that holds its block
value. There the fingerprints are sorted by Gray rank, which keeps equal
leading bits together: a tree node stands for a leading bit pattern that all
fingerprints below it share. Pairs of nodes descend together and carry the
differences counted so far, so one comparison prunes two whole groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.graph import components
from topicmill.llm.shared import stage

_STEP = 11
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACE = np.arange(8) * 256


def fingerprint(raw: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words."""
    words = (raw or b"").lower().split()
    if not words:
        return 0
    text, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1][: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], 42) for a, b in zip(starts, ends[size - 1 :].tolist())), np.uint64, len(starts))
    counts = np.bincount((hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _PLACE).ravel(), minlength=2048)
    ones = np.stack([counts[256 * i : 256 * i + 256] @ _BITS for i in range(8)]).ravel() * 2 > len(hashes)
    return int(np.packbits(ones, bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray code; keeps leading bits together."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _flips(width: int, most: int) -> list[tuple[int, int]]:
    return [(sum(1 << i for i in at), n) for n in range(most + 1) for at in combinations(range(width), n)]


def close_pairs(codes: np.ndarray, lead: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of distinct ``codes`` that share ``lead`` leading bits and differ in at most ``most``."""
    order = np.argsort(gray_rank(codes), kind="stable")
    ranks = gray_rank(codes[order])
    depth, nodes = lead, np.unique(ranks >> np.uint64(64 - lead))
    leaves = np.diff(np.r_[np.searchsorted(ranks >> np.uint64(64 - lead), nodes), len(ranks)])
    a = b = np.flatnonzero(leaves > 1)
    seen = np.zeros(len(a), np.int64)
    while depth < 64 and len(a):
        width = min(_STEP, 64 - depth)
        depth += width
        prefix = ranks >> np.uint64(64 - depth)
        children, first = np.unique(prefix, return_index=True)
        leaves = np.diff(np.r_[first, len(ranks)])
        above = children >> np.uint64(width)
        low, high = np.searchsorted(above, nodes[a]), np.searchsorted(above, nodes[a], side="right")
        count = high - low
        child = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        other, spent, same = np.repeat(b, count), np.repeat(seen, count), np.repeat(a == b, count)
        values, parents = children ^ (children >> np.uint64(1)), nodes ^ (nodes >> np.uint64(1))
        # The Gray value of a child is its parent's value followed by its own segment.
        wanted = (parents[other] << np.uint64(width)) | (values[child] & np.uint64((1 << width) - 1))
        found = []
        for flip, cost in _flips(width, most):
            i = np.flatnonzero(spent + cost <= most)
            target = gray_rank(wanted[i] ^ np.uint64(flip))
            at = np.minimum(np.searchsorted(children, target), len(children) - 1)
            keep = (children[at] == target) & (~same[i] | (at > child[i]) | ((at == child[i]) & (leaves[at] > 1)))
            found.append((child[i][keep], at[keep], spent[i][keep] + cost))
        a, b, seen = (np.concatenate(x) for x in zip(*found))
        nodes = children
    apart = a != b
    return order[a[apart]], order[b[apart]]


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest position linked to each of ``n`` positions, directly or not."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _search(most: int):
    """Task-side search: rows arrive sorted by block and block value."""
    widths = [64 // (most + 1) + (i < 64 % (most + 1)) for i in range(most + 1)]

    def links(block: int, codes: np.ndarray) -> pa.RecordBatch:
        turn = np.uint64(sum(widths[:block]))
        turned = (codes << turn) | (codes >> (np.uint64(64) - turn)) if turn else codes
        a, b = close_pairs(turned, widths[block], most)
        root = _forest(a, b, len(codes))
        own = np.flatnonzero(root != np.arange(len(codes)))
        return pa.RecordBatch.from_arrays([pa.array(codes[own].view(np.int64)), pa.array(codes[root[own]].view(np.int64))], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            part = tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            held.append(part)
            if len(part[0]) and (held[0][0][0], held[0][1][0]) == (part[0][-1], part[1][-1]):
                continue  # one block value goes on
            block, value, codes = (np.concatenate(x) for x in zip(*held))
            rest = (block == block[-1]) & (value == value[-1])  # may go on in the next batch
            for k in np.unique(block[~rest]):
                yield links(int(k), codes[~rest & (block == k)].view(np.uint64))
            held = [(block[rest], value[rest], codes[rest])]
        if held:
            block, _, codes = (np.concatenate(x) for x in zip(*held))
            for k in np.unique(block):
                yield links(int(k), codes[block == k].view(np.uint64))

    return search


def _block(code, start: int, width: int):
    return F.shiftrightunsigned(F.shiftleft(code, start), 64 - width)


def fingerprint_links(codes: DataFrame, most: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints ``code`` within ``most`` bits.

    Within one task only a spanning forest of the links found is returned: it
    connects the same fingerprints with fewer rows.
    """
    widths = [64 // (most + 1) + (i < 64 % (most + 1)) for i in range(most + 1)]
    blocks = [F.struct(F.lit(i).alias("block"), _block(F.col("code"), sum(widths[:i]), w).alias("value")) for i, w in enumerate(widths)]
    return (
        codes.select("code", F.explode(F.array(*blocks)).alias("b")).select("b.block", "b.value", "code")
        .repartition("block", "value").sortWithinPartitions("block", "value")
        .mapInArrow(_search(most), "a long, b long")
    )


def _coded(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, text_key, code)``: each row's fingerprint and a hash of its text."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x, shingle) for x in batch.column(2).to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["doc_id", "text_key", "code"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("binary"))
    return stage(texts.mapInArrow(codes, "doc_id long, text_key long, code long"))


def _groups(coded: DataFrame, most: int) -> DataFrame:
    """``(code, root, first)``: the group of every distinct fingerprint and the smallest id that has it."""
    distinct = coded.groupBy("code").agg(F.min("doc_id").alias("first"))
    roots = components(fingerprint_links(distinct.select("code"), most))
    return distinct.join(roots, distinct.code == roots.node, "left").select("code", F.coalesce("root", "code").alias("root"), "first")


def simhash_components(docs: DataFrame, shingle: int = 3, most: int = 2) -> DataFrame:
    """``(doc_id, code, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``most`` differing bits. Null and empty texts have fingerprint 0 and are
    linked like any other. Repeated rows each get a row; a null ``doc_id`` is
    returned as it is and never names a component that has another id.
    """
    coded = _coded(docs, shingle)
    groups = _groups(coded, most)
    lowest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return coded.join(groups.join(lowest, "root").select("code", "component_id"), "code").select("doc_id", "code", "component_id")


def first_of_each(docs: DataFrame, shingle: int = 3, most: int = 2) -> DataFrame:
    """One row of ``docs`` for each near-duplicate component: that with the smallest ``doc_id``.

    Rows without an id stay only where their component has no other row. Of rows
    that share id and text one stays.
    """
    coded = _coded(docs, shingle)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    kept = coded.groupBy("code").agg(F.min(order).alias("row")).join(_groups(coded, most), "code").groupBy("root").agg(F.min("row").alias("row"))
    kept = stage(kept.select(F.col("row.doc_id").alias("_id"), F.col("row.text_key").alias("_key")).distinct())
    own = docs.withColumn("_text_key", F.xxhash64("text"))
    found = own.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left_semi")
    return found.dropDuplicates(["doc_id", "_text_key"]).select(docs.columns)
