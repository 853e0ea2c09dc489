"""Near-duplicate documents: SimHash fingerprints compared around the words of a covering code.

A fingerprint bit is set when it is set in more than half of the 64-bit hashes of a text's word
shingles. Documents whose fingerprints differ in at most ``max_bits`` bits are linked.

Fingerprints are split into three groups of bits. Two linked fingerprints differ in at most
``max_bits // 3`` bits of some group. In each group the anchors are the 4,096 words of the binary
Golay code, which covers 23-bit space with radius 3: every group value lies within 3 bits of exactly
one anchor, its home. A fingerprint visits all anchors within radius plus threshold, so it meets
every fingerprint it may be linked to at that one's home. Equal fingerprints are one item, and an
anchor reports only which items hang together, never its pairs, so large groups of copies stay cheap.

12,288 anchors are too few for billions of different fingerprints. From ``LARGE_FROM`` on, an anchor is
a pair of code words in two of the groups: two linked fingerprints differ in at most
``2 * max_bits // 3`` bits of some two groups together. That makes 50 million anchors, for eleven
times as many visits, and finds the same links.

Defined results for odd input: a NULL, empty or blank text has fingerprint 0 and is linked like any
other; a text shorter than a shingle is hashed whole; a very long text is hashed whole; repeated rows
share a fingerprint; a document without an id is linked like any other, and a group in which nobody
has an id has a NULL component; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.llm.common import partitions, split_hot_buckets, stored
from agrolake.llm.components import components, unite

#: Generator polynomial of the Golay code of length 23, and its covering radius.
GOLAY = 0b101011100011
LENGTH, RADIUS = 23, 3
GROUPS = ((0, 22), (22, 21), (43, 21))  # first bit and width; 23 bits with leading zeros
#: Rows that one task compares at an anchor before the anchor is split.
ANCHOR_ROWS = 20_000
#: Visits that one task holds.
TASK_ROWS = 2_000_000
#: Different fingerprints from which on anchors are pairs of code words.
LARGE_FROM = 100_000_000
#: Hashes whose bits are counted together.
HASHES = 1 << 16


def fingerprint(text: str | None, shingle: int, seed: int) -> int:
    """The SimHash of a text, A-Z lower-cased, as a signed long."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    runs = zip(*(islice(words, k, None) for k in range(shingle))) if len(words) >= shingle else iter([words])
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(seed))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, HASHES):
        some = np.fromiter(islice(hashes, HASHES), np.uint64, min(HASHES, n - at))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, seed: int = 42
) -> DataFrame:
    """(``id``, ``fingerprint``) of every document, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t, shingle, seed) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _syndrome(word: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the generator; 0 for words of the code."""
    word = word.copy()
    for bit in range(LENGTH - 1, 10, -1):
        word ^= np.where(word >> bit & 1, GOLAY << (bit - 11), 0)
    return word


def _offsets(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns of at most ``reach`` bits by syndrome: sorted patterns, and each syndrome's range."""
    patterns = np.array([sum(1 << b for b in c) for n in range(reach + 1) for c in combinations(range(LENGTH), n)])
    order = np.argsort(_syndrome(patterns), kind="stable")
    ends = np.searchsorted(_syndrome(patterns)[order], np.arange(2049))
    return patterns[order], ends[:-1], ends[1:]


def visits(mark: np.ndarray, max_bits: int, joined: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows of ``mark`` visit which anchors, and whether they are at home there.

    An anchor is a code word in each of ``joined`` groups.
    """
    spare = joined * max_bits // len(GROUPS)
    patterns, begin, end = _offsets(RADIUS + spare)
    out = []
    for number, chosen in enumerate(combinations(GROUPS, joined)):
        row, anchor, beyond = np.arange(len(mark)), np.full(len(mark), number), np.zeros(len(mark), np.int64)
        for low, width in chosen:
            value = (mark[row] >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
            s = _syndrome(value)
            count = end[s] - begin[s]
            each = np.repeat(np.arange(len(row)), count)
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            pattern = patterns[begin[s][each] + nth]
            far = beyond[each] + np.maximum(np.bitwise_count(pattern).astype(np.int64) - RADIUS, 0)
            near = far <= spare
            each, beyond = each[near], far[near]
            row, anchor = row[each], anchor[each] << LENGTH | (value[each] ^ pattern[near])
        out.append((row, anchor, beyond == 0))
    return tuple(map(np.concatenate, zip(*out)))


def _visit(max_bits: int, joined: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                item = np.asarray(batch.column("fingerprint").slice(at, 2000))
                row, anchor, home = visits(item.view(np.uint64), max_bits, joined)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(item[row]), pa.array(home)], ["bucket", "item", "home"]
                )

    return run


def _meet(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        bucket, part, item = (np.asarray(rows[c]) for c in ("bucket", "part", "item"))
        mark = item.view(np.uint64)
        home = np.asarray(rows["home"])
        order = np.lexsort((part, bucket))
        edge = np.ones(len(order) + 1, dtype=bool)
        edge[1:-1] = (np.diff(bucket[order]) != 0) | (np.diff(part[order]) != 0)
        cuts = np.flatnonzero(edge)
        for a, b in zip(cuts[:-1], cuts[1:]):
            here = order[a:b]
            here = here[np.argsort(item[here], kind="stable")]
            own, hosts, labels = mark[here], np.flatnonzero(home[here]), np.arange(b - a)
            step = max(1, (1 << 22) // (b - a))
            for k in range(0, len(hosts), step):
                some = hosts[k : k + step]
                x, y = np.nonzero(np.bitwise_count(own[some][:, None] ^ own[None, :]) <= max_bits)
                labels = unite(labels, some[x], y)
            linked = np.flatnonzero(labels != np.arange(b - a))
            if len(linked):
                ids = item[here]
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[labels[linked]])], ["a", "b"])

    return run


def near_duplicates(marks: DataFrame, max_bits: int = 4, large_from: int = LARGE_FROM) -> DataFrame:
    """``marks`` (``id``, ``fingerprint``) with ``component``, the smallest id reachable by links."""
    marks = stored(marks, "simhash-marks")
    items = stored(marks.groupBy("fingerprint").agg(F.min("id").alias("id")), "simhash-items")
    count = items.count()
    joined, each = (1, 16) if count < large_from else (2, 183)  # groups per anchor, visits per item
    seen = items.select("fingerprint").mapInArrow(_visit(max_bits, joined), "bucket long, item long, home boolean")
    tasks = max(partitions(marks.sparkSession), ceil(count * each / TASK_ROWS))
    parts = split_hot_buckets(seen, ANCHOR_ROWS).repartition(tasks, "bucket", "part")
    groups = components(parts.mapInArrow(_meet(max_bits), "a long, b long"), "simhash-groups")

    # Items are known by their fingerprints until here; a group is named by its smallest id.
    linked = groups.join(items, F.col("item") == F.col("fingerprint"))
    names = linked.groupBy("component").agg(F.min("id").alias("name"))
    named = groups.join(names, "component").select("item", "name")
    classes = items.join(named, F.col("item") == F.col("fingerprint"), "left").select(
        "fingerprint", F.when(F.col("item").isNull(), F.col("id")).otherwise(F.col("name")).alias("component")
    )
    return marks.join(classes, "fingerprint").select("id", "fingerprint", "component")
