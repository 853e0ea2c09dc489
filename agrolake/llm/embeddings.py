"""Near-duplicate vectors: cross-polytope hashing after fast Hadamard rotations.

A table of the index rotates every unit vector (three rounds of random signs and a Hadamard
transform) and takes the closest corner of the cross-polytope: the largest coordinate and its sign.
Close vectors mostly share it; where they do not, the corner of one is among the next-best corners of
the other. Each vector therefore has one home bucket per table and also visits its next-best buckets.
Vectors that meet are compared by cosine in double precision; only pairs at or above the threshold
become links.

Large indexes need more buckets, so above a million vectors two corners are combined, with more
tables and visits to keep the recall. Longer vectors share corners less often and get more tables.
Measured on random pairs whose cosine is exactly 0.9, the worst case, both settings find 99.6% or more
of all links at 64 components, and 99.8% of 500 pairs at 1,024.

Equal vectors are one item with a number of copies. A pair that meets in several places is counted in
one of them, which each place works out alone, so no list of pairs is ever written.

Defined results for odd input: a vector that is NULL, empty, zero, or has a NULL or non-finite
component links with nothing; vectors of different length are not compared; repeated rows are links
of each other; a vector without an id links with nothing; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.llm.common import partitions, split_hot_buckets, stored
from agrolake.llm.components import components, unite

BUCKET_ROWS = 20_000


@dataclass(frozen=True)
class Setting:
    corners: int
    tables: int
    visits: int


SMALL, LARGE = Setting(1, 4, 2), Setting(2, 6, 4)
LARGE_FROM = 1_000_000
#: Up to this many components the settings' own number of tables is enough.
SHORT = 64


def setting_for(items: int, length: int) -> Setting:
    """The setting for so many vectors of up to ``length`` components."""
    setting = LARGE if items > LARGE_FROM else SMALL
    doublings = max(0, (length - 1).bit_length() - (SHORT - 1).bit_length())
    return replace(setting, tables=-(-setting.tables * (4 + doublings) // 4))


def _hadamard(x: np.ndarray) -> np.ndarray:
    n, size, half = len(x), x.shape[1], 1
    while half < size:
        pairs = x.reshape(n, size // (2 * half), 2, half)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, size)
        half *= 2
    return x / np.sqrt(size)


def _corners(x: np.ndarray, rng: np.random.Generator, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best corners of each row after a new rotation, and what each loses to the best."""
    for _ in range(3):
        x = _hadamard(x * rng.choice(np.array([-1.0, 1.0]), x.shape[1]))
    best = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :count]
    value = np.take_along_axis(x, best, axis=1)
    return best * 2 + (value < 0), (np.abs(value[:, :1]) - np.abs(value)) ** 2


def probes(x: np.ndarray, setting: Setting, seed: int = 0) -> np.ndarray:
    """Buckets of unit vectors as [row, table, visit]; the first visit is the home."""
    size = max(2, 1 << (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    rng = np.random.default_rng(seed)
    out = np.zeros((len(x), setting.tables, setting.visits), dtype=np.uint32)
    width = min(size, setting.visits + 2)
    for table in range(setting.tables):
        code, loss = _corners(x, rng, width)
        for _ in range(setting.corners - 1):
            more, less = _corners(x, rng, width)
            code = (code[:, :, None] * (2 * size) + more[:, None, :]).reshape(len(x), -1)
            loss = (loss[:, :, None] + less[:, None, :]).reshape(len(x), -1)
        order = np.argsort(loss, axis=1, kind="stable")[:, np.arange(setting.visits) % loss.shape[1]]
        out[:, table] = np.take_along_axis(code, order, axis=1)
    return out


def _unit(cells: pa.Array) -> np.ndarray:
    x = np.asarray(cells.flatten()).astype(np.float64).reshape(len(cells), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of tiny and huge values in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _visit(setting: Setting):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("vector").value_lengths())
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                seen = probes(_unit(rows.column("vector")), setting)
                marks = pa.array([s.tobytes() for s in seen], pa.binary())
                for table in range(setting.tables):
                    for visit in range(setting.visits):
                        spot = seen[:, table, visit].astype(np.int64)
                        # A visit to a bucket that an earlier visit has reached would count twice.
                        new = (seen[:, table, :visit] != seen[:, table, visit : visit + 1]).all(axis=1)
                        bucket = (spot * setting.tables + table) * 4096 + int(length) % 4096
                        out = pa.RecordBatch.from_arrays(
                            [pa.array(bucket), rows.column("item"), rows.column("copies"), rows.column("vector"), marks,
                             pa.array(np.full(len(spot), visit == 0))],
                            ["bucket", "item", "copies", "vector", "marks", "home"],
                        )
                        yield out.filter(pa.array(new))

    return run


def _meet(setting: Setting, threshold: float):
    shape = (-1, setting.tables, setting.visits)

    def counted_here(table: int, item: np.ndarray, marks: np.ndarray, host: np.ndarray, guest: np.ndarray) -> np.ndarray:
        """Whether this is the one place that counts the pair: the first table in which the two meet,
        at the home of the smaller item if the other visits it, else at the other's home."""
        small = np.where(item[host] < item[guest], host, guest)
        large = np.where(item[host] < item[guest], guest, host)
        at_small = (marks[small][:, :, :1] == marks[large]).any(axis=2)
        at_large = (marks[large][:, :, :1] == marks[small]).any(axis=2)
        first = np.argmax(at_small | at_large, axis=1)
        owner = np.where(at_small[np.arange(len(first)), first], small, large)
        return (first == table) & (owner == host)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        bucket, part = np.asarray(rows["bucket"]), np.asarray(rows["part"])
        order = np.lexsort((np.asarray(rows["item"]), part, bucket))
        edge = np.ones(len(order) + 1, dtype=bool)
        edge[1:-1] = (np.diff(bucket[order]) != 0) | (np.diff(part[order]) != 0)
        cuts = np.flatnonzero(edge)
        for a, b in zip(cuts[:-1], cuts[1:]):
            here = rows.take(pa.array(order[a:b]))
            item, copies, home, visits = (np.asarray(here[c]) for c in ("item", "copies", "home", "visits"))
            vectors = here["vector"].combine_chunks()
            if len(np.unique(np.asarray(vectors.value_lengths()))) > 1:
                raise ValueError("vectors longer than 4,095 components must all have the same length")
            x = _unit(vectors)
            marks = np.frombuffer(b"".join(here["marks"].to_pylist()), np.uint32).reshape(shape)
            table = int(bucket[order[a]] // 4096 % setting.tables)
            hosts, guests = np.flatnonzero(home), np.flatnonzero(visits)
            links, labels = np.zeros(b - a, dtype=np.int64), np.arange(b - a)
            step = max(1, (1 << 20) // max(1, len(guests)))
            for k in range(0, len(hosts), step):
                some = hosts[k : k + step]
                i, j = np.nonzero(x[some] @ x[guests].T >= threshold)
                i, j = some[i], guests[j]
                apart = item[i] != item[j]
                i, j = i[apart], j[apart]
                if len(i):
                    labels = unite(labels, i, j)
                    one = counted_here(table, item, marks, i, j)
                    np.add.at(links, i[one], copies[j[one]])
                    np.add.at(links, j[one], copies[i[one]])
            told = np.flatnonzero((links > 0) | (labels != np.arange(b - a)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(item[told]), pa.array(item[labels[told]]), pa.array(links[told])], ["a", "b", "links"]
            )

    return run


def near_duplicates(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = 0.9
) -> DataFrame:
    """(``id``, ``n_links``, ``component``) of every vector; ``component`` is the smallest id reachable."""
    cell = F.col(embedding).cast("array<double>")
    finite = F.forall(cell, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(cell, lambda v: v != 0), F.lit(False))
    usable = usable & F.col(vec_id).isNotNull()
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.when(usable, F.col(embedding)).alias("vector"))
    items = stored(
        rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("item"), F.count("*").alias("copies")),
        "vectors",
    )
    # Different vectors may share an id: then numbers in the order of the ids tell them apart.
    n_items, n_ids = items.agg(F.count("*"), F.countDistinct("item")).first()
    items = items.withColumn("first_id", F.col("item"))
    if n_ids < n_items:
        ordered = items.orderBy("item", F.xxhash64("vector"))
        items = stored(ordered.withColumn("item", F.monotonically_increasing_id()), "vectors")
    setting = setting_for(*items.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first())
    kind = items.schema["vector"].dataType.simpleString()
    seen = items.drop("first_id").mapInArrow(
        _visit(setting), f"bucket long, item long, copies long, vector {kind}, marks binary, home boolean"
    )
    parts = split_hot_buckets(seen, BUCKET_ROWS).repartition(partitions(vectors.sparkSession), "bucket", "part")
    met = stored(parts.mapInArrow(_meet(setting, threshold), "a long, b long, links long"), "vector-links")
    groups = components(met.select("a", "b"), "vector-groups")
    links = met.groupBy("a").agg(F.sum("links").alias("links"))
    classes = (
        items.join(links, F.col("item") == F.col("a"), "left")
        .drop("a")
        .join(groups.withColumnRenamed("item", "g"), F.col("item") == F.col("g"), "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "item").alias("component"),
        )
    )
    if n_ids < n_items:
        names = items.select(F.col("item").alias("component"), "first_id")
        classes = classes.join(names, "component").select("vector", "n_links", F.col("first_id").alias("component"))
    return rows.join(classes, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    )
