"""The prefix trie of conversations: which openings they share, and what sharing them would save.

A node stands for a distinct sequence of first turns; the root stands for none. Conversations that
begin with it are its members. Training or serving that works out a shared opening once saves its text
for every member but one.

Figures about whole subtrees come from an Euler tour of the tree. Every node has an arc that enters it
and one that leaves it. Each arc knows the next, so the arcs form one list; ranking the list gives every
arc its place in the tour, and a node's subtree is what lies between its two arcs. One running total over
the tour then answers for all subtrees at once, however deep the tree is or how uneven its branches.

Nothing is gathered per conversation, node or family. Rows are numbered in order and handled in blocks
of ``BLOCK`` numbers; a conversation or a family of siblings that is longer spans several blocks. The list
is ranked by taking out about a third of its items at a time, never two neighbours, until a few thousand
are left, and putting them back in reverse order.

Defined results for odd input: a NULL role or text is empty; a NULL turn number comes first; turns with
the same number are ordered by a hash of their content; repeated rows are repeated turns; turns without
a conversation id belong to none and are left out; without any conversation there is no node, not even
the root. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolake.llm.common import stored
from agrolake.operators.calendar import consecutive_index

#: Consecutive numbers that are handled together.
BLOCK = 50_000
#: A list of so many items is ranked in one piece.
SHORT_LIST = 10_000


@dataclass
class Trie:
    """``nodes`` has one row per node; ``ends`` has the node (``high``, ``low``) at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _block(number: str) -> Column:
    return F.floor(F.col(number) / BLOCK)


def _by_block(spans: DataFrame) -> DataFrame:
    """One row for every block that the numbers from ``first`` to ``last`` reach into."""
    return spans.withColumn("block", F.explode(F.sequence(_block("first"), _block("last"))))


def _steps(turns: DataFrame) -> DataFrame:
    """For every turn the node that its conversation reaches with it, and the node before.

    A node is known by 128 bits: every turn's hash depends on its content and its depth, and those of
    all turns so far are combined by exclusive or.
    """
    placed = consecutive_index(turns, ["conv", "turn", "one", "two"], "place")
    spans = placed.groupBy("conv").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    depth = F.col("place") - F.col("first") + 1
    marked = stored(
        placed.withColumn("block", _block("place"))
        .join(_by_block(spans), ["conv", "block"])
        .select(
            "conv", "block", "place", "first", "last", "bytes", depth.alias("depth"),
            F.xxhash64(depth, "one").alias("one"), F.xxhash64(F.lit("low"), depth, "two").alias("two"),
        ),
        "conversation-turns",
    )
    # Conversations that go on from one block to the next; there is at most one for every border.
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        marked.where(_block("first") < _block("last"))
        .groupBy("conv", "block")
        .agg(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
        .select("conv", "block", F.bit_xor("one").over(earlier).alias("high"), F.bit_xor("two").over(earlier).alias("low"))
    )
    so_far = Window.partitionBy("conv", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)

    def reached(mark: str, before: str) -> Column:
        return F.bit_xor(mark).over(so_far).bitwiseXOR(F.coalesce(before, F.lit(0)))

    return (
        marked.join(carried, ["conv", "block"], "left")
        .withColumns({"high": reached("one", "high"), "low": reached("two", "low")})
        .select(
            "conv", "depth", "bytes", F.struct("high", "low").alias("node"),
            F.struct(
                F.col("high").bitwiseXOR(F.col("one")).alias("high"), F.col("low").bitwiseXOR(F.col("two")).alias("low")
            ).alias("parent"),
            (F.col("place") == F.col("last")).alias("ends"),
        )
    )


def _tour(family: DataFrame) -> DataFrame:
    """The arcs of the tour: ``item`` with the one ``before`` and the one ``after`` it.

    Node n is entered by arc 2n and left by arc 2n + 1. Siblings have consecutive numbers.
    """
    n, up = F.col("n"), F.col("up")
    enter, leave = (lambda node: node * 2), (lambda node: node * 2 + 1)
    inner = F.col("first").isNotNull()
    arcs = F.array(
        F.struct(
            enter(n).alias("item"),
            F.when(n > F.col("eldest"), leave(n - 1)).otherwise(enter(up)).alias("before"),
            F.when(inner, enter(F.col("first"))).otherwise(leave(n)).alias("after"),
        ),
        F.struct(
            leave(n).alias("item"),
            F.when(inner, leave(F.col("last"))).otherwise(enter(n)).alias("before"),
            F.when(n < F.col("youngest"), enter(n + 1)).otherwise(leave(up)).alias("after"),
        ),
    )
    return family.select(F.inline(arcs))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places in a short list, counted by following it."""
    after, at, place = {}, None, 0
    for batch in batches:
        for row in batch.to_pylist():
            after[row["item"]] = row["after"], row["gap"]
            if row["before"] is None:
                at = row["item"]
    items, places = [], []
    while at is not None:
        items.append(at)
        places.append(place)
        at, gap = after[at]
        place += gap
    yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(places, pa.int64())], ["item", "place"])


def list_places(links: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """The ``place`` (from 0) of every ``item`` of one list, whose rows know ``before`` and ``after``.

    Each pass takes out the items whose random number beats both neighbours'. The rest close the gap and
    remember its width, from which the items get their places later.
    """

    def taken(turn: int) -> Column:
        luck = lambda c: F.xxhash64(F.lit(turn), c)
        inside = F.col("before").isNotNull() & F.col("after").isNotNull()
        return inside & (luck("item") > luck("before")) & (luck("item") > luck("after"))

    none = F.lit(None).cast("long")
    passes = [stored(links.withColumn("gap", F.lit(1).cast("long")), "list")]
    while passes[-1].count() > short:
        now, out = passes[-1], taken(len(passes))
        gone = now.where(out)
        told = (
            now.where(~out)
            .select("item", "before", "after", "gap", none.alias("new_before"), none.alias("new_after"))
            .unionByName(
                gone.select(
                    F.col("before").alias("item"), none.alias("before"), none.alias("after"), "gap",
                    none.alias("new_before"), F.col("after").alias("new_after"),
                )
            )
            .unionByName(
                gone.select(
                    F.col("after").alias("item"), none.alias("before"), none.alias("after"), F.lit(0).cast("long").alias("gap"),
                    F.col("before").alias("new_before"), none.alias("new_after"),
                )
            )
        )
        closed = told.groupBy("item").agg(
            F.coalesce(F.max("new_before"), F.max("before")).alias("before"),
            F.coalesce(F.max("new_after"), F.max("after")).alias("after"),
            F.sum("gap").alias("gap"),
        )
        passes.append(stored(closed, "list"))

    places = stored(passes[-1].coalesce(1).mapInArrow(_follow, "item long, place long"), "list-places")
    for turn in range(len(passes) - 1, 0, -1):
        gone = passes[turn - 1].where(taken(turn)).select(F.col("item").alias("own"), "after", "gap")
        back = gone.join(places, F.col("after") == F.col("item")).select(
            F.col("own").alias("item"), (F.col("place") - F.col("gap")).alias("place")
        )
        places = places.unionByName(stored(back, "list-places"))
    return places


def running_totals(rows: DataFrame, place: str, values: list[str]) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its total up to and including ``place`` (dense numbers)."""
    rows = rows.withColumn("block", _block(place))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block.
    sums = rows.groupBy("block").agg(*(F.sum(v).alias(v) for v in values))
    sums = sums.select("block", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values))
    so_far = Window.partitionBy("block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    totals = {v: F.sum(v).over(so_far) + F.col(f"{v}_before") for v in values}
    return rows.join(sums, "block").withColumns(totals).drop("block", *(f"{v}_before" for v in values))


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> Trie:
    """The trie of all conversations in ``turns``, and of those in ``conversations`` that have no turns.

    A node has its place in ``node``; ``conv`` (smallest member), ``depth``, ``parent_conv`` (the parent's
    ``conv``), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes of its subtree, itself
    included) and ``saved_bytes`` (text that its subtree's members share beyond the first).
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv"),
        F.col(turn).alias("turn"),
        F.xxhash64(*said).alias("one"),
        F.xxhash64(F.lit("low"), *reversed(said)).alias("two"),
        F.octet_length(said[1]).cast("long").alias("bytes"),
    )
    steps = stored(_steps(rows), "trie-steps")
    everyone = steps.where("depth = 1").select("conv", F.lit(False).alias("ends"))
    if conversations is not None:
        silent = conversations.select(F.col(conversation).cast("long").alias("conv")).where("conv is not null").distinct()
        everyone = everyone.unionByName(
            silent.join(everyone.select("conv"), "conv", "left_anti").withColumn("ends", F.lit(True))
        )
    zero = F.lit(0).cast("long")
    root = F.struct(zero.alias("high"), zero.alias("low"))
    steps = steps.unionByName(
        everyone.select(
            "conv", zero.alias("depth"), zero.alias("bytes"), root.alias("node"),
            F.lit(None).cast("struct<high:bigint,low:bigint>").alias("parent"), "ends",
        )
    )

    nodes = steps.groupBy("parent", "node").agg(
        F.min("conv").alias("conv"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes")
    )
    numbered = consecutive_index(nodes, ["parent", "node"], "n")
    children = numbered.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.min("n").alias("first"), F.max("n").alias("last")
    )
    numbered = stored(numbered.join(children, "node", "left"), "trie-nodes")
    # Many siblings look for one parent: it waits for them in each block of their numbers.
    parents = _by_block(numbered.where("first is not null")).select(
        F.col("node").alias("parent"), "block", F.col("n").alias("up"), F.col("conv").alias("parent_conv"),
        F.col("first").alias("eldest"), F.col("last").alias("youngest"),
    )
    family = stored(numbered.withColumn("block", _block("n")).join(parents, ["parent", "block"], "left"), "trie-families")

    entering = F.col("item") % 2 == 0
    arcs = list_places(_tour(family)).select("place", F.floor(F.col("item") / 2).alias("n"), entering.alias("enters"))
    own = family.select(
        "n", F.col("first").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")
    )
    weighed = arcs.join(own, "n").withColumns(
        {
            "own": F.struct("leaves", "saved"),
            "leaves": F.when(F.col("enters"), F.col("leaves")).otherwise(0),
            "saved": F.when(F.col("enters"), F.col("saved")).otherwise(0),
        }
    )
    # What is added between a node's arcs, and by the first of them, is its subtree's.
    inside = lambda v: (F.max(v) - F.min(v) + F.max(F.col("own")[v])).alias(v)
    subtrees = running_totals(weighed, "place", ["leaves", "saved"]).groupBy("n").agg(inside("leaves"), inside("saved"))
    table = family.join(subtrees, "n").select(
        "node",
        "conv",
        "depth",
        "parent_conv",
        "n_convs",
        F.coalesce(F.col("last") - F.col("first") + 1, zero).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_bytes"),
    )
    return Trie(table, steps.where("ends").select("node.high", "node.low", "conv"))


DIGESTS = "high long, low long, digest string"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, comma-joined; rows come sorted, and a node may span many batches."""
    at, state = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low = (np.asarray(batch.column(c)) for c in ("high", "low"))
        new = np.ones(len(high), dtype=bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        cuts = np.append(np.flatnonzero(new), len(high))
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), batch.column("conv").cast(pa.string()))
        done = []
        for k, ids in enumerate(pc.binary_join(lists, ",").to_pylist()):
            node = (int(high[cuts[k]]), int(low[cuts[k]]))
            if node == at:
                state.update(b",")
            else:
                if at:
                    done.append((*at, state.hexdigest()))
                at, state = node, hashlib.sha256()
            state.update(ids.encode())
        yield _digest_rows(done)
    if at:
        yield _digest_rows([(*at, state.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["high", "low", "digest"])


def id_digests(ends: DataFrame) -> DataFrame:
    """For every node at which conversations end, the SHA-256 (``digest``) of their ids in ascending order.

    Such a digest can only be worked out in order. A node's ids stream through one task, which holds no
    more than a batch of them.
    """
    return ends.repartition("high", "low").sortWithinPartitions("high", "low", "conv").mapInArrow(_digests, DIGESTS)
