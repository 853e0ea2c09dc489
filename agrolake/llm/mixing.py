"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words: its share of the total by weight, at most ``max_repeat`` times
its own size, with the excess passed on to the others by weight. A source whose target is r times
its size gives every document ``floor(r)`` certain copies. The rest of the target is a sample without
replacement of fixed size: documents are ranked by their random odds u / (1 - u) divided by their
inclusion odds, and taken in that order as long as they fit; one that is larger than what is missing
is passed over, and the draw goes on behind it until no document fits. Inclusion odds are the source's
remaining share f / (1 - f) times the document's own weight, so documents can be drawn with unequal
probability and the sample still has the size asked for.

The ranking needs no global sort. Words are summed per source and rank bucket; only the one bucket
per source in which the target is crossed is sorted. The document at the crossing is passed over, and
the same is done with the documents behind it that fit what is still missing. That shrinks by about
half or more each time, so a few passes over ever fewer rows suffice. A source's draw is then a short
list of ranks and sizes, by which a document decides for itself whether it is in. What is missing in
the end is less than any document left; one more is added if that comes closer to the target.

Randomness is a hash of the document id, so reruns agree. Where ids are missing or shared, rows are
numbered first and each has its own luck, equal ones too.

Defined results for odd input: a document of NULL or zero size is never drawn and takes no words; a
NULL source is a source of its own, last in order; an empty table gives an empty result; other input
columns pass through, replaced where an added column has the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolake.llm.common import own_ids, stored

#: Rank buckets per source; the sorted one holds about this fraction of a source's documents.
BUCKETS = 1 << 14


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, 1, ... for sources in code-point order, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1.0)


def share_out(sources: DataFrame, max_repeat: float) -> DataFrame:
    """``target`` words for each (source, words, weight); one row per source, so a small table.

    A common level L gives each source min(cap, weight * L). Sources in order of cap / weight reach
    their caps one after the other, so L follows from running sums.
    """
    cap = F.col("words") * F.lit(float(max_repeat))
    up = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    df = sources.withColumns(
        {
            "cap": cap,
            "capped": F.coalesce(F.sum(cap).over(up.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
            "open": F.sum("weight").over(up.rowsBetween(0, Window.unboundedFollowing)),
            "total": F.sum("words").over(everything),
        }
    )
    level = (F.col("total") - F.col("capped")) / F.col("open")
    df = df.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    df = df.withColumn("level", F.max("level").over(everything))
    return df.select(
        "source", "words", F.least("cap", F.col("weight") * F.coalesce("level", F.lit(0.0))).alias("target")
    )


def _rank(doc_id: Column, odds: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped to [0, 1] in order; 1 when the document has no odds."""
    u = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    random_odds = u / (1 - u)
    return F.when(odds > 0, random_odds / (random_odds + odds)).otherwise(1.0)


def _drawn(steps: Column, rank: Column, n: Column) -> Column:
    """Whether a document of ``n`` words is in: it fitted in the step that its rank belongs to."""
    inside = F.exists(steps, lambda s: (rank > s["start"]) & (rank < s["cut"]) & (n <= s["gap"]))
    return F.coalesce(inside, F.lit(False))


def _steps(ranked: DataFrame) -> DataFrame:
    """The draw of every (``source``, ``gap``) from its documents (``rank``, ``n``), step by step.

    A step takes the documents between the ranks ``start`` and ``cut`` that have at most ``gap`` words;
    together they have ``taken``. At ``cut`` stands the first that fits no more.
    """
    by_bucket = Window.partitionBy("source").orderBy("bucket")
    in_order = Window.partitionBy("source").orderBy("rank")
    over = F.col("upto") > F.col("gap")
    left = ranked.withColumns({"start": F.lit(-1.0), "bucket": (F.col("rank") * BUCKETS).cast("int")})
    left = stored(left.where("n <= gap"), "mixing-ranks")
    steps = None
    while steps is None or not left.isEmpty():
        # The bucket in which each source crosses its gap, if it does, and the words before it.
        reached = (
            left.groupBy("source", "start", "gap", "bucket")
            .agg(F.sum("n").alias("n"))
            .withColumn("upto", F.sum("n").over(by_bucket))
            .groupBy("source", "start", "gap")
            .agg(F.min(F.when(over, F.col("bucket"))).alias("at"), F.max(F.when(~over, F.col("upto"))).alias("before"))
            .withColumn("before", F.coalesce("before", F.lit(0)))
        )
        r = reached.select(F.col("source").alias("s"), "at", "before")
        # Rows with the same rank go together.
        cuts = (
            left.join(r, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("at")))
            .groupBy("source", "gap", "before", "rank")
            .agg(F.sum("n").alias("n"))
            .withColumn("upto", F.col("before") + F.sum("n").over(in_order))
            .where(over)
            .groupBy("source")
            .agg(F.min("rank").alias("cut"), F.min(F.col("upto") - F.col("n")).alias("taken"))
        )
        step = stored(
            reached.alias("r")
            .join(cuts.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")), "left")
            .select(
                "r.source", "start", "gap", F.coalesce("cut", F.lit(1.0)).alias("cut"),
                F.coalesce("taken", "before").alias("taken"),
            ),
            "mixing-steps",
        )
        steps = step if steps is None else steps.unionByName(step)
        c = step.select(F.col("source").alias("s"), "cut", (F.col("gap") - F.col("taken")).alias("missing"))
        left = stored(
            left.join(c, F.col("source").eqNullSafe(F.col("s")))
            .where((F.col("rank") > F.col("cut")) & (F.col("n") <= F.col("missing")))
            .select("source", "n", F.col("missing").alias("gap"), "rank", F.col("cut").alias("start"), "bucket"),
            "mixing-ranks",
        )
    return steps


def mix(
    docs: DataFrame,
    weigh,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
    weight: str | None = None,
    max_repeat: int = 3,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (words of its source) and ``copies``.

    ``weigh`` takes one row per (source, words) and adds each source's ``weight``. ``weight`` names a
    column with the documents' own relative odds; without it all documents of a source are alike.
    """
    columns = docs.columns
    docs, doc_id = own_ids(docs, doc_id, F.xxhash64(*columns))
    own = F.coalesce(F.col(weight).cast("double"), F.lit(0.0)) if weight else F.lit(1.0)
    light = stored(
        docs.select(
            F.col(source).alias("source"),
            F.col(doc_id).alias("id"),
            F.coalesce(F.col(size), F.lit(0)).cast("long").alias("n"),
            own.alias("own"),
        ),
        "mixing-sizes",
    )
    totals = light.groupBy("source").agg(F.sum("n").alias("words"))
    targets = share_out(weigh(totals), max_repeat)
    ratio = F.when(F.col("words") > 0, F.col("target") / F.col("words")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(ratio).cast("int")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("words")
    )
    share = F.least(F.col("rest") / F.col("words"), F.lit(1 - 1e-9))
    targets = stored(
        targets.withColumn("odds", F.when(F.col("rest") > 0, share / (1 - share)).otherwise(0.0)),
        "mixing-targets",
    )

    ranked = light.join(targets.alias("t"), light["source"].eqNullSafe(F.col("t.source"))).select(
        "t.source", "n", F.col("rest").alias("gap"), _rank(F.col("id"), F.col("own") * F.col("odds"), seed).alias("rank")
    ).where((F.col("rank") < 1) & (F.col("n") > 0))
    steps = _steps(ranked)
    draws = steps.groupBy("source").agg(
        F.collect_list(F.struct("start", "cut", "gap")).alias("steps"),
        F.min(F.col("gap") - F.col("taken")).alias("missing"),
    )
    draws = stored(
        targets.alias("t")
        .join(draws.alias("d"), F.col("t.source").eqNullSafe(F.col("d.source")), "left")
        .select("t.*", "d.steps", F.coalesce("d.missing", "t.rest").alias("missing")),
        "mixing-draws",
    )
    # Of the documents left out, the one that comes closest to the target, if any comes closer.
    d = draws.select(F.col("source").alias("s"), "steps", "missing")
    off = F.abs(F.col("missing") - F.col("n"))
    fillers = (
        ranked.join(d, F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("n") < 2 * F.col("missing")) & ~_drawn(F.col("steps"), F.col("rank"), F.col("n")))
        .groupBy("source", "missing", "rank", F.col("n").alias("each"))
        .agg(F.sum("n").alias("n"))
        .where(off < F.col("missing"))
        .groupBy("source")
        .agg(F.min_by(F.struct("rank", "each"), F.struct(off, "rank", "each")).alias("filler"))
    )
    plan = stored(
        draws.alias("d")
        .join(fillers.alias("f"), F.col("d.source").eqNullSafe(F.col("f.source")), "left")
        .select(F.struct("d.*", "f.filler").alias("__plan")),
        "mixing-plan",
    )

    p = F.col("__plan")
    joined = docs.join(plan, F.col(source).eqNullSafe(p["source"]))
    rank = _rank(F.col(doc_id), own * p["odds"], seed)
    n = F.coalesce(F.col(size), F.lit(0)).cast("long")
    filler = F.coalesce((rank == p["filler"]["rank"]) & (n == p["filler"]["each"]), F.lit(False))
    drawn = (_drawn(p["steps"], rank, n) | filler) & (rank < 1)
    copies = F.when(n > 0, p["whole"] + drawn.cast("int")).otherwise(0)
    return joined.withColumns(
        {"source_size": p["words"].cast("long"), "target": p["target"], "copies": copies}
    ).drop("__plan", *{doc_id}.difference(columns))
