"""A history of nightly KPI loads, worked out from when each source row arrived.

A load takes the farm and market rows dated after the target's greatest date, so the mark before a
night is the greatest date of all pairs that were complete earlier: a running maximum over the
nights, not a simulation. Sources are counted by key, date and night of arrival before they meet, so
a key with many rows costs no more than the number of nights.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["region", "culture", "day"]
#: From the load at 02:00 UTC back to the last moment of the day before it.
BEFORE_LOAD = "INTERVAL '2:00:00.000001' HOUR TO SECOND"


def _arrivals(rows: DataFrame, day: str, first: date, last: date) -> DataFrame:
    """Row counts by business key, date and the first load that sees the rows."""
    night = F.date_add(F.to_date(F.col("created_at") - F.expr(BEFORE_LOAD)), 1)
    return (
        rows.where("created_at is not null")
        .select("region", "culture", F.col(day).alias("day"), F.greatest(night, F.lit(first)).alias("night"))
        .where(F.col("night") <= F.lit(last))
        .groupBy(*KEYS, "night")
        .agg(F.count("*").alias("n"))
    )


def _candidates(arrivals: DataFrame, passed: Column, name: str) -> DataFrame:
    """By night, how many rows become candidates less those that the mark has passed."""
    ends = F.array_min(
        F.transform(F.filter(passed, lambda s: F.col("day").isNull() | (s["mark"] >= F.col("day"))), lambda s: s["night"])
    )
    counted = arrivals.groupBy("day", "night").agg(F.sum("n").alias("n")).withColumn("end", ends)
    open_rows = counted.where("end is null or end > night")
    return (
        open_rows.select("night", "n")
        .unionByName(open_rows.where("end is not null").select(F.col("end").alias("night"), (-F.col("n")).alias("n")))
        .groupBy("night")
        .agg(F.sum("n").alias(name))
    )


def nightly_replay(farm: DataFrame, market: DataFrame, first: date, last: date) -> DataFrame:
    """One row per load from ``first`` to ``last``: mark, candidates, rows added and missed, audit.

    A pair is missed when its later row arrives after the mark has passed its date.
    """
    farm_in = _arrivals(farm, "date_obs", first, last)
    market_in = _arrivals(market, "date_prix", first, last)
    pairs = (
        farm_in.join(market_in.withColumnsRenamed({"night": "market_night", "n": "market_n"}), KEYS)
        .groupBy("day", F.greatest("night", "market_night").alias("night"))
        .agg(F.sum(F.col("n") * F.col("market_n")).alias("pairs"))
    )
    # Windows over nights see one row per night, however large the tables are.
    nights = farm.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("night")
    )
    order = Window.orderBy("night")
    marks = nights.join(pairs.groupBy("night").agg(F.max("day").alias("latest")), "night", "left").select(
        "night", F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("mark")
    )
    held = [(r["mark"], r["night"]) for r in marks.where("mark is not null").collect()]  # one row per night
    steps: dict[date, date] = {}
    for mark, night in held:
        steps[mark] = min(night, steps.get(mark, night))
    passed = F.array(
        *[F.struct(F.lit(m).alias("mark"), F.lit(n).alias("night")) for m, n in steps.items()]
    ).cast("array<struct<mark:date,night:date>>")

    fresh = F.col("mark").isNull() | (F.col("day") > F.col("mark"))
    loads = pairs.join(F.broadcast(marks), "night").groupBy("night").agg(
        F.sum(F.when(fresh, F.col("pairs"))).alias("added"), F.sum(F.when(~fresh, F.col("pairs"))).alias("missed")
    )
    joined = marks
    for part in (loads, _candidates(farm_in, passed, "farm"), _candidates(market_in, passed, "market")):
        joined = joined.join(part, "night", "left")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    result = joined.select(
        F.col("night").alias("run_date"),
        F.col("mark").alias("mark_before"),
        count(F.sum("farm").over(so_far)).alias("farm_candidates"),
        count(F.sum("market").over(so_far)).alias("market_candidates"),
        count(F.col("added")).alias("rows_added"),
        count(F.sum("added").over(so_far)).alias("rows_after"),
        count(F.col("missed")).alias("rows_missed"),
    )
    idle = (F.col("farm_candidates") > 0) & (F.col("market_candidates") > 0) & (F.col("rows_added") == 0)
    return result.withColumn("audit_status", F.when(idle, "warning").otherwise("ok"))
