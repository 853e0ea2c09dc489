"""A quality report that is kept up to date by looking only at the days that have changed.

Every check's failures belong to one day: a row has one date, and the business keys hold the date too, so
rows that repeat a key share it. The failures of each day are stored, and a report adds them up.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.operators.quality import default_checks, run_id_of, unmatched_farm_rows
from agrolake.schemas import QUALITY_RESULT
from agrolake.sinks.lake import replace_partitions
from agrolake.sources.lake import read_layer

DAY = {"farm": "date_obs", "market": "date_prix"}


def changed_days(farm: DataFrame, market: DataFrame, since: datetime | None) -> list[date | None]:
    """The days of rows that were created after ``since``; None stands for rows without a date."""
    new = F.lit(True) if since is None else F.coalesce(F.col("created_at") > F.lit(since), F.lit(True))
    days = farm.where(new).select("date_obs").union(market.where(new).select("date_prix"))
    return [r[0] for r in days.distinct().collect()]  # one entry per day


def _among(column: str, days: Sequence[date | None]) -> Column:
    known = F.col(column).isin([d for d in days if d is not None])
    return known | F.col(column).isNull() if None in days else known


def failures_by_day(farm: DataFrame, market: DataFrame) -> DataFrame:
    """For every day and check, how many rows or keys fail: ``day``, ``check_name``, ``n``."""
    tables = {"farm": farm, "market": market}
    parts = []
    for name, rows in tables.items():
        simple = [c for c in default_checks() if c.table == name and c.kind == "rows"]
        counts = rows.groupBy(F.col(DAY[name]).alias("day")).agg(*(F.count_if(c.condition).alias(c.name) for c in simple))
        parts.append(counts.unpivot("day", [c.name for c in simple], "check_name", "n"))
    for check in default_checks():
        if check.kind == "duplicate_key":
            found = tables[check.table].groupBy(*check.keys).count().where("count > 1")
        elif check.kind == "coverage":
            found = unmatched_farm_rows(farm, market)
        else:
            continue
        by_day = found.groupBy(F.col(DAY[check.table]).alias("day")).agg(F.count("*").alias("n"))
        parts.append(by_day.select("day", F.lit(check.name).alias("check_name"), "n"))
    return reduce(DataFrame.unionByName, parts)


def refresh_days(farm: DataFrame, market: DataFrame, path: str, days: Sequence[date | None]) -> None:
    """Count the failures of ``days`` anew and replace what ``path`` holds for them.

    Days that have lost all their rows end up with no failures. Name days whose rows were corrected or
    removed in place: ``changed_days`` can't see those.
    """
    if not days:
        return
    names = [c.name for c in default_checks()]
    # An entry of 0 for every day and check replaces what was stored, whatever is left of the day.
    zeros = farm.sparkSession.createDataFrame([(d, n, 0) for d in days for n in names], "day date, check_name string, n bigint")
    counts = failures_by_day(farm.where(_among("date_obs", days)), market.where(_among("date_prix", days)))
    totals = zeros.unionByName(counts).groupBy("day", "check_name").agg(F.sum("n").alias("n"))
    replace_partitions(totals, path, ["day"])


def report(spark: SparkSession, path: str, run_ts: datetime, today: date) -> DataFrame:
    """The report of ``quality_report`` from the stored failures; coverage is that of the day before ``today``."""
    plan = [(n, c.name, c.severity, c.details, c.kind == "coverage") for n, c in enumerate(default_checks())]
    checks = spark.createDataFrame(plan, "place int, check_name string, severity string, details string, one_day boolean")
    held = read_layer(spark, path, "day date, check_name string, n bigint")
    counts = (
        held.join(F.broadcast(checks), "check_name")
        .where(~F.col("one_day") | (F.col("day") == F.lit(today - timedelta(days=1))))
        .groupBy("check_name").agg(F.sum("n").alias("n"))
    )
    failed = F.coalesce("n", F.lit(0)).cast("bigint")
    return checks.join(counts, "check_name", "left").orderBy("place").select(
        F.lit(run_id_of(run_ts)).alias("run_id"), "check_name", "severity",
        F.when(failed == 0, "PASS").otherwise("FAIL").alias("status"),
        failed.alias("failed_rows"), "details", F.lit(run_ts).cast("timestamp").alias("created_at"),
    ).select(*QUALITY_RESULT.names)
