"""Quality reports of many past nights at once, each on the rows that had arrived by then.

A row that breaks a check counts from the first run that sees it. So the rows are counted once, by check
and run, and running totals give all reports. A repeated business key counts from the run that sees its
second row. Whether yesterday's farm rows have prices depends on one run each: the one on the day after.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrolake.operators.increments import with_first_run
from agrolake.operators.quality import default_checks, run_id_of, unmatched_farm_rows
from agrolake.schemas import QUALITY_RESULT

ADDED = "check_name string, run int, n bigint"


def _repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For every key with more than one row, the run that sees the second."""
    by_run = rows.groupBy(*keys, "run").agg(F.count("*").alias("n"))
    # At most one entry per run, however many rows a key has.
    seen = by_run.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("run", "n"))).alias("seen"))
    second = F.when(F.col("seen")[0]["n"] > 1, F.col("seen")[0]["run"]).otherwise(F.get("seen", F.lit(1))["run"])
    return seen.select(second.alias("run")).where("run is not null")


def _on_time(rows: DataFrame, day: str, runs: Sequence[datetime]) -> DataFrame:
    """Rows that the run on the day after theirs sees; ``due`` is its number."""
    days = rows.sparkSession.createDataFrame([(run.date(), n) for n, run in enumerate(runs)], "next_day date, due int")
    return rows.withColumn("next_day", F.date_add(day, 1)).join(F.broadcast(days), "next_day").where("run <= due").drop("next_day")


def quality_reports(farm: DataFrame, market: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """The report of every run in ``runs`` (ascending, one a day), ten rows each."""
    checks = default_checks()
    tables = {
        "farm": with_first_run(farm, "created_at", runs, "run"),
        "market": with_first_run(market, "created_at", runs, "run"),
    }
    added = farm.sparkSession.createDataFrame([], ADDED)
    for name, rows in tables.items():
        simple = [c for c in checks if c.table == name and c.kind == "rows"]
        counts = rows.groupBy("run").agg(*(F.count_if(c.condition).alias(c.name) for c in simple))
        added = added.unionByName(counts.unpivot("run", [c.name for c in simple], "check_name", "n"))
    for check in checks:
        if check.kind == "duplicate_key":
            found = _repeated_keys(tables[check.table], check.keys)
        elif check.kind == "coverage":
            # A price that comes after the run does not count, so prices are matched with what they were on time for.
            found = unmatched_farm_rows(
                _on_time(tables["farm"], "date_obs", runs), _on_time(tables["market"], "date_prix", runs)
            ).select(F.col("due").alias("run"))
        else:
            continue
        added = added.unionByName(found.groupBy("run").agg(F.count("*").alias("n")).withColumn("check_name", F.lit(check.name)))

    plan = [
        (run_id_of(run), c.name, c.severity, c.details, run, n, c.kind == "coverage") for n, run in enumerate(runs) for c in checks
    ]
    grid = farm.sparkSession.createDataFrame(
        plan, "run_id string, check_name string, severity string, details string, created_at timestamp, run int, daily boolean"
    )
    so_far = Window.partitionBy("check_name").orderBy("run")  # one row per run
    failed = F.when(F.col("daily"), F.col("n")).otherwise(F.sum("n").over(so_far))
    report = grid.join(added, ["check_name", "run"], "left").withColumn("failed_rows", F.coalesce(failed, F.lit(0)).cast("bigint"))
    status = F.when(F.col("failed_rows") == 0, "PASS").otherwise("FAIL")
    return report.withColumn("status", status).select(*QUALITY_RESULT.names)
