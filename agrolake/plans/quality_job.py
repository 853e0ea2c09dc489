"""The nightly quality job: checks → report → stored history → gate.

The report is appended to the quality history first; the gate reads the stored rows of this run
back, so a failing gate never loses the report it failed on.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agrolake.operators.quality import (
    QualityGateError,
    gate_failures,
    quality_report,
    run_id_of,
)
from agrolake.operators.quarantine import with_faults
from agrolake.schemas import QUALITY_RESULT
from agrolake.sinks.lake import replace_partitions, write_partitioned
from agrolake.sources.lake import read_layer


@dataclass
class QualityRun:
    report: DataFrame
    failures: list[tuple[str, int]]


def stored_report(spark: SparkSession, history_path: str, run_id: str) -> DataFrame:
    history = read_layer(spark, history_path, QUALITY_RESULT).where(F.col("run_id") == run_id)
    return history.select(*QUALITY_RESULT.names)


def quality_run(
    spark: SparkSession,
    farm: DataFrame,
    market: DataFrame,
    history_path: str,
    run_ts: datetime,
    today: date,
    fail_on_error: bool = True,
) -> QualityRun:
    """Compute the ten checks, store them in ``history_path``, then apply the gate.

    History has one folder per run. A rerun of the same ``run_ts`` judges the tables as they are
    now and replaces that run's report, so a retry passes once its tables are repaired.
    """
    run_id = run_id_of(run_ts)
    replace_partitions(quality_report(farm, market, run_ts, today), history_path, ["run_id"])
    report = stored_report(spark, history_path, run_id)
    failures = [(r["check_name"], int(r["failed_rows"])) for r in gate_failures(report).collect()]
    if failures and fail_on_error:
        raise QualityGateError(failures)
    return QualityRun(report=report, failures=failures)


@dataclass
class Repair:
    """Clean tables that pass the gate, and the rows set aside with their ``reasons``."""

    farm: DataFrame
    market: DataFrame
    farm_quarantine: DataFrame
    market_quarantine: DataFrame


def repair_tables(
    spark: SparkSession, farm: DataFrame, market: DataFrame, root: str, run_ts: datetime, today: date
) -> Repair:
    """Write the clean and the quarantined rows of both tables under ``root``, then run the gate on
    the clean ones. ``root`` must be new."""
    out = {}
    for name, rows in (("farm", farm), ("market", market)):
        path = os.path.join(root, name)
        # One pass sorts the rows into two folders.
        judged = with_faults(rows, name).withColumn("clean", F.size("reasons") == 0)
        write_partitioned(judged, path, ["clean"], ["id"])
        held = read_layer(spark, path, StructType([*judged.schema]))
        out[name] = held.where("clean").select(*rows.columns)
        out[f"{name}_quarantine"] = held.where("not clean").select(*rows.columns, "reasons")
    quality_run(spark, out["farm"], out["market"], os.path.join(root, "quality_history"), run_ts, today)
    return Repair(**out)
