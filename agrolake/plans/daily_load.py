"""The nightly KPI load: quality gate → increment → join → KPIs → audit → three sinks → mark.

Stores, all under one root:

* ``kpi_daily``   unrounded KPI rows partitioned by ``date_obs``. A run replaces exactly the
  date partitions it recomputes, so a retry rewrites the same files instead of adding copies.
* ``kpi_table``   rounded rows with one row per business key, in ``date_obs`` folders; a run
  appends only keys that are not stored yet, reading back only the dates it loads.
* ``summaries``   one CSV per run, in a folder named by the UTC run time.
* ``mark``        the date high-water mark, written last: a run that fails before the end
  leaves the mark where it was and its rerun recomputes the same dates.

The stored increment is read back after the partition write (with partition pruning on the dates
of the run) and feeds the table, the summary and the new mark, so the join runs once per load.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from agrolake.operators import increments, kpi
from agrolake.plans.quality_job import quality_run
from agrolake.schemas import KPI_ROW, KPI_TABLE_ROW
from agrolake.sinks.lake import (
    append_partitions,
    replace_partitions,
    write_layer,
    write_summary_csv,
    empty_partitions,
)
from agrolake.sinks.lake import stored as stored_rows
from agrolake.sources.lake import read_layer_if_exists

MARK_SCHEMA = StructType(
    [StructField("watermark", DateType(), True), StructField("updated_at", TimestampType(), True)]
)
STORED_SCHEMA = StructType(
    [*KPI_ROW.fields, StructField("farm_id", LongType(), True), StructField("market_id", LongType(), True)]
)
STORED_COLUMNS = [f.name for f in STORED_SCHEMA.fields]


@dataclass(frozen=True)
class KpiStore:
    root: str

    @property
    def dataset(self) -> str:
        return os.path.join(self.root, "kpi_daily")

    @property
    def table(self) -> str:
        return os.path.join(self.root, "kpi_table")

    @property
    def mark(self) -> str:
        return os.path.join(self.root, "mark")

    @property
    def quality_history(self) -> str:
        return os.path.join(self.root, "quality_history")

    def summary_dir(self, run_ts: datetime) -> str:
        return os.path.join(self.root, "summaries", run_ts.strftime("%Y%m%d_%H%M%S"))


class ShrunkTargetError(RuntimeError):
    """A load would leave the KPI dataset with fewer rows than before; ``audit`` has the figures."""

    def __init__(self, audit: Row):
        super().__init__(f"the KPI dataset would shrink from {audit['rows_before']} to {audit['rows_after']} rows")
        self.audit = audit


@dataclass
class LoadResult:
    status: str
    mark_before: date | None
    mark_after: date | None
    kpi: DataFrame | None = None
    audit: DataFrame | None = None
    summary_path: str | None = None
    profile: dict = field(default_factory=dict)


def read_dataset(spark: SparkSession, store: KpiStore) -> DataFrame | None:
    stored = read_layer_if_exists(spark, store.dataset, STORED_SCHEMA)
    if stored is None:
        return None
    return stored.select(*STORED_COLUMNS)


def current_mark(spark: SparkSession, store: KpiStore) -> date | None:
    """The stored mark; without one, the greatest date of the KPI dataset; else None."""
    marks = read_layer_if_exists(spark, store.mark, MARK_SCHEMA)
    if marks is not None:
        row = marks.agg(F.max("watermark").alias("w")).first()
        if row is not None and row["w"] is not None:
            return row["w"]
    dataset = read_dataset(spark, store)
    if dataset is None:
        return None
    return increments.high_water_mark(dataset).first()["watermark"]


def write_mark(spark: SparkSession, store: KpiStore, mark: date | None, run_ts: datetime) -> None:
    write_layer(spark.createDataFrame([(mark, run_ts)], MARK_SCHEMA), store.mark)


def write_kpi_rows(kpi_rows: DataFrame, store: KpiStore, mark: date | None) -> None:
    """Make ``kpi_rows`` the only rows of the KPI dataset after ``mark``.

    Dates they cover are replaced. Dates that an earlier load stored and that have no rows any more
    are emptied.
    """
    before = read_dataset(kpi_rows.sparkSession, store)
    if before is not None:
        held = increments.increment(before, "date_obs", mark).select("date_obs").distinct()
        gone = [r[0] for r in held.join(kpi_rows, "date_obs", "left_anti").collect()]  # dates
        empty_partitions(kpi_rows.select(*STORED_COLUMNS), store.dataset, "date_obs", gone)
    replace_partitions(
        kpi_rows.select(*STORED_COLUMNS),
        store.dataset,
        ["date_obs"],
        tie_break=["region", "culture", "parcelle_id"],
    )


def daily_kpi_load(
    spark: SparkSession,
    farm: DataFrame,
    market: DataFrame,
    store: KpiStore,
    run_ts: datetime,
    mark: date | None = None,
    use_stored_mark: bool = True,
    lookback_days: int = 0,
    quality_gate: bool = True,
    quality_today: date | None = None,
) -> LoadResult:
    """Run one nightly load and return what it did.

    ``mark`` overrides the stored mark; with ``use_stored_mark=False`` and no ``mark`` every
    date is loaded. ``lookback_days`` recomputes that many whole dates before the mark, so rows
    that arrived late for dates already loaded are taken in; the mark itself never moves back.

    A load that would leave fewer rows than it found raises ``ShrunkTargetError`` before anything is
    written, so a retry finds the same target and stops as well until the sources are repaired. A
    look-back reload may remove rows.
    """
    if quality_gate:
        quality_run(
            spark, farm, market, store.quality_history, run_ts,
            quality_today or run_ts.date(), fail_on_error=True,
        )
    mark_before = mark if mark is not None else (current_mark(spark, store) if use_stored_mark else None)
    effective = increments.lookback_mark(mark_before, lookback_days)

    profile_row = increments.increment_profile(farm, market, effective).first()
    profile = {
        "watermark": effective,
        "farm_candidates": int(profile_row["farm_candidates"]),
        "market_candidates": int(profile_row["market_candidates"]),
    }
    existing = read_dataset(spark, store)
    rows_before = 0 if existing is None else existing.count()

    farm_inc = increments.increment(farm, "date_obs", effective)
    market_inc = increments.increment(market, "date_prix", effective)
    if farm_inc.isEmpty():
        return LoadResult("empty_increment", mark_before, mark_before, profile=profile)
    # The join runs once; the test for rows, the clustering and the write read its result.
    joined = stored_rows(
        kpi.kpi_rows(kpi.join_farm_market(farm_inc, market_inc), run_ts, keep_ids=True), "kpi-rows"
    )
    if joined.isEmpty():
        return LoadResult("empty_join", mark_before, mark_before, profile=profile)

    # The audit counts what the dataset will hold: rows up to the mark, which stay, and the new ones.
    planned = joined.select("date_obs", "created_at")
    if existing is not None and effective is not None:
        planned = planned.unionByName(existing.where(F.col("date_obs") <= F.lit(effective)).select(*planned.columns))
    audit = increments.load_audit(
        planned,
        rows_before,
        profile["farm_candidates"],
        profile["market_candidates"],
        run_ts.date(),
    )
    figures = audit.first()
    if figures["audit_status"] == "error" and lookback_days == 0:
        raise ShrunkTargetError(figures)
    audit = spark.createDataFrame([figures], audit.schema)

    write_kpi_rows(joined, store, effective)
    stored = read_dataset(spark, store)
    loaded = increments.increment(stored, "date_obs", effective)

    candidates = kpi.kpi_table_rows(loaded)
    table = read_layer_if_exists(spark, store.table, KPI_TABLE_ROW)
    if table is not None:
        stored_keys = increments.increment(table, "date_obs", effective)
        candidates = kpi.new_table_rows(candidates, stored_keys)
    append_partitions(candidates, store.table, ["date_obs"])

    summary_path = store.summary_dir(run_ts)
    write_summary_csv(kpi.sorted_summary(kpi.daily_summary(loaded)), summary_path)

    loaded_max = increments.high_water_mark(loaded).first()["watermark"]
    candidates_marks = [m for m in (mark_before, loaded_max) if m is not None]
    mark_after = max(candidates_marks) if candidates_marks else None
    write_mark(spark, store, mark_after, run_ts)

    return LoadResult(
        "loaded",
        mark_before,
        mark_after,
        kpi=loaded.select(*[f.name for f in KPI_ROW.fields]),
        audit=audit,
        summary_path=summary_path,
        profile=profile,
    )
