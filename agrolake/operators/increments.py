"""Incremental loading: the date high-water mark, the increment it selects, and load audits.

The nightly load takes the source rows dated strictly after the mark. Filters are plain ``where``
clauses on the date column, so they are pushed to the Parquet scan (or the JDBC query). Rows
that arrive after their date was loaded are never picked up by a strict mark; ``late_rows`` lists
them and the look-back reload in the daily plan recomputes whole recent dates to recover them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_HOUR_UTC = 2


def high_water_mark(target: DataFrame, date_col: str = "date_obs") -> DataFrame:
    """One row, one column ``watermark``: the greatest date in the target, NULL when empty."""
    return target.agg(F.max(date_col).alias("watermark"))


def increment(df: DataFrame, date_col: str, mark: date | None) -> DataFrame:
    """Rows dated strictly after ``mark``; every row when there is no mark."""
    if mark is None:
        return df
    return df.where(F.col(date_col) > F.lit(mark))


def increment_profile(farm: DataFrame, market: DataFrame, mark: date | None) -> DataFrame:
    """One row: the mark and the number of farm and market rows each source would contribute.

    Both sources are filtered at their scans and counted in a single aggregate over their union.
    """
    farm_rows = increment(farm.where(F.col("date_obs").isNotNull()), "date_obs", mark).select(
        F.lit(True).alias("__farm")
    )
    market_rows = increment(
        market.where(F.col("date_prix").isNotNull()), "date_prix", mark
    ).select(F.lit(False).alias("__farm"))
    both = farm_rows.unionByName(market_rows)
    return both.agg(
        F.lit(mark).cast("date").alias("watermark"),
        F.count_if(F.col("__farm")).alias("farm_candidates"),
        F.count_if(~F.col("__farm")).alias("market_candidates"),
    )


def load_audit(
    target_after: DataFrame,
    rows_before: int,
    farm_candidates: int,
    market_candidates: int,
    today: date,
) -> DataFrame:
    """Post-load validation of the target: ``error`` when it shrank, ``warning`` when both
    sources had candidates and nothing was added, ``ok`` otherwise."""
    after = target_after.agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.count_if(F.to_date(F.col("created_at")) == F.lit(today)).alias("rows_created_today"),
        F.max("date_obs").alias("watermark_after"),
    )
    before = F.lit(rows_before).cast("bigint")
    status = (
        F.when(F.col("rows_after") < before, F.lit("error"))
        .when(
            (F.lit(farm_candidates) > 0)
            & (F.lit(market_candidates) > 0)
            & (F.col("rows_after") == before),
            F.lit("warning"),
        )
        .otherwise(F.lit("ok"))
    )
    return after.select(
        before.alias("rows_before"),
        "rows_after",
        "rows_created_today",
        F.lit(farm_candidates).cast("bigint").alias("farm_candidates"),
        F.lit(market_candidates).cast("bigint").alias("market_candidates"),
        "watermark_after",
        status.alias("audit_status"),
    )


def late_rows(
    rows: DataFrame,
    date_col: str = "date_obs",
    keep: tuple[str, ...] = ("id", "parcelle_id"),
    load_hour_utc: int = LOAD_HOUR_UTC,
) -> DataFrame:
    """Rows a strict-mark nightly load misses: created after the load that took their date.

    The load of date ``d`` runs on ``d + 1`` at ``load_hour_utc`` UTC; ``days_late`` counts days
    from ``d + 1`` to the UTC date the row was created.
    """
    next_day = F.date_add(F.col(date_col), 1)
    cutoff = F.to_timestamp(next_day) + F.make_interval(hours=F.lit(load_hour_utc))
    return rows.where(
        F.col(date_col).isNotNull()
        & F.col("created_at").isNotNull()
        & (F.col("created_at") > cutoff)
    ).select(
        *keep,
        date_col,
        "created_at",
        F.datediff(F.to_date(F.col("created_at")), next_day).cast("int").alias("days_late"),
    )


def with_first_run(rows: DataFrame, arrived: str, runs: Sequence[datetime], name: str) -> DataFrame:
    """``rows`` with the number (from 0) of the first of ``runs``, in ascending order, that sees them.

    A run sees what has arrived by then. Rows that never arrived, or after the last run, are left out.
    """
    edges = [run.timestamp() * 1e6 for run in runs]
    # A moment belongs to the run at its end, so times are compared a microsecond earlier.
    seen = rows.where(F.col(arrived) <= F.lit(runs[-1])).withColumn("__at", (F.unix_micros(arrived) - 1).cast("double"))
    cut = Bucketizer(splits=[-float("inf"), *edges, float("inf")], inputCol="__at", outputCol="__run")
    return cut.transform(seen).withColumn(name, F.col("__run").cast("int")).drop("__at", "__run")


def lookback_mark(mark: date | None, days: int) -> date | None:
    """The mark moved back by ``days``, so whole recent dates are recomputed."""
    if mark is None:
        return None
    return mark - timedelta(days=days)
