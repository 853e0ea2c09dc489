"""A KPI load that goes by arrival, so that rows that come late are not lost.

A load adds every pair of farm and market rows that is complete since the load before: new farm rows with
all prices that have arrived, and earlier farm rows with new prices. Rows are told apart by when they were
created, whatever date they are for. Missed nights are made up for by the next load, or in one go: given
several load times, the job works out which of them each pair belongs to and joins once.

Stores, all under one root and in one folder per load, so that a repeated load replaces its own rows:

* ``pairs``     unrounded KPI rows with the ids of both source rows
* ``table``     rounded rows, one per business key, only for keys that no earlier load has stored
* ``summary``   what the load adds to the daily summary: exact sums and counts, which later loads add to
* ``audit``     row counts before and after; written last, it marks the load as done
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.operators import kpi
from agrolake.operators.increments import with_first_run
from agrolake.schemas import KPI_ROW, KPI_TABLE_ROW
from agrolake.sinks.lake import replace_partitions
from agrolake.sinks.lake import stored as stored_rows
from agrolake.sources.lake import read_layer, read_layer_if_exists

GROUP = ["date_obs", "region", "culture", "priorite_intervention"]
#: Measures of the daily summary and their names there.
MEANS = {"marge_estimee_fcfa": "marge_moyenne_fcfa", "risque_global_score": "risque_moyen"}


class LostPairsError(RuntimeError):
    """A repeated load would store fewer pairs than it had stored before."""


@dataclass(frozen=True)
class ArrivalStore:
    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)


def _load_id(run: datetime) -> str:
    return run.strftime("%Y%m%dT%H%M%SZ")


def _stored(spark: SparkSession, store: ArrivalStore, name: str, before: datetime | None = None) -> DataFrame | None:
    """What loads strictly ``before`` a time have stored; partition folders of others are not read."""
    held = read_layer_if_exists(spark, store.path(name))
    if held is None or before is None:
        return held
    return held.where(F.col("load") < _load_id(before))


def complete_pairs(farm: DataFrame, market: DataFrame, since: datetime | None, until: datetime) -> DataFrame:
    """Pairs whose later row arrived after ``since`` and by ``until``."""
    arrived = F.col("created_at") <= F.lit(until)
    farm, market = farm.where(arrived), market.where(arrived)
    if since is None:
        return kpi.join_farm_market(farm, market, arrivals=True)
    new = F.col("created_at") > F.lit(since)
    return kpi.join_farm_market(farm.where(new), market, arrivals=True).unionByName(
        kpi.join_farm_market(farm.where(~new), market.where(new), arrivals=True)
    )


def arrival_load(
    spark: SparkSession, farm: DataFrame, market: DataFrame, store: ArrivalStore, loads: Sequence[datetime]
) -> DataFrame:
    """Run the load of each time in ``loads`` (ascending); returns their audit rows.

    A load that has run before may be repeated. If its sources have lost rows since, it stops with
    ``LostPairsError`` and leaves the store as it is.
    """
    done = _stored(spark, store, "audit", loads[0])
    since = done.agg(F.max("created_at")).first()[0] if done is not None else None
    pairs = with_first_run(complete_pairs(farm, market, since, loads[-1]), "arrived_at", loads, "run")
    times = F.array(*(F.lit(run) for run in loads))
    rows = kpi.kpi_rows(pairs.withColumn("created_at", F.get(times, "run")), None, keep_ids=True)
    rows = stored_rows(rows.withColumn("load", F.date_format("created_at", "yyyyMMdd'T'HHmmss'Z'")), "arrived-pairs")

    ids = [_load_id(run) for run in loads]
    held = _stored(spark, store, "pairs")
    if held is not None:
        lost = held.where(F.col("load").isin(ids)).count() - rows.count()
        if lost > 0:
            raise LostPairsError(f"loads {ids[0]} to {ids[-1]} would lose {lost} pairs")
    replace_partitions(rows, store.path("pairs"), ["load"], ["date_obs", "region", "farm_id"])

    table = kpi.kpi_table_rows(rows, ("created_at", "farm_id", "market_id"))
    earlier = _stored(spark, store, "table", loads[0])
    if earlier is not None:
        # Keys are compared on the dates of this load alone.
        low, high = rows.agg(F.min("date_obs"), F.max("date_obs")).first()
        table = kpi.new_table_rows(table, earlier.where(F.col("date_obs").between(low, high)))
    table = table.withColumn("load", F.date_format("created_at", "yyyyMMdd'T'HHmmss'Z'"))
    replace_partitions(table, store.path("table"), ["load"], ["date_obs"])

    exact = {m: F.col(m).cast("decimal(28,8)") for m in MEANS}
    sums = [f(c).alias(f"{n}_{m}") for m, c in exact.items() for n, f in (("sum", F.sum), ("count", F.count))]
    parts = rows.groupBy("load", *GROUP).agg(F.count("*").alias("nb_parcelles"), *sums)
    replace_partitions(parts, store.path("summary"), ["load"], GROUP[:2])

    before = _stored(spark, store, "pairs", loads[0]).count()
    order = Window.orderBy("created_at")  # one row per load
    added = rows.groupBy("load").agg(F.count("*").alias("n"))
    audit = (
        spark.createDataFrame(list(zip(ids, loads)), "load string, created_at timestamp")
        .join(added, "load", "left")
        .withColumn("rows_added", F.coalesce("n", F.lit(0)))
        .withColumn("rows_after", F.sum("rows_added").over(order) + before)
        .select("load", "created_at", (F.col("rows_after") - F.col("rows_added")).alias("rows_before"), "rows_added", "rows_after")
    )
    replace_partitions(audit, store.path("audit"), ["load"])
    return read_layer(spark, store.path("audit")).where(F.col("load").isin(ids))


def target(spark: SparkSession, store: ArrivalStore) -> DataFrame:
    """Every pair stored so far; ``created_at`` is the load that added it."""
    return read_layer(spark, store.path("pairs")).select("farm_id", "market_id", *KPI_ROW.names)


def table_rows(spark: SparkSession, store: ArrivalStore) -> DataFrame:
    return read_layer(spark, store.path("table")).select(*KPI_TABLE_ROW.names)


def summary_after(spark: SparkSession, store: ArrivalStore, load: datetime) -> DataFrame:
    """The daily summary of the target as ``load`` left it, from the stored sums."""
    parts = read_layer(spark, store.path("summary")).where(F.col("load") <= _load_id(load))
    total = parts.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in parts.columns if c not in ("load", *GROUP)))

    def mean(measure: str):
        ratio = F.try_divide(F.col(f"sum_{measure}").cast("decimal(28,8)"), F.col(f"count_{measure}").cast("decimal(10,0)"))
        return F.round(ratio.cast("decimal(32,12)"), 2).cast("double")

    return total.select(*GROUP, "nb_parcelles", *(mean(m).alias(name) for m, name in MEANS.items()))
