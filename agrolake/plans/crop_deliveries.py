"""Regional indicators that follow corrections of the crop files.

Files are dealt to a fixed number of buckets, and every layer is stored by bucket. When files are delivered
anew or withdrawn, only their buckets are rebuilt: bronze, silver and row-level gold, and for each region the
sums and counts that the bucket contributes. Regional gold is worked out from those, so a small
correction never reads the whole history. Applying a delivery again changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.operators import history
from agrolake.plans.historical import Lake
from agrolake.sinks.lake import empty_partitions, replace_partitions, stored, write_layer
from agrolake.sources.lake import read_layer, read_layer_if_exists

#: Sources of the regional means and their names.
MEANS = {
    "production_tonnes": "avg_production",
    "climate_risk_index": "avg_climate_risk",
    "valeur_subvention_par_beneficiaire": "avg_subvention_efficiency",
}


@dataclass(frozen=True)
class Surroundings:
    """What crop rows are enriched with."""

    regions: DataFrame
    infrastructures: DataFrame
    subsidies: DataFrame
    climate: DataFrame


def _replace(rows: DataFrame, path: str, filled: list[int], emptied: list[int]) -> DataFrame:
    """Make ``rows`` the only ones of these buckets at ``path``, and return them as stored."""
    replace_partitions(rows, path, ["bucket"], ["region"])
    empty_partitions(rows, path, "bucket", emptied)
    return read_layer(rows.sparkSession, path).where(F.col("bucket").isin(filled))


def deliver(
    spark: SparkSession, lake: Lake, delivered: DataFrame, withdrawn: DataFrame, around: Surroundings, buckets: int = 64
) -> DataFrame:
    """Replace the files in ``delivered`` (wide rows), remove those named in ``withdrawn``; returns regional gold.

    A delivered file that has no rows left is to be withdrawn.
    """
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(buckets)).cast("int").alias("bucket")
    names = stored(delivered.select("file_name").union(withdrawn.select("file_name")).distinct(), "delivered-files")
    touched = [r[0] for r in names.select(bucket).distinct().collect()]  # at most ``buckets``
    keep = ["bucket", "file_name"]
    bronze = history.crop_bronze(delivered.select("*", bucket), keep=keep)
    before = read_layer_if_exists(spark, lake.bronze_crops)
    if before is not None:
        others = before.where(F.col("bucket").isin(touched)).join(names, "file_name", "left_anti")
        bronze = bronze.unionByName(others)
    # What is read from the layer is stored elsewhere before the layer is written.
    bronze = stored(bronze, "delivered-crops")
    filled = [r[0] for r in bronze.select("bucket").distinct().collect()]
    buckets_now = filled, [b for b in touched if b not in filled]
    bronze = _replace(bronze, lake.bronze_crops, *buckets_now)
    silver = history.crop_silver(bronze, around.regions, around.infrastructures, around.subsidies, keep)
    silver = _replace(silver, lake.silver_crops, *buckets_now)
    gold = _replace(history.crop_gold_rows(silver, around.climate, keep), lake.gold_rows, *buckets_now)
    sums = [f(c).alias(f"{n}_{c}") for c in MEANS for n, f in (("sum", F.sum), ("count", F.count))]
    _replace(gold.groupBy("bucket", "region").agg(*sums), lake.path("gold", "regional_sums"), *buckets_now)

    total = read_layer(spark, lake.path("gold", "regional_sums")).groupBy("region")
    means = [F.try_divide(F.sum(f"sum_{c}"), F.sum(f"count_{c}")).alias(name) for c, name in MEANS.items()]
    write_layer(total.agg(*means), lake.gold_regional)
    return read_layer(spark, lake.gold_regional)
