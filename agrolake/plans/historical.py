"""The historical medallion job: crop files and territorial and climate sources to regional gold.

Layers, each read back from storage by the step after it:

=========================  ======================================================
``bronze/crops``           repaired, unpivoted crop rows (replaced on each run)
``bronze/regions`` …       copies of the three territorial tables
``bronze/climate``         one row per key of the climate document
``silver/crops``           bronze crops with territorial attributes and ratios
``gold/crop_rows``         silver rows with climate and three indicators
``gold/regional``          per-region means, partitioned by region
=========================  ======================================================

Reading each layer back cuts the lineage, so a lost executor recomputes from the stored layer
before it rather than from the raw files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from agrolake.operators import history
from agrolake.sinks.lake import write_layer, write_partitioned
from agrolake.sources.lake import read_layer


@dataclass(frozen=True)
class Lake:
    """Paths of the medallion layers under one root folder."""

    root: str

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def bronze_crops(self) -> str:
        return self.path("bronze", "crops")

    @property
    def bronze_climate(self) -> str:
        return self.path("bronze", "climate")

    def bronze_table(self, name: str) -> str:
        return self.path("bronze", name)

    @property
    def silver_crops(self) -> str:
        return self.path("silver", "crops")

    @property
    def gold_rows(self) -> str:
        return self.path("gold", "crop_rows")

    @property
    def gold_regional(self) -> str:
        return self.path("gold", "regional")


def build_bronze(spark: SparkSession, crop_files: DataFrame, lake: Lake) -> DataFrame:
    """Write bronze crop rows, replacing the previous bronze, and return the stored layer."""
    write_layer(history.crop_bronze(crop_files), lake.bronze_crops)
    return read_layer(spark, lake.bronze_crops)


def copy_territorial(spark: SparkSession, tables: dict[str, DataFrame], lake: Lake) -> dict[str, DataFrame]:
    """Copy the territorial tables to bronze and return the stored copies."""
    stored = {}
    for name, df in tables.items():
        write_layer(df, lake.bronze_table(name))
        stored[name] = read_layer(spark, lake.bronze_table(name))
    return stored


def build_climate(spark: SparkSession, documents: DataFrame, lake: Lake) -> DataFrame:
    """Write the climate rows to bronze and return them."""
    write_layer(history.climate_rows(documents), lake.bronze_climate)
    return read_layer(spark, lake.bronze_climate)


def build_silver(
    spark: SparkSession,
    lake: Lake,
    regions: DataFrame,
    infrastructures: DataFrame,
    subsidies: DataFrame,
) -> DataFrame:
    """Silver from stored bronze; replaces the previous silver and returns the stored layer."""
    bronze = read_layer(spark, lake.bronze_crops)
    write_layer(history.crop_silver(bronze, regions, infrastructures, subsidies), lake.silver_crops)
    return read_layer(spark, lake.silver_crops)


def build_gold_rows(spark: SparkSession, lake: Lake, climate: DataFrame) -> DataFrame:
    """Row-level gold from stored silver; stored and returned."""
    silver = read_layer(spark, lake.silver_crops)
    write_layer(history.crop_gold_rows(silver, climate), lake.gold_rows)
    return read_layer(spark, lake.gold_rows)


def build_regional_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Regional gold from stored row-level gold, written partitioned by region."""
    rows = read_layer(spark, lake.gold_rows)
    regional = history.regional_performance(rows)
    write_partitioned(regional, lake.gold_regional, ["region"])
    return read_layer(spark, lake.gold_regional).select(
        "region", "avg_production", "avg_climate_risk", "avg_subvention_efficiency"
    )


def historical_medallion(
    spark: SparkSession,
    crop_files: DataFrame,
    regions: DataFrame,
    infrastructures: DataFrame,
    subsidies: DataFrame,
    climate_documents: DataFrame,
    lake: Lake,
) -> DataFrame:
    """Run every layer in order and return regional gold."""
    build_bronze(spark, crop_files, lake)
    stored = copy_territorial(
        spark,
        {
            "regions": regions,
            "infrastructures": infrastructures,
            "subventions_agricoles": subsidies,
        },
        lake,
    )
    climate = build_climate(spark, climate_documents, lake)
    build_silver(
        spark,
        lake,
        stored["regions"],
        stored["infrastructures"],
        stored["subventions_agricoles"],
    )
    build_gold_rows(spark, lake, climate)
    return build_regional_gold(spark, lake)
