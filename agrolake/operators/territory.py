"""Rules the territorial tables obeyed in their database, checked on the lake copies.

Parquet enforces no key, so these reports find what a unique index, a foreign key or a range check
would have rejected: repeated region names or codes, unknown region ids, years outside the span
of the crop history, and region-year keys held by several rows (which multiply silver rows).
Each table is scanned once; the regions dimension is bounded by the number of regions and is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_YEAR, LAST_YEAR = 2003, 2012


def _repeated_value_rows(regions: DataFrame, column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` value occurs on another row too."""
    return (
        regions.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
    )


def _foreign_key_and_year_counts(table: DataFrame, regions: DataFrame, table_name: str) -> DataFrame:
    known = F.broadcast(regions.select(F.col("id").alias("__known_id")).distinct())
    flagged = table.join(known, table["region_id"] == known["__known_id"], "left")
    counts = flagged.agg(
        F.count_if(F.col("region_id").isNotNull() & F.col("__known_id").isNull()).alias(
            "region_fk"
        ),
        F.count_if(
            F.col("annee").isNotNull() & ~F.col("annee").between(FIRST_YEAR, LAST_YEAR)
        ).alias("annee_range"),
    )
    return counts.unpivot([], ["region_fk", "annee_range"], "rule", "violations").select(
        F.lit(table_name).alias("table_name"), "rule", F.col("violations").cast("bigint")
    )


def constraint_violations(
    regions: DataFrame, infrastructures: DataFrame, subsidies: DataFrame
) -> DataFrame:
    """Six rows (table_name, rule, violations), present even when every count is 0."""
    parts = [
        _repeated_value_rows(regions, "nom_region").select(
            F.lit("regions").alias("table_name"), F.lit("nom_region_unique").alias("rule"), "violations"
        ),
        _repeated_value_rows(regions, "code_region").select(
            F.lit("regions").alias("table_name"), F.lit("code_region_unique").alias("rule"), "violations"
        ),
        _foreign_key_and_year_counts(infrastructures, regions, "infrastructures"),
        _foreign_key_and_year_counts(subsidies, regions, "subventions_agricoles"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_region_years(infrastructures: DataFrame, subsidies: DataFrame) -> DataFrame:
    """Region-year keys carried by more than one row of either table; NULL is a key value."""

    def repeated(table: DataFrame, name: str) -> DataFrame:
        return (
            table.groupBy("region_id", "annee")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(name).alias("table_name"), "region_id", "annee", "row_count")
        )

    return repeated(infrastructures, "infrastructures").unionByName(
        repeated(subsidies, "subventions_agricoles")
    )
