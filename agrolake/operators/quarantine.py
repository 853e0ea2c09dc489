"""Setting aside the farm and market rows that would stop the nightly load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.operators.quality import default_checks


def with_faults(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` of ``table`` (``farm`` or ``market``) with ``reasons``, empty for clean rows.

    A row is at fault when it misses a critical field or has a negative value. Of the others that
    share a business key, all but the one with the greatest id are superseded.
    """
    checks = {c.name: c for c in default_checks()}
    missing = checks[f"{table}_null_critical_fields"].condition
    negative = checks[f"{table}_negative_values"].condition
    keys = list(checks[f"{table}_duplicate_business_key"].keys)
    sound = ~missing & ~negative
    newest = (
        rows.where(sound)
        .groupBy(*keys)
        .agg(F.max("id").alias("__newest"), F.count("*").alias("__n"))
        .where("__n > 1")
        .drop("__n")
    )
    reasons = F.array(
        F.when(missing, "null_critical_fields"),
        F.when(negative, "negative_values"),
        F.when(sound & (F.col("id") < F.col("__newest")), "superseded"),
    )
    return rows.join(newest, keys, "left").select(*rows.columns, F.array_compact(reasons).alias("reasons"))
