"""Plots at risk, sensor alerts and field alerts side by side, by region and day."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower-case Latin letters with an accent, and the letters they are without it.
ACCENTED = [
    c for c in map(chr, range(0xE0, 0x1F00)) if len(unicodedata.normalize("NFD", c)) > 1 and unicodedata.normalize("NFD", c)[0] in "abcdefghijklmnopqrstuvwxyz"
]
PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in ACCENTED)


def region_key(name: Column) -> Column:
    """A region name without the differences in spelling: case, accents, hyphens, outer spaces."""
    trimmed = F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
    bare = F.regexp_replace(F.translate(trimmed, "".join(ACCENTED), PLAIN), r"\p{M}+", "")
    return F.translate(bare, "-", " ")


def regional_dashboard(regions: DataFrame, kpis: DataFrame, readings: DataFrame, events: DataFrame) -> DataFrame:
    """One row per region and day of any source; ``readings`` and ``events`` have ``reasons``.

    Each source is summed by its own spelling first, so only sums are matched to regions.
    """
    alerts = F.count_if(F.size("reasons") > 0)
    parts = [
        kpis.groupBy("region", F.col("date_obs").alias("day")).agg(
            F.count("*").alias("kpi_rows"),
            F.count_if(F.col("priorite_intervention") == "critique").alias("critical_rows"),
            F.sum("risque_global_score").alias("risk"),
            F.count("risque_global_score").alias("risks"),
        ),
        readings.groupBy("region", F.to_date("reading_ts").alias("day")).agg(
            F.count("*").alias("sensor_readings"), alerts.alias("sensor_alerts")
        ),
        events.groupBy("region", F.to_date("event_ts").alias("day")).agg(
            F.count("*").alias("field_events"), alerts.alias("field_alerts")
        ),
    ]
    sums = parts[0]
    for part in parts[1:]:
        sums = sums.unionByName(part, allowMissingColumns=True)
    names = regions.groupBy(region_key(F.col("nom_region")).alias("key")).agg(F.min_by("nom_region", "id").alias("name"))
    named = sums.withColumn("key", region_key(F.col("region"))).join(F.broadcast(names), "key", "left")
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return named.groupBy(F.col("name").alias("region"), "day").agg(
        count("kpi_rows"),
        count("critical_rows"),
        F.try_divide(F.sum("risk"), F.sum("risks")).alias("risque_moyen"),
        *[count(c) for c in ("sensor_readings", "sensor_alerts", "field_events", "field_alerts")],
    )
