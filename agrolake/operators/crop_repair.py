"""Crop history made usable: regions found, measures repaired, next season's production forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.functions.numbers import comma_number
from agrolake.operators.dashboard import region_key
from agrolake.operators.history import BRONZE_COLUMNS, crop_bronze

#: Powers of ten by which a production may be off when it was noted in another unit.
UNIT_SLIPS = (-3, -2, -1, 1, 2, 3)
MEASURES = ("superficie_ha", "rendement_kg_ha", "production_tonnes")


def repair_measures(rows: DataFrame) -> DataFrame:
    """Bring area, yield and production into line where one of them is plainly wrong or missing.

    Production in tonnes is area times yield over 1,000. If it is off by a power of ten, give or
    take a tenth, it is corrected (``repair`` is ``unit``). A single missing measure is computed from
    the other two (``filled``), unless that would divide by 0. All other rows stay as they are, with a
    NULL ``repair``.
    """
    area, crop_yield, production = (F.col(m) for m in MEASURES)
    expected = area * crop_yield / 1000
    slips = [
        F.when(F.try_divide(production, expected * 10.0**k).between(0.9, 1.1), F.lit(10.0**k)) for k in UNIT_SLIPS
    ]
    slip = F.when(expected > 0, F.coalesce(*slips))
    computed = {
        "superficie_ha": F.try_divide(production * 1000, crop_yield),
        "rendement_kg_ha": F.try_divide(production * 1000, area),
        "production_tonnes": expected,
    }
    # A computed measure is NULL when either of the others is, so at most one gap of a row is filled.
    filled = {m: F.when(F.col(m).isNull(), value) for m, value in computed.items()}
    repair = F.when(slip.isNotNull(), "unit").when(F.coalesce(*filled.values()).isNotNull(), "filled")
    repaired = {m: F.coalesce(m, filled[m]) for m in MEASURES}
    repaired["production_tonnes"] = F.coalesce(production / slip, repaired["production_tonnes"])
    return rows.withColumns({**repaired, "repair": repair})


def repaired_history(wide: DataFrame, regions: DataFrame) -> DataFrame:
    """Yearly crop rows of every file, with the region's id and repaired measures.

    Rows delivered twice count once. Regions are compared without case, accents and hyphens; one that
    is still unknown has a NULL ``region_id``.
    """
    rows = repair_measures(crop_bronze(wide.distinct(), keep=["file_name"], number=comma_number))
    ids = regions.groupBy(region_key(F.col("nom_region")).alias("key")).agg(F.min("id").alias("region_id"))
    matched = rows.withColumn("key", region_key(F.col("region"))).join(F.broadcast(ids), "key", "left")
    return matched.select("file_name", "region", "region_id", *BRONZE_COLUMNS[1:], "repair")


def production_forecast(history: DataFrame, season: int, own_weight: int = 10) -> DataFrame:
    """Forecast production in ``season`` for each file and region that has produced before.

    ``history`` has the columns of ``repaired_history``; only years before ``season`` are read. A region's
    area hardly changes, while yields swing from year to year. The forecast is therefore the region's median
    area times a yield between its own median and that of the crop: its own counts by the number of years behind
    it, the crop's like ``own_weight`` years. Without an area or yield, it is the region's median production.
    """
    finite = lambda name: F.when(F.abs(name) < float("inf"), F.col(name))
    past = history.where(F.col("annee") < season).select(
        "file_name", "region", "culture", F.col("production_tonnes").isNotNull().alias("produced"),
        *[finite(m).alias(m) for m in MEASURES],
    )
    # A crop has any number of files, so its median is taken from a sketch of fixed size.
    crops = past.groupBy("culture").agg(F.percentile_approx("rendement_kg_ha", 0.5).alias("crop_yield"))
    groups = past.groupBy("file_name", "region", "culture").agg(
        F.bool_or("produced").alias("produced"),
        F.count("rendement_kg_ha").alias("years"),
        *[F.percentile_approx(m, 0.5).alias(m) for m in MEASURES],
    )
    own = F.coalesce(F.col("rendement_kg_ha") * F.col("years"), F.lit(0.0))
    typical_yield = (own + F.col("crop_yield") * own_weight) / (F.col("years") + own_weight)
    forecast = F.col("superficie_ha") * typical_yield / 1000
    return (
        groups.where("produced").join(crops, groups["culture"].eqNullSafe(crops["culture"]), "left")
        .withColumn("forecast", forecast)
        .select("file_name", "region", F.coalesce(finite("forecast"), "production_tonnes", F.lit(0.0)).alias("predicted_tonnes"))
    )
