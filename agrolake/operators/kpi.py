"""Daily plot KPIs: farm observations joined to market prices.

Each farm row pairs with every market row of the same region, crop and day (``date_obs =
date_prix``); NULL keys never match and repeated keys multiply rows, as an inner join does. The
market side is small and bounded per day, so the planner broadcasts it when it is under the
broadcast threshold and shuffles both sides otherwise; adaptive execution splits a skewed key.

Formulas keep doubles and their operand order, because the intervention priority is decided on
the unrounded values: inputs (5.00, 4.98, 0.02) give a risk of 3.4999999999999996, which is
``surveillance`` though it is stored as 3.50.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from agrolake.functions.numbers import as_double, exact_mean_2dp
from agrolake.schemas import KPI_KEY, KPI_ROW, KPI_TABLE_ROW

CRITICAL_RISK = 3.5
WATCH_RISK = 2.3
RISK_WEIGHTS = (0.4, 0.3, 0.3)

KPI_COLUMNS = [f.name for f in KPI_ROW.fields]
MEASURE_COLUMNS = [
    "production_estimee_tonnes",
    "revenu_estime_fcfa",
    "revenu_potentiel_fcfa",
    "marge_estimee_fcfa",
    "risque_global_score",
    "score_sante_culture",
    "indice_penurie",
]


def join_farm_market(farm: DataFrame, market: DataFrame, arrivals: bool = False) -> DataFrame:
    """Every (farm row, market row) pair of equal region, crop and day.

    With ``arrivals``, ``arrived_at`` is when the later of the two rows was created.
    """
    prices = market.select(
        F.col("id").alias("market_id"),
        F.col("region").alias("__m_region"),
        F.col("culture").alias("__m_culture"),
        F.col("date_prix"),
        "revenu_potentiel_fcfa",
        "cout_transport_fcfa",
        "indice_volatilite_prix",
        "indice_penurie",
        *([F.col("created_at").alias("__m_created")] if arrivals else []),
    )
    plots = farm.select(
        F.col("id").alias("farm_id"),
        "parcelle_id",
        "region",
        "culture",
        "date_obs",
        "production_estimee_tonnes",
        "revenu_estime_fcfa",
        "cout_journalier_fcfa",
        "risque_maladie_score",
        "stress_hydrique_score",
        "score_sante_culture",
        *([F.col("created_at").alias("__f_created")] if arrivals else []),
    )
    cond = (
        (plots["region"] == prices["__m_region"])
        & (plots["culture"] == prices["__m_culture"])
        & (plots["date_obs"] == prices["date_prix"])
    )
    pairs = plots.join(prices, cond, "inner").drop("__m_region", "__m_culture")
    if arrivals:
        pairs = pairs.withColumn("arrived_at", F.greatest("__f_created", "__m_created"))
    return pairs.drop("__f_created", "__m_created")


def estimated_margin() -> Column:
    """Farm revenue + market revenue - daily cost - transport cost, in double, in this order."""
    return (
        as_double(F.col("revenu_estime_fcfa"))
        + as_double(F.col("revenu_potentiel_fcfa"))
        - as_double(F.col("cout_journalier_fcfa"))
        - as_double(F.col("cout_transport_fcfa"))
    )


def global_risk_score(weights: tuple[float, float, float] = RISK_WEIGHTS) -> Column:
    """Disease risk, water stress and price volatility, weighted, in double, in this order."""
    w_disease, w_stress, w_volatility = weights
    return (
        as_double(F.col("risque_maladie_score")) * w_disease
        + as_double(F.col("stress_hydrique_score")) * w_stress
        + as_double(F.col("indice_volatilite_prix")) * w_volatility
    )


def intervention_priority(
    risk: Column, margin: Column, critical: float = CRITICAL_RISK, watch: float = WATCH_RISK
) -> Column:
    """``critique`` at high risk or a negative margin, ``surveillance`` at medium risk, else
    ``stable``; a NULL comparison counts as false."""
    return (
        F.when((risk >= critical) | (margin < 0), F.lit("critique"))
        .when(risk >= watch, F.lit("surveillance"))
        .otherwise(F.lit("stable"))
    )


def kpi_rows(joined: DataFrame, run_ts: datetime | None, keep_ids: bool = False) -> DataFrame:
    """The 13-column KPI record per pair, unrounded; ``created_at`` is the run time.

    Without a run time, ``joined`` has its own ``created_at``.
    """
    measured = joined.withColumn("marge_estimee_fcfa", estimated_margin()).withColumn(
        "risque_global_score", global_risk_score()
    )
    cols = [
        "date_obs",
        "region",
        "culture",
        "parcelle_id",
        as_double(F.col("production_estimee_tonnes")).alias("production_estimee_tonnes"),
        as_double(F.col("revenu_estime_fcfa")).alias("revenu_estime_fcfa"),
        as_double(F.col("revenu_potentiel_fcfa")).alias("revenu_potentiel_fcfa"),
        "marge_estimee_fcfa",
        "risque_global_score",
        as_double(F.col("score_sante_culture")).alias("score_sante_culture"),
        as_double(F.col("indice_penurie")).alias("indice_penurie"),
        intervention_priority(F.col("risque_global_score"), F.col("marge_estimee_fcfa")).alias(
            "priorite_intervention"
        ),
        F.lit(run_ts).cast("timestamp").alias("created_at") if run_ts else "created_at",
    ]
    if keep_ids:
        cols += ["farm_id", "market_id"]
    return measured.select(*cols)


def kpi_table_rows(kpi_with_ids: DataFrame, first: Sequence[str] = ("farm_id", "market_id")) -> DataFrame:
    """One rounded row per business key, from the lowest farm id, then the lowest market id.

    ``first`` names other columns whose lowest values decide.

    ``min_by`` is a declarative aggregate, so the choice is made partially on each map task and
    only one candidate per key and task crosses the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in [*MEASURE_COLUMNS, "priorite_intervention", "created_at"]])
    chosen = kpi_with_ids.groupBy(*KPI_KEY).agg(
        F.min_by(payload, F.struct(*first)).alias("__row")
    )
    decimal_of = {f.name: f.dataType for f in KPI_TABLE_ROW.fields}
    out = [F.col(k) for k in KPI_KEY]
    for name in MEASURE_COLUMNS:
        dtype: DecimalType = decimal_of[name]
        out.append(F.round(F.col(f"__row.{name}"), 2).try_cast(dtype).alias(name))
    out += [
        F.col("__row.priorite_intervention").alias("priorite_intervention"),
        F.col("__row.created_at").alias("created_at"),
    ]
    return chosen.select(*out)


def new_table_rows(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidate table rows whose business key is not already stored, NULL-safe."""
    stored = existing.select(*[F.col(k).alias(f"__e_{k}") for k in KPI_KEY])
    cond = None
    for k in KPI_KEY:
        term = candidates[k].eqNullSafe(stored[f"__e_{k}"])
        cond = term if cond is None else cond & term
    return candidates.join(stored, cond, "left_anti")


def daily_summary(kpi: DataFrame) -> DataFrame:
    """Per day, region, crop and priority: KPI rows and mean margin and risk (rounded to 2)."""
    return kpi.groupBy("date_obs", "region", "culture", "priorite_intervention").agg(
        F.count(F.lit(1)).alias("nb_parcelles"),
        exact_mean_2dp(F.col("marge_estimee_fcfa")).alias("marge_moyenne_fcfa"),
        exact_mean_2dp(F.col("risque_global_score")).alias("risque_moyen"),
    )


def sorted_summary(summary: DataFrame) -> DataFrame:
    """Newest day first, then region, crop and priority."""
    return summary.orderBy(
        F.col("date_obs").desc(), "region", "culture", "priorite_intervention"
    )


def business_key_duplicates(kpi: DataFrame) -> DataFrame:
    """Business keys carried by more than one KPI row; NULL groups with NULL."""
    return (
        kpi.groupBy(*KPI_KEY)
        .agg(F.count(F.lit(1)).alias("kpi_rows"))
        .where(F.col("kpi_rows") > 1)
    )
