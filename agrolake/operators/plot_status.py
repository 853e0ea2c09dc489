"""The current state of every plot: its latest observation, priority and untreated disease."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.operators.kpi import estimated_margin, global_risk_score, intervention_priority, join_farm_market

TREATMENTS = ("traitement_fongicide", "traitement_biologique")
#: Intervention priorities, most urgent first.
URGENCY = ("critique", "surveillance", "stable")


def latest_observations(farm: DataFrame) -> DataFrame:
    """Each plot's farm row of the latest day, the greatest id among several."""
    dated = farm.where("parcelle_id is not null and date_obs is not null")
    latest = F.max_by(F.struct(*farm.columns), F.struct("date_obs", "id"))
    return dated.groupBy("parcelle_id").agg(latest.alias("row")).select("row.*")


def disease_status(events: DataFrame) -> DataFrame:
    """Per plot, its last event and the first disease report that no treatment has followed.

    A treatment at the time of the report counts, also one in the same event. Both steps are
    aggregates, so a plot's events are never gathered in one place.
    """
    # Reports at one moment are alike, whatever their number.
    moments = events.where("parcelle_id is not null").groupBy("parcelle_id", "event_ts").agg(
        F.coalesce(F.bool_or("presence_maladie"), F.lit(False)).alias("sick"),
        F.coalesce(F.bool_or(F.col("intervention_humaine").isin(*TREATMENTS)), F.lit(False)).alias("treated"),
    )
    plots = moments.groupBy("parcelle_id").agg(
        F.max("event_ts").alias("last_event_ts"), F.max(F.when(F.col("treated"), F.col("event_ts"))).alias("last_treated")
    )
    since = (
        moments.where("sick").select("parcelle_id", "event_ts")
        .join(plots.select("parcelle_id", "last_treated"), "parcelle_id")
        .where("last_treated is null or event_ts > last_treated")
        .groupBy("parcelle_id").agg(F.min("event_ts").alias("untreated_since"))
    )
    return plots.drop("last_treated").join(since, "parcelle_id", "left")


def plot_status_board(farm: DataFrame, market: DataFrame, events: DataFrame) -> DataFrame:
    """One row per plot that a farm row or field event names; what a source lacks is NULL.

    The priority is the most urgent one that the latest observation has with any market price of its day.
    """
    latest = latest_observations(farm)
    priority = intervention_priority(global_risk_score(), estimated_margin())
    rank = F.array_position(F.array(*map(F.lit, URGENCY)), priority)
    priorities = join_farm_market(latest, market).groupBy("parcelle_id").agg(
        F.min_by(priority, rank).alias("priorite_intervention")
    )
    plots = farm.select("parcelle_id").where("parcelle_id is not null").distinct()
    observed = latest.select("parcelle_id", "date_obs", "statut_culture", F.col("score_sante_culture").cast("double"))
    return (
        plots.join(observed, "parcelle_id", "left").join(priorities, "parcelle_id", "left")
        .join(disease_status(events), "parcelle_id", "full")
        .select("parcelle_id", *observed.columns[1:], "priorite_intervention", "last_event_ts", "untreated_since")
    )
