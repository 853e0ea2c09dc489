"""Field events: rules, detector run figures and monitoring aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.functions.rules import Rule, field_rules, reasons

PIECE_KEY = ("file_name", "line_no", "piece_no")


def with_reasons(events: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Valid events with ``reasons``: the codes of the matching field rules, in rule order."""
    return events.withColumn("reasons", reasons(rules or field_rules()))


def field_anomalies(events: DataFrame) -> DataFrame:
    return with_reasons(events).select(*PIECE_KEY, "event_id", "reasons")


def alert_counts(decoded: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Pieces read, valid events, rejects and alerts published, over decoded pieces."""
    has_alert = F.col("valid") & (F.size(reasons(rules or field_rules())) > 0)
    return decoded.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("valid")).alias("valid_events"),
        F.count_if(~F.col("valid")).alias("rejected_lines"),
        F.count_if(has_alert).alias("alerts_published"),
    )


def first_published(events: DataFrame, n: int) -> DataFrame:
    """The first ``n`` events in publish order (file, line, piece)."""
    return events.orderBy(*PIECE_KEY).limit(n)


def alerts_by_region_culture(events: DataFrame) -> DataFrame:
    """Per region, crop and reason: alerts carrying the reason and all events of the pair.

    One aggregate per (region, culture) computes the event count and the per-reason counts
    together; the reasons are then unfolded, so the events are scanned and shuffled once.
    """
    flagged = with_reasons(events)
    codes = [rule.code for rule in field_rules()]
    per_pair = flagged.groupBy("region", "culture").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.array_contains("reasons", code)).alias(code) for code in codes],
    )
    unfolded = per_pair.unpivot(["region", "culture", "events"], codes, "reason", "alerts")
    return unfolded.where(F.col("alerts") > 0).select(
        "region", "culture", "reason", F.col("alerts").cast("bigint"), "events"
    )
