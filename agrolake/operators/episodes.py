"""Sensor alerts that follow each other closely, brought together as episodes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrolake.functions.rules import Rule
from agrolake.operators.readings import RULE_INPUTS, with_reasons


def alert_episodes(
    valid: DataFrame, gap: timedelta = timedelta(hours=6), rules: list[Rule] | None = None
) -> DataFrame:
    """One row per episode of a region and reason: its first and last alert and their number.

    An alert at most ``gap`` after the one before continues its episode. Of a reading that was polled
    several times, the first message by topic, partition and offset counts; readings without a sequence or time don't.
    ``rules`` may read the columns that the built-in rules read.

    Alerts within one slot of ``gap`` length always belong together. They are summed first, so only
    one row per slot is put in order, however many alerts a region has.
    """
    first = F.min_by(F.struct("region", "reading_ts", *RULE_INPUTS), F.struct("topic", "partition", "offset"))
    readings = (
        valid.where("sequence is not null and reading_ts is not null")
        .groupBy("sequence").agg(first.alias("r")).select("r.*")
    )
    micros = gap // timedelta(microseconds=1)
    alerts = with_reasons(readings, rules).select("region", "reading_ts", F.explode("reasons").alias("reason"))
    at = F.unix_micros("reading_ts")
    slots = alerts.groupBy("region", "reason", (at - F.pmod(at, F.lit(micros))).alias("slot")).agg(
        F.min("reading_ts").alias("started_at"), F.max("reading_ts").alias("ended_at"), F.count("*").alias("alerts")
    )
    in_order = Window.partitionBy("region", "reason").orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    return (
        slots.withColumn("starts", F.when(pause <= micros, 0).otherwise(1))
        .withColumn("episode", F.sum("starts").over(in_order))
        .groupBy("region", "reason", "episode")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("alerts").alias("alerts"))
        .drop("episode")
    )
