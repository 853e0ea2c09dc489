"""Sensor readings: rules, recomputed indices, retained history and monitoring aggregates.

A *reading* is a valid message with a non-NULL ``sequence``; re-polls of the device repeat a
sequence and count once. De-duplication is a hash aggregate on ``sequence`` with map-side partial
aggregation, so repeated polls collapse before the shuffle.

The retained history is the ``max_history`` readings with the greatest sequence. It is cut with a
``dense_rank`` window without partitions, which Spark plans as a per-partition
``WindowGroupLimit`` before the single-partition exchange: each task ships at most
``max_history`` distinct sequences, never the whole topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrolake.functions.rules import Rule, reasons, sensor_rules

HISTORY_SIZE = 10000
SERVICE_COLUMNS = [
    "sequence",
    "region",
    "reading_ts",
    "temperature_air",
    "humidite_sol",
    "ph_sol",
    "indice_stress_hydrique",
    "is_anomaly",
]

_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_reasons(valid: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Valid messages with ``reasons``: the codes of the matching rules, in rule order."""
    return valid.withColumn("reasons", reasons(rules or sensor_rules()))


def flagged(valid_with_reasons: DataFrame) -> DataFrame:
    return valid_with_reasons.where(F.size("reasons") > 0)


def evapotranspiration(valid: DataFrame) -> DataFrame:
    """Recomputed evapotranspiration and water-stress index beside the values sent.

    Evapotranspiration is ``round(temperature_air*0.1 + rayonnement_solaire*0.05, 2)``; the stress
    index is ``round(max(0, (evapotranspiration - pluviometrie)/10), 2)`` from the rounded value.
    ``greatest`` skips NULLs, so the NULL guard keeps a missing input NULL instead of 0.
    """
    et = F.round(F.col("temperature_air") * 0.1 + F.col("rayonnement_solaire") * 0.05, 2)
    with_et = valid.withColumn("evapotranspiration_calc", et)
    deficit = (F.col("evapotranspiration_calc") - F.col("pluviometrie")) / 10
    stress = F.when(deficit.isNotNull(), F.round(F.greatest(F.lit(0.0), deficit), 2))
    return with_et.select(
        "topic",
        "partition",
        "offset",
        "sequence",
        "evapotranspiration_calc",
        stress.alias("stress_calc"),
        F.col("evapotranspiration").alias("evapotranspiration_sent"),
        F.col("indice_stress_hydrique").alias("stress_sent"),
    )


def stress_mismatches(valid: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Readings whose sent evapotranspiration or stress index departs from the recomputed one.

    A difference of ``tolerance`` or less is a rounding difference, not a mismatch; a value that
    is sent while the recomputation is impossible (or the reverse) is a mismatch.
    """
    recomputed = evapotranspiration(valid)

    def differs(sent: str, calc: str):
        gap = F.abs(F.col(sent) - F.col(calc))
        one_missing = F.col(sent).isNull() != F.col(calc).isNull()
        return F.coalesce(gap > tolerance + 1e-9, one_missing)

    return recomputed.where(
        differs("evapotranspiration_sent", "evapotranspiration_calc")
        | differs("stress_sent", "stress_calc")
    )


RULE_INPUTS = ["temperature_air", "humidite_sol", "indice_stress_hydrique", "ph_sol"]


def distinct_readings(valid: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per non-NULL sequence; when re-polls differ, one of them stands.

    ``columns`` narrows the rows to what the caller needs before the shuffle on ``sequence``.
    """
    rows = valid.where(F.col("sequence").isNotNull())
    if columns is not None:
        rows = rows.select("sequence", *[c for c in columns if c != "sequence"])
    return rows.dropDuplicates(["sequence"])


def repolls(valid: DataFrame) -> DataFrame:
    """Sequences the device served more than once: poll count and first and last broker time.

    A grouped count with map-side partial aggregation; a sequence polled many times still
    collapses to one partial row per task before the shuffle.
    """
    return (
        valid.where(F.col("sequence").isNotNull())
        .groupBy("sequence")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
        .where(F.col("polls") > 1)
    )


#: Buckets in which the history is cut before the final cut.
CUT_BUCKETS = 256


def _allow_group_limit(spark, k: int) -> None:
    """Let the optimizer cut groups to ``k`` rows before a shuffle.

    The setting stays raised in the session, because the plan is made only when its result is asked for.
    It changes how fast rankings are worked out, never their rows.
    """
    current = int(spark.conf.get(_GROUP_LIMIT_CONF, "1000"))
    if current < k:
        spark.conf.set(_GROUP_LIMIT_CONF, str(k))


def newest_readings(valid: DataFrame, n: int) -> DataFrame:
    """The ``n`` distinct sequences that are greatest, one row each, with ``rank`` 1 = newest."""
    if n <= 0:
        return valid.limit(0).withColumn("rank", F.lit(0))
    _allow_group_limit(valid.sparkSession, n)
    # First the newest of each bucket, without re-polls: the last cut, in one task, then sees at
    # most n rows per bucket however much history there is.
    in_bucket = Window.partitionBy("__bucket").orderBy(F.desc("sequence"))
    candidates = (
        valid.where(F.col("sequence").isNotNull())
        .withColumn("__bucket", F.pmod(F.xxhash64("sequence"), F.lit(CUT_BUCKETS)))
        .withColumn("rank", F.dense_rank().over(in_bucket))
        .where(F.col("rank") <= n)
        .dropDuplicates(["__bucket", "sequence"])
        .drop("__bucket")
    )
    newest_first = Window.orderBy(F.desc("sequence"))
    return candidates.withColumn("rank", F.row_number().over(newest_first)).where(F.col("rank") <= n)


def latest_reading(valid: DataFrame) -> DataFrame:
    """The reading with the greatest sequence; no row when there is none."""
    return (
        valid.where(F.col("sequence").isNotNull())
        .orderBy(F.desc("sequence"))
        .limit(1)
        .select(*SERVICE_COLUMNS)
    )


def last_readings(valid: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` readings, returned oldest first; none when ``n`` <= 0."""
    return newest_readings(valid, n).orderBy("sequence").select(*SERVICE_COLUMNS)


def last_readings_by_region(
    valid: DataFrame, n: int = 10, max_history: int = HISTORY_SIZE
) -> DataFrame:
    """For each lower-cased region of the history, its ``n`` newest readings (rank 1 newest)."""
    history = newest_readings(valid, max_history).drop("rank")
    keyed = history.withColumn("region_key", F.lower(F.col("region"))).where(
        F.col("region_key").isNotNull()
    )
    per_region = Window.partitionBy("region_key").orderBy(F.desc("sequence"))
    return (
        keyed.withColumn("rank", F.row_number().over(per_region))
        .where(F.col("rank") <= n)
        .select(
            "region_key", F.col("rank").cast("int"), "sequence", "region", "reading_ts"
        )
    )


def sensor_stats(valid: DataFrame, max_history: int = HISTORY_SIZE) -> DataFrame:
    """Size of the retained history, readings labelled as faults in it, and the latest sequence."""
    history = newest_readings(valid, max_history)
    return history.agg(
        F.count(F.lit(1)).alias("total_generated_in_buffer"),
        F.count_if(F.coalesce(F.col("is_anomaly"), F.lit(False))).alias(
            "anomaly_count_in_buffer"
        ),
        F.coalesce(F.max("sequence"), F.lit(0).cast("bigint")).alias("latest_sequence"),
    )


def label_vs_rules(valid: DataFrame) -> DataFrame:
    """Per region: readings, fault-labelled, rule-flagged and where the two disagree."""
    readings = with_reasons(distinct_readings(valid, ["region", "is_anomaly", *RULE_INPUTS]))
    labelled = F.coalesce(F.col("is_anomaly"), F.lit(False))
    flagged_col = F.size("reasons") > 0
    return readings.groupBy("region").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(labelled).alias("labelled"),
        F.count_if(flagged_col).alias("flagged"),
        F.count_if(labelled & flagged_col).alias("both"),
        F.count_if(labelled & ~flagged_col).alias("label_only"),
        F.count_if(~labelled & flagged_col).alias("rules_only"),
    )


def alerts_by_region_day(valid: DataFrame) -> DataFrame:
    """Alert counts per region, UTC day of the reading and reason; each message counts."""
    exploded = with_reasons(valid).select(
        "region",
        F.to_date(F.col("reading_ts")).alias("day"),
        F.explode("reasons").alias("reason"),
    )
    return exploded.groupBy("region", "day", "reason").agg(F.count(F.lit(1)).alias("alerts"))


def quantiles_by_region(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of air temperature and soil moisture per region."""
    readings = distinct_readings(valid, ["region", "temperature_air", "humidite_sol"])
    temp = F.percentile_approx("temperature_air", [0.5, 0.9], accuracy)
    soil = F.percentile_approx("humidite_sol", [0.5, 0.9], accuracy)
    agg = readings.groupBy("region").agg(
        F.count(F.lit(1)).alias("readings"), temp.alias("__t"), soil.alias("__s")
    )
    return agg.select(
        "region",
        "readings",
        F.col("__t")[0].alias("temp_p50"),
        F.col("__t")[1].alias("temp_p90"),
        F.col("__s")[0].alias("soil_p50"),
        F.col("__s")[1].alias("soil_p90"),
    )


def first_messages(records: DataFrame, n: int) -> DataFrame:
    """The first ``n`` records of a topic in (partition, offset) order, valid or not."""
    return records.orderBy("partition", "offset").limit(n)


def topic_peek(records: DataFrame, n: int = 100) -> DataFrame:
    """A consumer's view of the first ``n`` records: coordinates, epoch-ms time and payload."""
    return first_messages(records, n).select(
        "topic",
        "partition",
        "offset",
        F.unix_millis(F.col("timestamp")).alias("timestamp_ms"),
        F.col("value").alias("payload"),
    )


def alert_counts(decoded: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Messages read, valid, rejected and alerts published over a decoded topic."""
    has_alert = F.col("valid") & (F.size(reasons(rules or sensor_rules())) > 0)
    return decoded.agg(
        F.count(F.lit(1)).alias("messages_read"),
        F.count_if(F.col("valid")).alias("valid_messages"),
        F.count_if(~F.col("valid")).alias("rejected_messages"),
        F.count_if(has_alert).alias("alerts_published"),
    )
