"""What surrounds a field event: its neighbour in the log and the weather before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Log lines of one file that are put in order together.
BLOCK_LINES = 1_000_000
CONTEXT_MEASURES = ("temperature_air", "humidite_air", "humidite_sol")


def clock_skew(events: DataFrame, tolerance_seconds: int = 3600) -> DataFrame:
    """Per file and region, events stamped over ``tolerance_seconds`` before their predecessor.

    Files are ordered in blocks of lines, and each block gets the last stamp before it, so a very
    long file is shared out over many tasks.
    """
    rows = events.where("event_ts is not null").select(
        "file_name", "region", "line_no", "piece_no", "event_ts",
        F.floor(F.col("line_no") / BLOCK_LINES).alias("block"),
    )
    place = F.struct("line_no", "piece_no", "event_ts")
    blocks = rows.groupBy("file_name", "block").agg(F.max_by("event_ts", place).alias("last"))
    before = F.lag("last").over(Window.partitionBy("file_name").orderBy("block"))
    blocks = blocks.select("file_name", "block", before.alias("before"))
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no", "piece_no", "event_ts")
    stamped = rows.withColumn("previous", F.lag("event_ts").over(in_block)).join(blocks, ["file_name", "block"])
    micros = F.unix_micros(F.coalesce("previous", "before")) - F.unix_micros("event_ts")
    skewed = F.when(micros > tolerance_seconds * 1_000_000, micros)
    return (
        stamped.groupBy("file_name", "region")
        .agg(
            F.count("*").alias("events"),
            F.count(skewed).alias("skewed_events"),
            (F.max(skewed) / 1_000_000).alias("max_skew_seconds"),
        )
        .where("skewed_events > 0")
    )


def disease_context(events: DataFrame, valid: DataFrame, hours: int = 24) -> DataFrame:
    """Every reported disease with the sensor means of its region over the ``hours`` before it.

    Readings are summed by region and hour. An event takes whole hours from those sums and looks at
    single readings only in the two hours that its span cuts.
    """
    sick = events.where("presence_maladie").select(
        "file_name", "line_no", "piece_no", "region", "type_maladie", "event_ts"
    )
    first = F.min_by(F.struct("region", "reading_ts", *CONTEXT_MEASURES), F.struct("topic", "partition", "offset"))
    readings = (
        valid.where("sequence is not null").groupBy("sequence").agg(first.alias("r")).select("r.*")
        .withColumn("hour", F.date_trunc("hour", "reading_ts"))
    )
    totals = [F.count("*").alias("readings")]
    for m in CONTEXT_MEASURES:
        totals += [F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_n")]
    names = ["readings", *[f"{m}_{part}" for m in CONTEXT_MEASURES for part in ("sum", "n")]]

    moment = ["region", "event_ts"]
    moments = sick.select(*moment).distinct()
    span = F.make_interval(hours=F.lit(hours))
    start, end = F.date_trunc("hour", F.col("event_ts") - span), F.date_trunc("hour", "event_ts")
    cut = moments.withColumn("hour", F.explode(F.array(start, end))).join(readings, ["region", "hour"])
    cut = cut.where((F.col("reading_ts") > F.col("event_ts") - span) & (F.col("reading_ts") <= F.col("event_ts")))
    inner = F.filter(F.sequence(start, end, F.expr("interval 1 hour")), lambda h: (h > start) & (h < end))
    whole = moments.withColumn("hour", F.explode(inner)).join(
        readings.groupBy("region", "hour").agg(*totals), ["region", "hour"]
    )
    context = (
        cut.groupBy(*moment).agg(*totals).unionByName(whole.select(*moment, *names))
        .groupBy(*moment).agg(*[F.sum(n).alias(n) for n in names])
    )
    return sick.join(context, moment, "left").select(
        *sick.columns,
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        *[F.try_divide(F.col(f"{m}_sum"), F.col(f"{m}_n")).alias(f"{m}_moy") for m in CONTEXT_MEASURES],
    )
