"""The newest sensor readings, kept up to date while the raw topic is read.

After every micro-batch a stored snapshot holds the readings with the greatest sequences, one row each:
of several polls of a reading, the message that stands first in the topic. A snapshot follows from the one
before it and the batch, because a reading that newer ones have pushed out can never return.

The snapshot has the columns that ``agrolake.operators.readings`` works on, so latest reading, last
readings, last readings of a region and health figures are answered from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agrolake.operators import readings
from agrolake.sources import topic
from agrolake.streaming.alerts import StreamLayout, start
from agrolake.streaming.snapshots import Snapshots

COLUMNS = ["sequence", "topic", "partition", "offset", *readings.SERVICE_COLUMNS[1:]]
HISTORY = (
    "sequence bigint, topic string, partition int, offset bigint, region string, reading_ts timestamp, "
    "temperature_air double, humidite_sol double, ph_sol double, indice_stress_hydrique double, is_anomaly boolean"
)


def _snapshots(layout: StreamLayout) -> Snapshots:
    return Snapshots(layout.path("history"), HISTORY)


def history(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The stored readings."""
    return _snapshots(layout).read(spark)


def history_batch(layout: StreamLayout, max_history: int = readings.HISTORY_SIZE):
    """The step of one micro-batch of raw sensor messages."""

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = topic.valid_readings(topic.decode_sensor_messages(batch)).where("sequence is not null").select(*COLUMNS)
        both = fresh.unionByName(_snapshots(layout).read(batch.sparkSession, batch_id - 1))
        first = F.min_by(F.struct(*COLUMNS[1:]), F.struct("topic", "partition", "offset"))
        single = both.groupBy("sequence").agg(first.alias("reading")).select("sequence", "reading.*")
        _snapshots(layout).write(readings.newest_readings(single, max_history).select(*COLUMNS), batch_id)

    return run


def history_stream(
    source: DataFrame, layout: StreamLayout, max_history: int = readings.HISTORY_SIZE, **trigger
) -> StreamingQuery:
    """Keep the newest ``max_history`` readings of ``source`` (raw sensor records) under ``layout``."""
    return start(source, history_batch(layout, max_history), layout, **trigger)
