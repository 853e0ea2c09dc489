"""Taking sensor readings in: stamp each response of the device and publish it to the raw topic.

A response is published as it was sent, with its ``ingested_at`` set to the time of the micro-batch.
Responses that are not valid readings go to the rejects. Every published message leaves a receipt that
says which response it came from and where in the topic it stands. Outputs are tagged with the
micro-batch, so one that is repeated after a failure replaces what it wrote, and a restart on the same
checkpoint goes on after the last one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agrolake.functions.json import strip_space, with_text_field
from agrolake.sinks.topic import FolderTopic
from agrolake.sources import topic
from agrolake.sources.lake import read_layer_if_exists
from agrolake.streaming.alerts import SENSOR_RAW_TOPIC, StreamLayout, start, write_batch

RECEIPTS = (
    "source_partition int, source_offset bigint, partition int, offset bigint, sequence bigint, "
    "ingested_at timestamp, batch_id bigint"
)


def ingest_batch(layout: StreamLayout, topic_name: str = SENSOR_RAW_TOPIC, partitions: int = 1):
    """The step of one micro-batch of device responses (records with ``partition``, ``offset``, ``value``)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        now = datetime.now(timezone.utc)
        # Dealt out by offset first, so that tasks stay small whatever the source's files are like.
        decoded = topic.decode_sensor_messages(batch.repartitionByRange("topic", "partition", "offset"))
        stamped = with_text_field(strip_space(F.col("value")), "ingested_at", now.isoformat())
        value = F.when(F.col("valid"), stamped).otherwise(F.col("value"))
        decoded = decoded.select("topic", "partition", "offset", "sequence", "valid", value.alias("value")).persist()
        try:
            write_batch(topic.rejected_messages(decoded), layout.rejects, batch_id)
            stamped = decoded.where("valid").select(
                F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "sequence", "value"
            )
            source = ["source_partition", "source_offset"]
            raw = FolderTopic(layout.topics, topic_name, partitions)
            published = raw.publish(stamped, batch_id, source, carry=[*source, "sequence"])
            receipts = published.select(*source, "partition", "offset", "sequence", F.lit(now).alias("ingested_at"))
            write_batch(receipts, layout.path("receipts"), batch_id)
        finally:
            decoded.unpersist()

    return run


def sensor_ingest_stream(
    source: DataFrame, layout: StreamLayout, partitions: int = 1, **trigger
) -> StreamingQuery:
    """Publish every valid response of ``source`` to the raw sensor topic under ``layout``."""
    return start(source, ingest_batch(layout, partitions=partitions), layout, **trigger)


def ingested(spark: SparkSession, layout: StreamLayout, topic_name: str = SENSOR_RAW_TOPIC) -> DataFrame:
    """The published messages, each with the response it came from."""
    receipts = read_layer_if_exists(spark, layout.path("receipts"), RECEIPTS)
    if receipts is None:
        receipts = spark.createDataFrame([], RECEIPTS)
    messages = FolderTopic(layout.topics, topic_name).read(spark).select("topic", "partition", "offset", "value")
    return receipts.join(messages, ["partition", "offset"]).select(
        "source_partition", "source_offset", "topic", "sequence", "ingested_at", "value"
    )
