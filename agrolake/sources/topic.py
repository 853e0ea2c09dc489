"""Topic records: Kafka when a broker is configured, otherwise folders of Kafka-shaped records.

A topic record has Kafka's columns ``topic, partition, offset, timestamp, value``. Batch and
streaming readers return the same columns from either backend, so every downstream operator is
written once.

A folder-backed topic is a Parquet dataset of such records. Publishing to it assigns each message
a partition from a hash of its publish-order key and consecutive offsets within that partition,
which is what a keyless Kafka producer followed by a consumer read would give.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake import schemas
from agrolake.functions.json import decode_objects

# Declared fields of a sensor reading and their JSON kinds.
SENSOR_READING_FIELDS = (
    ("sequence", "integer"),
    ("region", "string"),
    ("timestamp", "instant"),
    *[(name, "number") for name in schemas.SENSOR_MEASURES],
    ("is_anomaly", "boolean"),
    ("anomaly_types", "string_array"),
    ("ingested_at", "instant"),
)

READING_COLUMNS = [
    "sequence",
    "region",
    "reading_ts",
    *schemas.SENSOR_MEASURES,
    "is_anomaly",
    "anomaly_types",
    "ingested_at",
]


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str, from_beginning: bool = True
) -> DataFrame:
    """Batch read of every partition of a Kafka topic (needs the Kafka connector)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest" if from_beginning else "latest")
        .load()
        .select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            F.col("value").cast("string").alias("value"),
        )
    )


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Streaming read of a Kafka topic from its earliest offset."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
        .select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            F.col("value").cast("string").alias("value"),
        )
    )


def _folder_and_filter(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A streaming file source needs a folder; a single file is read through a name filter."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(place) and store.getFileStatus(place).isFile():
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def stream_records(
    spark: SparkSession, path: str, schema=schemas.TOPIC_RECORD, max_files_per_trigger: int = 0
) -> DataFrame:
    """Streaming read of finished Parquet files of records under ``path`` (folder or file)."""
    folder, name_filter = _folder_and_filter(spark, path)
    reader = spark.readStream.schema(schema)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def decode_sensor_messages(records: DataFrame) -> DataFrame:
    """Topic records with ``valid`` and the typed reading fields.

    ``timestamp`` of the record becomes ``broker_ts``; the reading's own ``timestamp`` becomes
    ``reading_ts``. Invalid messages keep their coordinates and raw ``value`` with NULL fields.
    """
    renamed = records.withColumnRenamed("timestamp", "broker_ts")
    decoded = decode_objects(renamed, "value", SENSOR_READING_FIELDS, prefix="r_")
    return decoded.select(
        "topic",
        "partition",
        "offset",
        "broker_ts",
        "value",
        "valid",
        *[
            F.col("r_timestamp" if c == "reading_ts" else f"r_{c}").alias(c)
            for c in READING_COLUMNS
        ],
    )


def valid_readings(decoded: DataFrame) -> DataFrame:
    """One typed row per valid message, with its topic coordinates."""
    return decoded.where(F.col("valid")).select(
        "topic", "partition", "offset", "broker_ts", *READING_COLUMNS
    )


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Messages that are not valid readings, with coordinates and the original text."""
    return decoded.where(~F.col("valid")).select("topic", "partition", "offset", "value")


def stamp_ingestion(readings: DataFrame, now=None) -> DataFrame:
    """Add ``ingested_at``, the UTC time the reading was taken in (``now`` or the current time).

    Only bulk producers stamp readings, so downstream decoders treat the field as optional.
    """
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return readings.withColumn("ingested_at", stamp)
