"""Field log files that are read while they still grow.

Lines become events as soon as they arrive, but for one case. A file's only line may be a legacy one that
holds several events, which shows when the file is complete. A line that could be one waits: it is one
piece as soon as the file has another line, and is split once the file is complete without any.

Of every file the first and last line number seen are kept, one row per file, and whether it is complete;
only lines that might be legacy ones look at them. A repeated micro-batch starts from the same state and
replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agrolake.sources import field_log
from agrolake.sources.lake import read_layer
from agrolake.streaming.alerts import StreamLayout, start, write_batch
from agrolake.streaming.snapshots import Snapshots

#: A part of a file is its lines; a row whose ``complete`` is true says that no more will come.
PARTS = "file_name string, line_no bigint, line string, complete boolean"
LINES = "file_name string, line_no bigint, line string"
FILES = "file_name string, first bigint, last bigint, complete boolean"


def follow_batch(layout: StreamLayout):
    """The step of one micro-batch of file parts."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        all_files, waiting = Snapshots(layout.path("files"), FILES), Snapshots(layout.path("waiting"), LINES)
        seen = batch.select(
            "file_name", F.col("line_no").alias("first"), F.col("line_no").alias("last"), F.coalesce("complete", F.lit(False)).alias("complete")
        )
        known = seen.unionByName(all_files.read(spark, batch_id - 1)).groupBy("file_name")
        all_files.write(known.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("complete").alias("complete")), batch_id)

        lines = batch.where("line is not null").select("file_name", "line_no", "line")
        doubtful = F.col("line").contains("\\n")
        asked = lines.where(doubtful).unionByName(waiting.read(spark, batch_id - 1))
        files = all_files.read(spark, batch_id).select(
            "file_name", F.coalesce(F.col("first") < F.col("last"), F.lit(False)).alias("several"), "complete"
        )
        judged = asked.join(files, "file_name").persist()
        try:
            waiting.write(judged.where("not several and not complete").select(*lines.columns), batch_id)
            clear = lines.where(~doubtful).withColumn("several", F.lit(True))
            ready = clear.unionByName(judged.where("several or complete").drop("complete"))
            decoded = field_log.decode_pieces(field_log.line_pieces(ready, ~F.col("several"))).persist()
            try:
                write_batch(field_log.valid_events(decoded), layout.path("events"), batch_id)
                write_batch(field_log.rejected_pieces(decoded), layout.rejects, batch_id)
            finally:
                decoded.unpersist()
        finally:
            judged.unpersist()

    return run


def follow_stream(source: DataFrame, layout: StreamLayout, **trigger) -> StreamingQuery:
    """Turn the lines of growing files (rows as in ``PARTS``) into typed events under ``layout``."""
    return start(source, follow_batch(layout), layout, **trigger)


def events(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return read_layer(spark, layout.path("events")).drop("batch_id")
