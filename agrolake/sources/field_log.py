"""Field-event log lines: legacy repair, pieces, strict decoding and rejects.

Landed logs arrive as rows ``(file_name, line_no, line)``, one per physical line. Old writers put
several events on one line joined by a literal backslash-n (the two characters ``\\`` and ``n``),
so a file with a single line that holds that sequence is split at each one. Every other line is
one piece. Pieces are trimmed and empty ones are dropped; ``piece_no`` numbers the pieces of a line
from 1.

A file has a single line when all its rows carry one line number (copies of a line written twice
count once). That is found with a per-file min and max (map-side partial aggregation, then a join
on ``file_name``), not with a window over each file, so a very large file is never funnelled
through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolake.functions.json import decode_objects, strip_space

# Declared fields of a field event and their JSON kinds.
FIELD_EVENT_FIELDS = (
    ("event_id", "string"),
    ("region", "string"),
    ("parcelle_id", "string"),
    ("culture", "string"),
    ("stade_croissance", "string"),
    ("irrigation_active", "boolean"),
    ("dose_irrigation_mm", "number"),
    ("engrais_applique_kg", "number"),
    ("presence_maladie", "boolean"),
    ("type_maladie", "string"),
    ("niveau_infestation", "string"),
    ("intervention_humaine", "string"),
    ("timestamp", "instant"),
)

EVENT_COLUMNS = [name for name, _ in FIELD_EVENT_FIELDS if name != "timestamp"] + ["event_ts"]

# A literal backslash followed by n, as a regular expression for split().
LITERAL_BACKSLASH_N = r"\\n"


def log_pieces(lines: DataFrame) -> DataFrame:
    """Non-empty trimmed pieces: ``file_name, line_no, piece_no, text``."""
    single_line_files = (
        lines.groupBy("file_name")
        .agg(F.min("line_no").alias("__first"), F.max("line_no").alias("__last"))
        .where(F.col("__first") == F.col("__last"))
        .select("file_name", F.lit(True).alias("__single"))
    )
    # Only a line with a literal backslash-n can be a whole legacy file; the others pass by.
    suspect = F.coalesce(F.col("line").contains("\\n"), F.lit(False))
    flagged = (
        lines.where(suspect)
        .join(single_line_files, "file_name", "left")
        .unionByName(lines.where(~suspect).withColumn("__single", F.lit(False)))
    )
    return line_pieces(flagged, F.coalesce(F.col("__single"), F.lit(False)))


def line_pieces(lines: DataFrame, legacy: Column) -> DataFrame:
    """Non-empty trimmed pieces of ``lines``; those that are whole ``legacy`` files are split."""
    parts = F.when(legacy, F.split(F.col("line"), LITERAL_BACKSLASH_N)).otherwise(F.array(F.col("line")))
    exploded = lines.select(
        "file_name", "line_no", F.posexplode(parts).alias("__pos", "__raw")
    )
    return exploded.select(
        "file_name",
        "line_no",
        (F.col("__pos") + 1).cast("int").alias("piece_no"),
        strip_space(F.col("__raw")).alias("text"),
    ).where(F.col("text") != "")


def decode_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces with ``valid`` and the typed event columns (``timestamp`` becomes ``event_ts``)."""
    decoded = decode_objects(pieces, "text", FIELD_EVENT_FIELDS)
    return decoded.withColumnRenamed("timestamp", "event_ts")


def valid_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("valid")).select(
        "file_name", "line_no", "piece_no", *EVENT_COLUMNS
    )


def rejected_pieces(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("valid")).select("file_name", "line_no", "piece_no", "text")


def last_pieces(pieces: DataFrame, n: int = 50, from_beginning: bool = False) -> DataFrame:
    """The last (or first) ``n`` pieces of each file in (line_no, piece_no) order, taken before
    decoding, so invalid pieces use up the quota; none when ``n`` <= 0.

    The per-file window is planned with a per-task ``WindowGroupLimit``, so at most ``n`` pieces
    per file and task are shuffled, however large a file is.
    """
    if n <= 0:
        return pieces.limit(0)
    if from_beginning:
        order = Window.partitionBy("file_name").orderBy("line_no", "piece_no")
    else:
        order = Window.partitionBy("file_name").orderBy(F.desc("line_no"), F.desc("piece_no"))
    return (
        pieces.withColumn("__rank", F.row_number().over(order))
        .where(F.col("__rank") <= n)
        .drop("__rank")
    )
