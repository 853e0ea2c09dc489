"""Reading the wide per-crop CSV files.

Each file is ``;``-separated UTF-8 with a header: ``region`` and, for every year, three yearly
columns. Files may order, quote or omit columns differently, so files with equal headers are read
together under that header's names, and the layouts are then united by name. Missing columns and
empty cells give NULL. Cells stay text; ``agrolake.operators.history.crop_bronze`` parses them.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from agrolake.operators.history import YEARLY_MEASURES, union_crops
from agrolake.schemas import CROP_YEARS

SEPARATOR = ";"


def _layouts(spark: SparkSession, folder: str, pattern: str) -> dict[str, list[str]]:
    """The files of each header line."""
    lines = (
        spark.read.option("pathGlobFilter", pattern)
        .text(folder)
        .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("at"))
        .where("at = 0")
        .withColumn("n", F.monotonically_increasing_id())
    )
    heads = lines.groupBy("path").agg(F.min_by("value", "n").alias("head"))
    return {r["head"]: r["paths"] for r in heads.groupBy("head").agg(F.collect_list("path").alias("paths")).collect()}


def read_crop_csv(
    spark: SparkSession, folder: str, years: Sequence[int] = CROP_YEARS, pattern: str = "*.csv"
) -> DataFrame:
    """Rows of every crop file under ``folder``, shaped like the ``crop_files`` table.

    A file without a ``region`` column is an error.
    """
    wanted = ["file_name", "region", *[f"{prefix}{year}" for year in years for _, prefix in YEARLY_MEASURES]]
    whole = StructType()
    for name in wanted:
        whole = whole.add(name, StringType())
    frames = [spark.createDataFrame([], whole)]
    for head, paths in _layouts(spark, folder, pattern).items():
        names = [n.strip() for n in next(csv.reader([head.removeprefix("\ufeff")], delimiter=SEPARATOR), [])]
        if "region" not in names:
            raise ValueError(f"no region column in {sorted(paths)[0]}")
        schema = StructType()
        for name in names:
            schema = schema.add(name, StringType())
        rows = (
            spark.read.schema(schema)
            .options(header=True, sep=SEPARATOR, quote='"', escape='"', multiLine=True, pathGlobFilter=pattern)
            .csv(folder)
            .where(F.col("_metadata.file_path").isin(paths))
        )
        cells = [F.nullif(F.col(n), F.lit("")).alias(n) for n in wanted[1:] if n in names]
        frames.append(rows.select(F.col("_metadata.file_name").alias("file_name"), *cells))
    return union_crops(frames)
