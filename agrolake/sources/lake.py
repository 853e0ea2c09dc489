"""Reading tables and stored layers of the lake.

Tables are Parquet datasets named ``<root>/<name>.parquet`` (a single file or a folder). They are
read with their declared schema, so projections and filters of the callers reach the scan as
``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agrolake import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "regions": schemas.REGIONS,
    "infrastructures": schemas.INFRASTRUCTURES,
    "subventions_agricoles": schemas.SUBVENTIONS,
    "climate_documents": schemas.CLIMATE_DOCUMENTS,
    "crop_files": schemas.CROP_FILES,
    "daily_farm_performance": schemas.FARM,
    "daily_market_prices": schemas.MARKET,
    "sensor_raw": schemas.TOPIC_RECORD,
    "field_raw_lines": schemas.FIELD_LINES,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table under ``root``, with its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A stored layer, read back from its Parquet folder."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_exists(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame | None:
    """The dataset at ``path`` in format ``fmt``, or None when nothing was written there yet."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def read_layer_if_exists(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame | None:
    """The stored Parquet layer at ``path``, or None when nothing has been written there yet."""
    return read_if_exists(spark, path, "parquet", schema)


def read_documents(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Landed JSON documents, one row per file: ``file_name`` and the whole text as ``body``.

    Each document is read whole (it is one JSON object), so documents must fit a task; this is
    for small keyed documents such as the climate document, not for logs.
    """
    return (
        spark.read.option("pathGlobFilter", pattern)
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
    )
