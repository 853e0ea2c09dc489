"""Stored tables that hold at most one row per key, however large they grow."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ROW_KEY = "row_key"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table at ``path``, bucketed by its key.

    Rows of one key always lie in the same bucket, so an append compares new rows with stored ones bucket
    by bucket: only the new rows are shuffled. ``buckets`` stays the same for the life of a table. Choose at
    least ``spark.sql.shuffle.partitions``, or the planner may prefer to shuffle the stored rows too. One
    writer at a time.
    """

    path: str
    schema: StructType
    keys: Sequence[str]
    buckets: int

    def _table(self, spark: SparkSession) -> str:
        """The table's name in the session's catalog, where a new session has to enter it again."""
        name = "keyed_" + hashlib.sha256(self.path.encode()).hexdigest()[:24]
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        columns = StructType([*self.schema.fields, StructField(ROW_KEY, StringType())]).toDDL()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"CLUSTERED BY ({ROW_KEY}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        spark.catalog.refreshTable(name)
        return name

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self._table(spark)).select(*self.schema.names)

    def new_rows(self, rows: DataFrame) -> DataFrame:
        """Those of ``rows`` whose key is not stored yet; NULL is a key value like any other."""
        # One text for the whole key, in which NULLs are left out: a plain equality can use the buckets.
        key = F.to_json(F.struct(*[F.col(k).cast("string").alias(k) for k in self.keys]))
        keyed = rows.select(*self.schema.names, key.alias(ROW_KEY))
        held = rows.sparkSession.table(self._table(rows.sparkSession)).select(ROW_KEY)
        return keyed.join(held, ROW_KEY, "left_anti").select(*self.schema.names, ROW_KEY)

    def append(self, rows: DataFrame) -> None:
        """Add the rows with new keys; ``rows`` has one row per key. Repeating an append adds nothing."""
        new = self.new_rows(rows).repartition(self.buckets, ROW_KEY)
        new.write.insertInto(self._table(rows.sparkSession))
