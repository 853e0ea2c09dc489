"""Writing lake layers.

Every write here is idempotent, so a job retried after a failure leaves the same files:
whole layers are replaced, and date-partitioned datasets replace exactly the partitions a run
touched (dynamic partition overwrite) instead of appending to them.

Partitioned writes range-partition on the folder columns followed by tie-break columns. A hot
folder value (one date or region holding a third of the rows) is then cut into several
contiguous ranges written by several tasks, while each task still writes few folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from agrolake.session import work_dir


def _clustered(df: DataFrame, by: Sequence[str], tie_break: Sequence[str]) -> DataFrame:
    cols = [*by, *tie_break]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder for intermediate results and read back.

    This cuts the lineage, so a lost executor costs a re-read, and it gives the planner the true
    size of the result, on which it decides about broadcasts.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_partitions(df: DataFrame, path: str, column: str, values: Sequence) -> None:
    """Overwrite the given partitions of ``path`` with no rows of ``df``'s kind."""
    nothing = df.drop(column).limit(0)
    for value in values:
        nothing.write.mode("overwrite").parquet(f"{path}/{column}={value}")


def write_layer(df: DataFrame, path: str) -> None:
    """Replace the layer stored at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str], tie_break: Sequence[str] = ()
) -> None:
    """Replace the whole layer at ``path``, laid out in folders by ``by``."""
    _clustered(df, by, tie_break).write.mode("overwrite").partitionBy(*by).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, by: Sequence[str], tie_break: Sequence[str] = ()
) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` holds rows for; others stay."""
    (
        _clustered(df, by, tie_break)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to the dataset at ``path``."""
    df.write.mode("append").parquet(path)


def append_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Add rows to the dataset at ``path`` in folders by ``by``, so readers can prune them."""
    df.write.mode("append").partitionBy(*by).parquet(path)


def write_summary_csv(summary: DataFrame, folder: str) -> None:
    """Write a small, already ordered report as one CSV file with a header.

    ``coalesce(1)`` keeps the order and puts everything in one task, so this is only for reports
    whose size is bounded (the daily summary has one row per day, region, crop and priority).
    """
    summary.coalesce(1).write.mode("overwrite").option("header", True).csv(folder)
