"""Relational sources and targets over JDBC.

Reads are split over ``num_partitions`` ranges of a numeric column, so a large table is scanned
by many tasks instead of one connection. Filters written with ``where`` on the returned
DataFrame are pushed into the database query. Writes append; callers anti-join on the business
key first (see ``agrolake.operators.kpi.new_table_rows``) so a retried load adds no duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A table (or a parenthesised subquery with an alias) read through JDBC."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None
) -> None:
    """Append ``df`` to a database table."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
