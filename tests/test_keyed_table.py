"""A table with one row per key: repeated appends, NULL keys, and the plan of an append."""

import pytest
from pyspark.sql.types import DateType, IntegerType, StringType, StructType

from agrolake.sinks.keyed import KeyedTable

SCHEMA = StructType().add("day", DateType()).add("plot", StringType()).add("amount", IntegerType())


@pytest.fixture()
def table(tmp_path):
    return KeyedTable(str(tmp_path / "it's" / "rows"), SCHEMA, ["day", "plot"], 8)


def rows(spark, *values):
    return spark.createDataFrame(values, "day string, plot string, amount int").selectExpr("amount", "plot", "cast(day as date) day")


def stored(spark, table):
    return sorted((str(r.day), str(r.plot), r.amount) for r in table.read(spark).collect())


def test_only_new_keys_are_added(spark, table):
    assert stored(spark, table) == []
    first = rows(spark, ("2025-01-01", "a", 1), ("2025-01-01", None, 2), (None, None, 3), (None, "a", 4))
    for _ in range(2):
        table.append(first)
        assert len(stored(spark, table)) == 4
    table.append(rows(spark, ("2025-01-01", "a", 9), ("2025-01-01", "", 5), (None, None, 9)))
    assert [r[2] for r in sorted(stored(spark, table), key=lambda r: r[2])] == [1, 2, 3, 4, 5]


def test_another_session_finds_the_stored_rows(spark, table):
    table.append(rows(spark, ("2025-01-01", "a", 1)))
    spark.sql(f"DROP TABLE {table._table(spark)}")  # only the catalog entry: the files stay
    table.append(rows(spark, ("2025-01-01", "a", 7), ("2025-01-02", "a", 2)))
    assert [r[2] for r in stored(spark, table)] == [1, 2]


def test_stored_rows_are_not_shuffled(spark, table):
    table.append(rows(spark, *[("2025-01-01", str(n), n) for n in range(1000)]))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = table.new_rows(rows(spark, ("2025-01-02", "a", 1)))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1
