"""Expected-key calendars and sequential labels.

``calendar_grid`` builds every (key combination, day) cell from parameter lists with generators
(``explode`` of an array and of a date ``sequence``), so it needs no join; the grid's size is set
by its parameters, not by the data.

``consecutive_index`` gives rows 1, 2, 3... in a total order without funnelling the table through
one task: rows are range-partitioned on the order, numbered within each partition, and shifted by
the row counts of the partitions before them. Only one count per partition travels to a
single-partition window, and the numbered rows are checkpointed before the shift, so a lost
executor cannot renumber half of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.functions.regions import CALENDAR_CROPS, CALENDAR_REGIONS
from agrolake.session import checkpoint_root


def calendar_grid(
    spark: SparkSession,
    regions: Sequence[str] = CALENDAR_REGIONS,
    crops: Sequence[str] = CALENDAR_CROPS,
    start: date = date(2025, 1, 1),
    end: date = date(2025, 12, 31),
    date_col: str = "date_prix",
) -> DataFrame:
    """Every (region, culture, day) from ``start`` to ``end``, both ends included."""
    base = spark.createDataFrame([(r,) for r in regions], "region string")
    return base.select(
        "region",
        F.explode(F.array(*[F.lit(c) for c in crops])).alias("culture"),
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(date_col),
    )


def price_gaps(market: DataFrame, grid: DataFrame) -> DataFrame:
    """Grid cells for which no market row has exactly that region, crop and day."""
    cells = market.select(
        F.col("region").alias("__m_region"),
        F.col("culture").alias("__m_culture"),
        F.col("date_prix").alias("__m_date"),
    ).distinct()
    cond = (
        (grid["region"] == cells["__m_region"])
        & (grid["culture"] == cells["__m_culture"])
        & (grid["date_prix"] == cells["__m_date"])
    )
    return grid.join(cells, cond, "left_anti")


def consecutive_index(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "n",
    group_by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with a column ``name`` = 1-based position in ``order_by`` order within its group.

    ``order_by`` must be a total order within each group, and the groups few (topic partitions,
    say): the table of per-task starting offsets has one row per task and group.

    Rows are range-partitioned on ``group_by + order_by`` and sorted within each task; a row's
    place in its task is read from ``monotonically_increasing_id`` (task id in the upper bits,
    row number in the lower 33). The numbered rows are checkpointed to the shared checkpoint
    folder, so the offsets and the rows they are added to come from one materialisation.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    groups = list(group_by)
    ranged = df.repartitionByRange(parts, *groups, *order_by).sortWithinPartitions(
        *groups, *order_by
    )
    pid = F.spark_partition_id().cast("long")
    local = (
        ranged.withColumn("__pid", pid)
        .withColumn("__idx", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
        .checkpoint(eager=True)
    )
    starts = local.groupBy("__pid", *groups).agg(
        F.count(F.lit(1)).alias("__rows"), F.min("__idx").alias("__first")
    )
    before = (
        Window.partitionBy(*groups).orderBy("__pid")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = starts.select(
        "__pid",
        *groups,
        "__first",
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"),
    )
    at = F.col("__at")
    position = at["__offset"] + F.col("__idx") - at["__first"] + 1
    same = F.col("__pid") == at["__pid"]
    for group in groups:  # a NULL group is a group
        same = same & F.col(group).eqNullSafe(at[group])
    return (
        local.join(F.broadcast(offsets.select(F.struct("*").alias("__at"))), same)
        .withColumn(name, position.cast("bigint"))
        .drop("__pid", "__idx", "__at")
    )


def plot_labels(farm: DataFrame, prefix: str = "PARC-", start: int = 1000) -> DataFrame:
    """``prefix`` followed by ``start + n``, n the row's position in id order."""
    numbered = consecutive_index(farm.select("id"), ["id"])
    return numbered.select(
        "id", F.concat(F.lit(prefix), (F.lit(start) + F.col("n")).cast("string")).alias("label")
    )
