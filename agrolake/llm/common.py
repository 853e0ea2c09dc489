"""Helpers that several operations share: words, stored intermediate results, text blocks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.sinks.lake import stored

__all__ = ["block_count", "block_of", "own_ids", "partitions", "split_hot_buckets", "stored", "task_count", "words"]

#: The six ASCII white-space characters; everything else belongs to words.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

#: Text of one block, in characters: a task's working set, whatever the size of the corpus.
BLOCK_CHARS = 12_000_000


def words(text: Column) -> Column:
    """The runs of non-white-space characters of a text, in order; none for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE_RUN)
    )


def block_count(docs: DataFrame, text: str, block_chars: int = BLOCK_CHARS) -> int:
    """How many blocks hold the corpus when each has about ``block_chars`` characters."""
    chars = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, math.ceil(chars / block_chars))


def block_of(doc_id: str, text: str, n_blocks: int) -> Column:
    """The block of a document. The text counts too: rows without an id, or with a shared one, spread out."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(n_blocks)).cast("int")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def own_ids(docs: DataFrame, doc_id: str, tie: Column) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that tells its rows apart: ``doc_id``, if it does.

    Else the rows are numbered in the order of their ids, those with the same id or none by ``tie``, and
    stored, so that the numbers stay the same.
    """
    rows, ids = docs.agg(F.count("*"), F.countDistinct(doc_id)).first()
    if ids == rows:
        return docs, doc_id
    ordered = docs.orderBy(F.col(doc_id).asc_nulls_last(), tie)
    return stored(ordered.withColumn("__row", F.monotonically_increasing_id()), "numbered-rows"), "__row"


def task_count(spark: SparkSession, blocks: int) -> int:
    """Tasks for so many blocks: one each, as long as the session's shuffle setting allows for them.

    Beyond that a task takes several blocks, one after the other.
    """
    return min(blocks, 50 * partitions(spark))


def split_hot_buckets(rows: DataFrame, limit: int) -> DataFrame:
    """Spread the comparisons of large buckets over several tasks, losing none.

    ``rows`` has a ``bucket`` (long), an ``item`` (long) and ``home`` (boolean). Within a bucket
    every home row meets every row. A bucket of more than ``limit`` rows is cut into parts: each
    part gets all home rows and its share of the rest, so every meeting still happens once. The
    result has the extra column ``part``.
    """
    hot = (
        rows.groupBy("bucket")
        .count()
        .where(F.col("count") > limit)
        .select("bucket", F.ceil(F.col("count") / limit).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    return (
        rows.join(hot, "bucket", "left")
        .withColumn("own", F.pmod(F.xxhash64("item"), parts).cast("int"))
        .withColumn("part", F.explode(F.when(F.col("home"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array("own"))))
        .withColumn("visits", F.col("part") == F.col("own"))
        .drop("parts", "own")
    )
