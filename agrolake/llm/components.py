"""Connected components of a graph of any size, without bringing it to one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.llm.common import stored


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each item's smallest known companion) after linking items ``a`` with ``b``."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            onward = labels[labels]
            if (onward == labels).all():
                break
            labels = onward


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(``item``, ``component``) for every item with a link; ``component`` is its smallest item.

    ``edges`` has long columns ``a`` and ``b``. Each round points every item's larger neighbours, and
    then its smaller ones, at the smallest item it sees, until only stars are left. The rounds grow
    with the logarithm of the graph, and each is stored, so a lost executor repeats one at most.
    """
    now = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name
    )
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(small, "a")
        now = stored(
            joined.where("b != m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(small.select("a", F.col("m").alias("b")))
            .distinct(),
            name,
        )
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(seen) == mark:
            break
        mark = tuple(seen)
    roots = now.select(F.col("b").alias("item")).distinct()
    return now.select(F.col("a").alias("item"), F.col("b").alias("component")).unionByName(
        roots.select("item", F.col("item").alias("component"))
    )
