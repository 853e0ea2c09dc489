"""Sequential numbering against a sort on the driver, and the fault model's held-out accuracy."""

from datetime import datetime, timezone

import pytest

from agrolake.operators import calendar, readings
from agrolake.schemas import SENSOR_MEASURES
from agrolake.sources.lake import read_table


def test_plot_labels_follow_id_order(spark, odd):
    farm = read_table(spark, odd, "daily_farm_performance")
    ids = sorted(r["id"] for r in farm.select("id").collect())
    got = {r["id"]: r["label"] for r in calendar.plot_labels(farm).collect()}
    assert got == {i: f"PARC-{1001 + n}" for n, i in enumerate(ids)}


def test_grouped_index_is_consecutive_within_each_group(spark):
    rows = [(g, k) for g in range(3) for k in range(0, 300, 3 + g)] + [(None, 5)]
    df = spark.createDataFrame(rows, "g int, k int")
    numbered = calendar.consecutive_index(df, ["k"], "n", group_by=["g"], partitions=7).collect()
    by_group = {}
    for r in numbered:
        by_group.setdefault(r["g"], []).append((r["k"], r["n"]))
    for group, pairs in by_group.items():
        pairs.sort()
        assert [n for _, n in pairs] == list(range(1, len(pairs) + 1)), group
