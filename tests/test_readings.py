"""Sensor history queries against brute-force computations over the decoded readings."""

import pandas as pd

from agrolake.operators import readings
from agrolake.sources import topic
from agrolake.sources.lake import read_table


def _valid(spark, folder):
    return topic.valid_readings(topic.decode_sensor_messages(read_table(spark, folder, "sensor_raw")))


def _distinct(valid):
    pdf = valid.select("sequence", "region", "is_anomaly").toPandas()
    pdf = pdf[pdf["sequence"].notna()]
    return pdf.drop_duplicates("sequence")


def test_last_readings_and_latest(spark, sf001):
    valid = _valid(spark, sf001)
    expected = sorted(_distinct(valid)["sequence"].astype("int64").tolist())[-10:]
    got = [r["sequence"] for r in readings.last_readings(valid, 10).collect()]
    assert got == expected
    assert readings.latest_reading(valid).first()["sequence"] == expected[-1]
    assert readings.last_readings(valid, 0).count() == 0


def test_history_stats_and_region_ranks(spark, odd):
    valid = _valid(spark, odd)
    pdf = _distinct(valid).sort_values("sequence")
    history = pdf.tail(100)
    stats = readings.sensor_stats(valid, max_history=100).first()
    assert stats["total_generated_in_buffer"] == len(history)
    assert stats["anomaly_count_in_buffer"] == int(history["is_anomaly"].eq(True).sum())
    assert stats["latest_sequence"] == int(history["sequence"].max())

    ranked = readings.last_readings_by_region(valid, n=3, max_history=100).toPandas()
    history = history[history["region"].notna()].assign(region_key=lambda d: d["region"].str.lower())
    expected = (
        history.sort_values("sequence", ascending=False).groupby("region_key").head(3)
        .sort_values(["region_key", "sequence"])
    )
    got = ranked.sort_values(["region_key", "sequence"])
    assert got["sequence"].tolist() == expected["sequence"].astype("int64").tolist()
    assert got["region_key"].tolist() == expected["region_key"].tolist()
    assert ranked.groupby("region_key")["rank"].max().le(3).all()


def test_stats_of_an_empty_history(spark):
    empty = spark.createDataFrame([], "sequence bigint, region string, is_anomaly boolean")
    row = readings.sensor_stats(empty).first()
    assert row.asDict() == {
        "total_generated_in_buffer": 0, "anomaly_count_in_buffer": 0, "latest_sequence": 0,
    }


def test_quantiles_stay_within_rank_tolerance(spark, sf001):
    import math

    valid = _valid(spark, sf001)
    pdf = valid.select("sequence", "region", "temperature_air").toPandas()
    pdf = pdf[pdf["sequence"].notna()].drop_duplicates("sequence")
    got = {r["region"]: r for r in readings.quantiles_by_region(valid).collect()}
    for region, group in pdf.groupby("region", dropna=False):
        values = sorted(group["temperature_air"].dropna().tolist())
        row = got[None if pd.isna(region) else region]
        assert row["readings"] == len(group)
        for q, col in ((0.5, "temp_p50"), (0.9, "temp_p90")):
            if not values:
                assert row[col] is None
                continue
            m = len(values)
            target = math.ceil(q * m)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert any(abs(r - target) <= 0.01 * m for r in ranks)
