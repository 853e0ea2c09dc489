"""Physical plans: no Python in row paths, filters at the scan, one scan per unpivot, map-side limits."""

import pytest

from agrolake import queries

NATIVE_ONLY = [
    "daily_summary",
    "crop_bronze",
    "sensor_messages_decode",
    "sensor_anomalies",
    "field_log_events",
    "field_anomalies",
    "quality_gate",
    "sensor_stats",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE_ONLY)
def test_no_python_in_the_plan(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_increment_filter_reaches_the_scan(spark, sf001):
    plan = _plan(queries.increment_profile(spark, sf001))
    assert "PushedFilters: [IsNotNull(date_obs), GreaterThan(date_obs,2025-09-30)]" in plan
    assert "ReadSchema: struct<date_obs:date>" in plan


def test_unpivot_scans_crop_files_once(spark, sf001):
    plan = _plan(queries.crop_production_gap(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "Generate inline" in plan


def test_history_is_cut_on_each_task_before_the_single_partition(spark, sf001):
    plan = _plan(queries.sensor_stats(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_quality_row_checks_share_one_scan_per_table(spark, sf001):
    from agrolake.operators import quality
    from agrolake.sources.lake import read_table

    farm = read_table(spark, sf001, "daily_farm_performance")
    market = read_table(spark, sf001, "daily_market_prices")
    row_checks = [c for c in quality.default_checks() if c.kind == "rows"]
    plan = _plan(quality._failed_counts(row_checks, farm, market, queries.QUALITY_TODAY))
    assert plan.count("FileScan parquet") == 2
