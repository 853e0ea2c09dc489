"""Loads and quality reports that go by arrival equal what a full run gives on the rows that had arrived."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from agrolake.operators import kpi, quality
from agrolake.operators.quality_history import quality_reports
from agrolake.plans import arrival_load as plan
from agrolake.sources.lake import read_table

NIGHTS = [datetime(2025, 3, 1, 2, tzinfo=timezone.utc) + timedelta(days=n) for n in (0, 40, 41, 120, 300)]


@pytest.fixture(scope="module")
def tables(spark, odd):
    """Rows whose creation times lie close together as well as far apart, some exactly at a load."""
    farm, market = (read_table(spark, odd, t) for t in ("daily_farm_performance", "daily_market_prices"))
    at = F.when(F.col("id") % 17 == 0, F.lit(NIGHTS[1])).otherwise(F.col("created_at"))
    return farm.withColumn("created_at", at).cache(), market.withColumn("created_at", at).cache()


def arrived(rows, night):
    return rows.where(F.col("created_at") <= F.lit(night))


def pairs(rows):
    return sorted(tuple(r) for r in rows.drop("created_at").select("farm_id", "market_id", "marge_estimee_fcfa").collect())


def test_every_night_has_all_pairs_that_arrived(spark, tables, tmp_path):
    farm, market = tables
    store = plan.ArrivalStore(str(tmp_path / "nightly"))
    for night in NIGHTS:
        for _ in range(2 if night == NIGHTS[2] else 1):  # a repeated night changes nothing
            audit = plan.arrival_load(spark, farm, market, store, [night]).first()
        full = kpi.kpi_rows(kpi.join_farm_market(arrived(farm, night), arrived(market, night)), night, keep_ids=True)
        now = plan.target(spark, store)
        assert pairs(now) == pairs(full) and audit.rows_after == now.count()
        summary = lambda s: sorted(map(repr, s.collect()))
        assert summary(plan.summary_after(spark, store, night)) == summary(kpi.daily_summary(full))
        table = plan.table_rows(spark, store)
        assert table.count() == table.select(*kpi.KPI_KEY).distinct().count() == full.select(*kpi.KPI_KEY).distinct().count()
    assert now.count() > 50

    # All nights in one go store the same, each pair with the night that completed it.
    at_once = plan.ArrivalStore(str(tmp_path / "at-once"))
    plan.arrival_load(spark, farm, market, at_once, NIGHTS)
    everything = lambda s, read: sorted(map(repr, read(spark, s).collect()))
    assert everything(at_once, plan.target) == everything(store, plan.target)
    assert everything(at_once, plan.table_rows) == everything(store, plan.table_rows)

    with pytest.raises(plan.LostPairsError):
        plan.arrival_load(spark, farm.limit(0), market, store, NIGHTS[-1:] if audit.rows_added else NIGHTS[:1])
    assert pairs(plan.target(spark, store)) == pairs(now)


def test_reports_equal_runs_on_the_arrived_rows(spark, tables):
    farm, market = tables
    runs = [night - timedelta(minutes=30) for night in NIGHTS]
    got = sorted(tuple(r) for r in quality_reports(farm, market, runs).collect())
    expected = []
    for run in runs:
        expected += quality.quality_report(arrived(farm, run), arrived(market, run), run, run.date()).collect()
    assert got == sorted(map(tuple, expected))
    assert any(r[1] == "farm_duplicate_business_key" and r[4] for r in got)
