"""The nightly load: idempotent reruns, incremental equals full, look-back, gate and audit."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from agrolake.operators import kpi, quality
from agrolake.plans.daily_load import KpiStore, current_mark, daily_kpi_load, read_dataset
from agrolake.plans.quality_job import quality_run
from agrolake.sources.lake import read_layer, read_table

RUN_1 = datetime(2025, 10, 1, 2, tzinfo=timezone.utc)
RUN_2 = datetime(2026, 1, 2, 2, tzinfo=timezone.utc)


@pytest.fixture()
def tables(spark, sf001):
    return read_table(spark, sf001, "daily_farm_performance"), read_table(spark, sf001, "daily_market_prices")


def _store(tmp_path):
    return KpiStore(str(tmp_path / "store"))


def _keys(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.select("date_obs", "region", "culture", "parcelle_id").collect())


def test_rerun_adds_no_duplicate(spark, tables, tmp_path):
    farm, market = tables
    store = _store(tmp_path)
    first = daily_kpi_load(spark, farm, market, store, RUN_2, mark=date(2025, 9, 30), quality_gate=False)
    rows = read_dataset(spark, store).count()
    table_rows = read_layer(spark, store.table).count()
    again = daily_kpi_load(spark, farm, market, store, RUN_2, mark=date(2025, 9, 30), quality_gate=False)
    assert first.status == again.status == "loaded"
    assert read_dataset(spark, store).count() == rows
    assert read_layer(spark, store.table).count() == table_rows
    assert again.audit.first()["audit_status"] == "warning"


def test_two_nightly_loads_equal_one_full_load(spark, tables, tmp_path):
    farm, market = tables
    early_farm = farm.where(F.col("date_obs") <= F.lit(date(2025, 9, 30)))
    early_market = market.where(F.col("date_prix") <= F.lit(date(2025, 9, 30)))
    split = _store(tmp_path / "split")
    daily_kpi_load(spark, early_farm, early_market, split, RUN_1, quality_gate=False, use_stored_mark=True)
    assert current_mark(spark, split) <= date(2025, 9, 30)
    daily_kpi_load(spark, farm, market, split, RUN_2, quality_gate=False)
    full = _store(tmp_path / "full")
    daily_kpi_load(spark, farm, market, full, RUN_2, quality_gate=False)
    assert _keys(read_dataset(spark, split)) == _keys(read_dataset(spark, full))
    assert _keys(read_layer(spark, split.table)) == _keys(read_layer(spark, full.table))


def test_table_holds_one_row_per_business_key(spark, tables, tmp_path):
    farm, market = tables
    store = _store(tmp_path)
    daily_kpi_load(spark, farm, market, store, RUN_2, quality_gate=False)
    table = read_layer(spark, store.table)
    assert table.count() == table.select("date_obs", "region", "culture", "parcelle_id").distinct().count()
    assert table.count() < read_dataset(spark, store).count()


def test_lookback_recomputes_whole_dates_and_keeps_the_mark(spark, tables, tmp_path):
    farm, market = tables
    store = _store(tmp_path)
    daily_kpi_load(spark, farm, market, store, RUN_2, mark=date(2025, 9, 30), quality_gate=False)
    mark = current_mark(spark, store)
    before = read_dataset(spark, store).count()
    result = daily_kpi_load(
        spark, farm, market, store, RUN_2, mark=date(2025, 9, 30), lookback_days=7, quality_gate=False
    )
    assert result.mark_after == mark
    expected = kpi.kpi_rows(
        kpi.join_farm_market(
            farm.where(F.col("date_obs") > F.lit(date(2025, 9, 23))),
            market.where(F.col("date_prix") > F.lit(date(2025, 9, 23))),
        ),
        RUN_2,
    )
    reloaded = result.kpi.count()
    added = result.kpi.where(F.col("date_obs") <= F.lit(date(2025, 9, 30))).count()
    assert reloaded == expected.count()
    assert read_dataset(spark, store).count() == before + added
    again = daily_kpi_load(
        spark, farm, market, store, RUN_2, mark=date(2025, 9, 30), lookback_days=7, quality_gate=False
    )
    assert read_dataset(spark, store).count() == before + added
    assert again.mark_after == mark


def test_empty_increment_writes_nothing(spark, tables, tmp_path):
    farm, market = tables
    store = _store(tmp_path)
    result = daily_kpi_load(spark, farm, market, store, RUN_2, mark=date(2030, 1, 1), quality_gate=False)
    assert result.status == "empty_increment"
    assert read_dataset(spark, store) is None


def test_gate_stops_the_load_after_storing_the_report(spark, tables, tmp_path):
    farm, market = tables
    store = _store(tmp_path)
    with pytest.raises(quality.QualityGateError) as err:
        daily_kpi_load(spark, farm, market, store, RUN_2, quality_today=date(2025, 7, 1))
    assert "farm_null_critical_fields=" in str(err.value)
    assert read_dataset(spark, store) is None
    history = read_layer(spark, store.quality_history)
    assert history.count() == 10


def test_quality_run_passes_on_clean_rows_and_never_blocks_on_warnings(spark, tables, tmp_path):
    farm, market = tables
    clean_farm = farm.where(F.col("id") < 0)
    clean_market = market.where(F.col("id") < 0)
    run = quality_run(
        spark, clean_farm, clean_market, str(tmp_path / "h"),
        datetime(2026, 1, 2, 1, 30, tzinfo=timezone.utc), date(2025, 7, 1),
    )
    rows = run.report.collect()
    assert len(rows) == 10 and all(r["status"] == "PASS" and r["failed_rows"] == 0 for r in rows)
    assert {r["run_id"] for r in rows} == {"20260102T013000Z"}
    warned = market.where(F.col("indice_penurie") > 5)
    run = quality_run(
        spark, clean_farm, warned, str(tmp_path / "w"),
        datetime(2026, 1, 3, 1, 30, tzinfo=timezone.utc), date(2025, 7, 1),
    )
    assert run.failures == []


def test_rerun_after_a_failure_between_sinks_adds_no_duplicate(spark, tables, tmp_path, monkeypatch):
    import agrolake.plans.daily_load as plan

    farm, market = tables
    store = _store(tmp_path)
    real_summary = plan.write_summary_csv

    def failing_summary(*args, **kwargs):
        raise RuntimeError("summary sink unavailable")

    monkeypatch.setattr(plan, "write_summary_csv", failing_summary)
    with pytest.raises(RuntimeError):
        daily_kpi_load(spark, farm, market, store, RUN_2, mark=date(2025, 9, 30), quality_gate=False)
    assert read_dataset(spark, store) is not None
    partial_rows = read_dataset(spark, store).count()
    partial_table = read_layer(spark, store.table).count()
    from agrolake.sources.lake import read_layer_if_exists

    assert read_layer_if_exists(spark, store.mark) is None

    monkeypatch.setattr(plan, "write_summary_csv", real_summary)
    result = daily_kpi_load(spark, farm, market, store, RUN_2, mark=date(2025, 9, 30), quality_gate=False)
    assert result.status == "loaded"
    assert read_dataset(spark, store).count() == partial_rows
    assert read_layer(spark, store.table).count() == partial_table
    assert read_layer_if_exists(spark, store.mark) is not None
