"""Reports over several tables, with expected values worked out by hand or by plain Python."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from agrolake import schemas
from agrolake.operators import dashboard, field_context, history, quality, readings, replay
from agrolake.plans.daily_load import KpiStore, ShrunkTargetError, current_mark, daily_kpi_load, read_dataset
from agrolake.plans.quality_job import repair_tables
from agrolake.sources.crop_csv import read_crop_csv

NOON = datetime(2025, 3, 2, 12)


def rows_of(spark, schema, rows):
    """Rows given as dicts; columns that are left out are NULL."""
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


def test_clock_skew_counts_from_the_event_just_before(spark, monkeypatch):
    hour = timedelta(hours=1)
    stamps = [
        ("a", NOON), ("a", NOON - hour), ("b", NOON - 2 * hour - timedelta(microseconds=1)),
        ("a", None), ("b", NOON), (None, NOON - 3 * hour), ("a", NOON - 4 * hour),
    ]
    events = [("f", region, k, 1, ts) for k, (region, ts) in enumerate(stamps)]
    df = spark.createDataFrame(events, "file_name string, region string, line_no long, piece_no int, event_ts timestamp")
    expected = {("f", "b", 2, 1, 3600.000001), ("f", None, 1, 1, 10800.0)}
    for lines in (1_000_000, 2):
        monkeypatch.setattr(field_context, "BLOCK_LINES", lines)
        assert {tuple(r) for r in field_context.clock_skew(df.repartition(3)).collect()} == expected


def test_disease_context_takes_one_reading_per_sequence(spark):
    event = "file_name string, line_no long, piece_no int, region string, type_maladie string, event_ts timestamp, presence_maladie boolean"
    at = NOON + timedelta(minutes=30)
    events = [("f", 1, 1, "x", "m", at, True)] * 2 + [("f", 2, 1, None, "m", at, True), ("f", 3, 1, "x", "m", at, False)]
    reading = "topic string, partition int, offset long, sequence long, region string, reading_ts timestamp, temperature_air double, humidite_air double, humidite_sol double"
    day = timedelta(hours=24)
    held = [
        (1, at - day, 100.0), (2, at - day + timedelta(microseconds=1), 10.0), (3, at - day / 2, 20.0),
        (4, at, 60.0), (5, at + timedelta(microseconds=1), 100.0), (None, at, 100.0), (3, at, 500.0),
    ]
    valid = [("t", 0, k, seq, "x", ts, air, None, air) for k, (seq, ts, air) in enumerate(held)]
    got = field_context.disease_context(spark.createDataFrame(events, event), spark.createDataFrame(valid, reading))
    found = sorted((r.line_no, r.readings, r.temperature_air_moy, r.humidite_air_moy) for r in got.collect())
    assert found == [(1, 3, 30.0, None), (1, 3, 30.0, None), (2, 0, None, None)]


def test_replay_equals_a_simulation_night_by_night(spark):
    rng = random.Random(4)
    first, last = date(2025, 1, 2), date(2025, 1, 20)

    def source(n, day):
        out = []
        for k in range(n):
            on = first + timedelta(days=rng.randint(-2, 15))
            late = timedelta(days=rng.choice([0, 1, 1, 1, 4]), seconds=rng.choice([0, 7200, 7201, 80000]))
            seen = None if k % 19 == 0 else datetime(on.year, on.month, on.day) + late
            out.append({"id": k, "region": rng.choice("ab"), "culture": "c", day: None if k % 17 == 0 else on, "created_at": seen})
        return out

    farm, market = source(60, "date_obs"), source(50, "date_prix")
    target, expected, known = [], [], set()
    for k in range((last - first).days + 1):
        night = first + timedelta(days=k)
        load = datetime(night.year, night.month, night.day, 2)
        mark = max(target, default=None)
        here = [[r for r in t if r["created_at"] and r["created_at"] <= load] for t in (farm, market)]
        new = [[r for r in t if mark is None or (r[d] and r[d] > mark)] for t, d in zip(here, ("date_obs", "date_prix"))]
        pairs = {(f["id"], m["id"], f["date_obs"]) for f in here[0] for m in here[1] if f["date_obs"] and (f["region"], f["date_obs"]) == (m["region"], m["date_prix"])}
        added = [p[2] for p in pairs if mark is None or p[2] > mark]
        missed = len(pairs - known) - len(added)
        known |= pairs
        target += added
        status = "warning" if new[0] and new[1] and not added else "ok"
        expected.append((night, mark, len(new[0]), len(new[1]), len(added), len(target), missed, status))
    got = replay.nightly_replay(rows_of(spark, schemas.FARM, farm), rows_of(spark, schemas.MARKET, market), first, last)
    assert [tuple(r) for r in got.orderBy("run_date").collect()] == expected
    assert sum(e[6] for e in expected) > 0


def test_quarantine_leaves_tables_that_pass_the_gate(spark, tmp_path):
    key = {"parcelle_id": "p", "region": "r", "culture": "c", "date_obs": date(2025, 1, 1)}
    farm = [{"id": 1, **key}, {"id": 2, **key}, {"id": 3, **key, "surface_ha": Decimal(-1)}, {"id": 4, "surface_ha": Decimal(-1)}, {"id": 5, **key, "parcelle_id": "P"}]
    market = [{"id": 1, "region": "r", "culture": "c", "date_prix": date(2025, 1, 1)}]
    done = repair_tables(
        spark, rows_of(spark, schemas.FARM, farm), rows_of(spark, schemas.MARKET, market), str(tmp_path / "q"), NOON, NOON.date()
    )
    aside = {r.id: r.reasons for r in done.farm_quarantine.collect()}
    assert aside == {1: ["superseded"], 3: ["negative_values"], 4: ["null_critical_fields", "negative_values"]}
    assert sorted(r.id for r in done.farm.collect()) == [2, 5]
    assert done.market.count() == 1 and done.market_quarantine.count() == 0


def test_dashboard_brings_spellings_together(spark):
    regions = spark.createDataFrame([(2, "Thiès"), (3, "Saint-Louis")], "id long, nom_region string")
    kpis = spark.createDataFrame(
        [("THIES ", NOON.date(), "critique", 2.0), ("Thiès", NOON.date(), "stable", None), ("nowhere", None, "stable", 1.0)],
        "region string, date_obs date, priorite_intervention string, risque_global_score double",
    )
    seen = spark.createDataFrame([("thiès", NOON, ["x"]), ("saint louis", NOON, [])], "region string, reading_ts timestamp, reasons array<string>")
    events = seen.withColumnRenamed("reading_ts", "event_ts").where("region = 'saint louis'")
    got = {tuple(r) for r in dashboard.regional_dashboard(regions, kpis, seen, events).collect()}
    day = NOON.date()
    assert got == {("Thiès", day, 2, 1, 2.0, 1, 1, 0, 0), ("Saint-Louis", day, 0, 0, None, 1, 0, 1, 0), (None, None, 1, 0, 1.0, 0, 0, 0, 0)}


def test_crop_files_of_any_layout(spark, tmp_path):
    (tmp_path / "mil-1.csv").write_text('"prod_tonn_2003";"region"\n"12";"A;b"\n"";" c "\n', encoding="utf-8")
    (tmp_path / "riz-1.csv").write_text("region;superf_ha_2003;prod_tonn_2003\nd;5;7\n;;1\n", encoding="utf-8")
    got = {(r.file_name, r.region, r.superf_ha_2003, r.prod_tonn_2003, r.rdt_kg_ha_2012) for r in read_crop_csv(spark, str(tmp_path)).collect()}
    assert got == {
        ("mil-1.csv", "A;b", None, "12", None), ("mil-1.csv", " c ", None, None, None),
        ("riz-1.csv", "d", "5", "7", None), ("riz-1.csv", None, None, "1", None),
    }
    (tmp_path / "sorgho-1.csv").write_text("zone;prod_tonn_2003\nx;1\n", encoding="utf-8")
    with pytest.raises(ValueError, match="sorgho-1"):
        read_crop_csv(spark, str(tmp_path))


@pytest.mark.parametrize("body", ["{", "[1]", '{"a": {}, "a": {}}'])
def test_a_broken_climate_document_is_an_error(spark, body):
    with pytest.raises(Exception):
        history.climate_rows(spark.createDataFrame([(body,)], "body string")).collect()


def test_line_break_after_a_numeral_gives_null(spark):
    wide = rows_of(spark, schemas.CROP_FILES, [{"file_name": "mil-1.csv", "region": "x", "prod_tonn_2003": v} for v in ("12\r", "12\n", "12")])
    found = [r.production_tonnes for r in history.crop_bronze(wide).where("annee = 2003").collect()]
    assert sorted(found, key=str) == [12.0, None, None]


def load_rows(spark, days):
    base = {"region": "r", "culture": "c"}
    farm = [{"id": k, "parcelle_id": f"p{k}", "date_obs": d, **base} for k, d in enumerate(days)]
    return rows_of(spark, schemas.FARM, farm), rows_of(spark, schemas.MARKET, [{"id": k, "date_prix": d, **base} for k, d in enumerate(sorted(set(days)))])


def test_a_shrunken_target_stops_the_load_before_the_mark_moves(spark, tmp_path):
    one, two = date(2025, 1, 1), date(2025, 1, 2)
    store = KpiStore(str(tmp_path / "kpi"))
    daily_kpi_load(spark, *load_rows(spark, [one, one, two]), store, NOON, quality_gate=False)
    for _ in range(3):  # a retry finds the target as it was
        with pytest.raises(ShrunkTargetError):
            daily_kpi_load(spark, *load_rows(spark, [one, two]), store, NOON, mark=date(2024, 12, 31), quality_gate=False)
        assert current_mark(spark, store) == two
    repaired = load_rows(spark, [one, one, two, two])
    result = daily_kpi_load(spark, *repaired, store, NOON, mark=date(2024, 12, 31), quality_gate=False)
    assert result.audit.first()["rows_after"] == read_dataset(spark, store).count() == 4
    # A look-back reload may remove rows, and clears a date that has none any more.
    result = daily_kpi_load(spark, *load_rows(spark, [two]), store, NOON, mark=two, lookback_days=5, quality_gate=False)
    assert result.status == "loaded" and [r.date_obs for r in read_dataset(spark, store).collect()] == [two]


def test_price_gap_of_exactly_the_tolerance_passes(spark):
    prices = [(1.0, 6000.0), (1.0, 6000.01), (1.0, None)]
    market = spark.createDataFrame(prices, "prix_kg_fcfa double, prix_tonne_fcfa double")
    check = next(c for c in quality.default_checks() if c.name == "price_kg_tonne_inconsistency")
    assert market.where(check.condition).count() == 1


def test_many_repolls_of_the_newest_reading_are_one(spark):
    valid = spark.range(3000).select(F.greatest(F.lit(0), F.col("id") - 2500).alias("gap")).select((F.lit(900) - F.col("gap")).alias("sequence"))
    newest = readings.newest_readings(valid, 3).orderBy("rank").collect()
    assert [(r.sequence, r["rank"]) for r in newest] == [(900, 1), (899, 2), (898, 3)]
