"""Named jobs over a folder of input tables, one DataFrame each.

Each function takes a session and the folder that holds the input tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame. Jobs that write layers
or sinks do so under a new folder of the shared checkpoint folder (see ``agrolake.session``) and
return what they stored, read back.

The nightly jobs run with the fixed parameters below, so their results are reproducible: the
KPI load takes the farm and market rows after the 2025-09-30 mark at 02:00 UTC on 2026-01-02, and
the quality run takes place at 01:30 UTC on 2025-07-01.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.operators import calendar, field_events, history, increments, kpi, quality
from agrolake.functions.rules import Rule
from agrolake.operators import dashboard, field_context, readings, replay, territory
from agrolake.operators import crop_repair, episodes, plot_status, quality_history
from agrolake.plans import arrival_load, historical, quality_by_day
from agrolake.plans.daily_load import KpiStore, daily_kpi_load as run_daily_load
from agrolake.plans.quality_job import quality_run as run_quality, repair_tables
from agrolake import schemas
from agrolake.schemas import KPI_KEY, KPI_TABLE_ROW
from agrolake.session import pin_utc, work_dir
from agrolake.sources import field_log, topic
from agrolake.sinks.keyed import KeyedTable
from agrolake.sinks.lake import replace_partitions
from agrolake.sources.lake import read_layer, read_table, table_path
from agrolake.streaming import ingest, live_history

LOAD_MARK = date(2025, 9, 30)
LOAD_RUN_TS = datetime(2026, 1, 2, 2, 0, 0, tzinfo=timezone.utc)
FIRST_ARRIVAL_RUN_TS = datetime(2025, 7, 1, 2, 0, 0, tzinfo=timezone.utc)
LOOKBACK_DAYS = 7
QUALITY_RUN_TS = datetime(2025, 7, 1, 1, 30, 0, tzinfo=timezone.utc)
QUALITY_TODAY = QUALITY_RUN_TS.date()
REPLAY_FIRST, REPLAY_LAST = date(2025, 1, 2), date(2026, 1, 31)
SENSOR_PEEK = 100
SENSOR_DETECTOR_READ = 150
FIELD_DETECTOR_READ = 120
FIELD_TAIL = 50
FORECAST_SEASON = 2012
FAULT_HOLDOUT_FROM = datetime(2025, 11, 1, tzinfo=timezone.utc)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, name)


def _farm_market(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        _read(spark, data_dir, "daily_farm_performance"),
        _read(spark, data_dir, "daily_market_prices"),
    )


# ---------------------------------------------------------------- daily KPI load


def _all_kpi_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    farm, market = _farm_market(spark, data_dir)
    return kpi.kpi_rows(kpi.join_farm_market(farm, market), LOAD_RUN_TS)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which plots need attention, by day, region, crop and priority, over all KPI rows."""
    return kpi.sorted_summary(kpi.daily_summary(_all_kpi_rows(spark, data_dir)))


def _load(spark: SparkSession, data_dir: str, lookback_days: int = 0):
    farm, market = _farm_market(spark, data_dir)
    store = KpiStore(work_dir(spark, "kpi-load"))
    return run_daily_load(
        spark,
        farm,
        market,
        store,
        LOAD_RUN_TS,
        mark=LOAD_MARK,
        lookback_days=lookback_days,
        quality_gate=False,
    ), store


def daily_kpi_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly incremental load after the mark; returns the KPI rows it stored."""
    result, _ = _load(spark, data_dir)
    return result.kpi if result.kpi is not None else _all_kpi_rows(spark, data_dir).limit(0)


def daily_kpi_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the nightly load appended to the KPI table: rounded, one per business key."""
    result, store = _load(spark, data_dir)
    if result.status != "loaded":
        return kpi.kpi_table_rows(_all_kpi_rows(spark, data_dir).limit(0))
    return read_layer(spark, store.table, KPI_TABLE_ROW).select(*KPI_TABLE_ROW.names)


def daily_kpi_lookback_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the seven dates before the mark and after it, whatever time rows arrived."""
    result, _ = _load(spark, data_dir, lookback_days=LOOKBACK_DAYS)
    return result.kpi if result.kpi is not None else _all_kpi_rows(spark, data_dir).limit(0)


def increment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farm and market rows each source would contribute after the mark."""
    farm, market = _farm_market(spark, data_dir)
    return increments.increment_profile(farm, market, LOAD_MARK)


def kpi_business_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI business keys produced by more than one KPI row."""
    return kpi.business_key_duplicates(_all_kpi_rows(spark, data_dir))


def kpi_nightly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen months of nightly loads, each on the rows that had arrived, and what they missed."""
    return replay.nightly_replay(*_farm_market(spark, data_dir), REPLAY_FIRST, REPLAY_LAST)


def _nights(at: time) -> list[datetime]:
    """The same time of every night from the first to the last replayed one."""
    days = (REPLAY_LAST - REPLAY_FIRST).days + 1
    return [datetime.combine(REPLAY_FIRST + timedelta(n), at, timezone.utc) for n in range(days)]


def kpi_arrival_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen months of loads that go by arrival; returns the pairs with the night that added each."""
    store = arrival_load.ArrivalStore(work_dir(spark, "arrival-load"))
    arrival_load.arrival_load(spark, *_farm_market(spark, data_dir), store, _nights(time(2)))
    return arrival_load.target(spark, store)


def kpi_unique_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI table filled by two loads that go by arrival; a key that is stored stays as it is.

    Late pairs may be for any day, so the second load's keys are compared with the whole table.
    """
    farm, market = _farm_market(spark, data_dir)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = KeyedTable(work_dir(spark, "kpi-unique") + "/rows", KPI_TABLE_ROW, KPI_KEY, buckets)
    since = None
    for run in (FIRST_ARRIVAL_RUN_TS, LOAD_RUN_TS):
        pairs = arrival_load.complete_pairs(farm, market, since, run)
        table.append(kpi.kpi_table_rows(kpi.kpi_rows(pairs, run, keep_ids=True)))
        since = run
    return table.read(spark)


def late_farm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farm rows that arrived after the nightly load of their date had run."""
    return increments.late_rows(_read(spark, data_dir, "daily_farm_performance"))


def late_market_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market rows that arrived after the nightly load of their date had run."""
    return increments.late_rows(
        _read(spark, data_dir, "daily_market_prices"),
        date_col="date_prix",
        keep=("id", "region", "culture"),
    )


def unmatched_farm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every farm row without a market row of the same region, crop and day."""
    farm, market = _farm_market(spark, data_dir)
    return quality.unmatched_farm_rows(farm, market).select(
        "id", "parcelle_id", "region", "culture", "date_obs"
    )


def market_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the 2025 price calendar that no market row fills."""
    market = _read(spark, data_dir, "daily_market_prices")
    return calendar.price_gaps(market, calendar.calendar_grid(spark))


def farm_plot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential plot labels in id order, from PARC-1001."""
    return calendar.plot_labels(_read(spark, data_dir, "daily_farm_performance"))


# ---------------------------------------------------------------- quality


def _check(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    farm, market = _farm_market(spark, data_dir)
    return quality.single_check(name, farm, market, QUALITY_TODAY)


def farm_null_critical_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: Farm rows missing a plot, region, crop or date."""
    return _check(spark, data_dir, "farm_null_critical_fields")


def market_null_critical_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: Market rows missing a region, crop or date."""
    return _check(spark, data_dir, "market_null_critical_fields")


def farm_duplicate_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: (plot, day) keys carried by more than one farm row."""
    return _check(spark, data_dir, "farm_duplicate_business_key")


def market_duplicate_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: (region, crop, day) keys carried by more than one market row."""
    return _check(spark, data_dir, "market_duplicate_business_key")


def farm_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: Farm rows with a negative quantity, cost or revenue."""
    return _check(spark, data_dir, "farm_negative_values")


def market_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: Market rows with a negative price, quantity, cost or revenue."""
    return _check(spark, data_dir, "market_negative_values")


def farm_scores_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: Farm rows whose scores leave their scales."""
    return _check(spark, data_dir, "farm_scores_out_of_range")


def market_indices_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: Market rows whose shortage or volatility index leaves [0, 5]."""
    return _check(spark, data_dir, "market_indices_out_of_range")


def price_kg_tonne_inconsistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: Market rows whose tonne price departs from 1000 x the kilogram price."""
    return _check(spark, data_dir, "price_kg_tonne_inconsistency")


def farm_market_join_coverage_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: Yesterday's farm rows without a matching market row."""
    return _check(spark, data_dir, "farm_market_join_coverage_yesterday")



def _quality(spark: SparkSession, data_dir: str):
    farm, market = _farm_market(spark, data_dir)
    history_path = work_dir(spark, "quality") + "/history"
    return run_quality(
        spark, farm, market, history_path, QUALITY_RUN_TS, QUALITY_TODAY, fail_on_error=False
    )


def quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly quality report, as stored in the quality history."""
    return _quality(spark, data_dir).report


def quality_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen months of nightly quality reports, each on the rows that had arrived, as stored."""
    path = work_dir(spark, "quality-backfill") + "/history"
    reports = quality_history.quality_reports(*_farm_market(spark, data_dir), _nights(time(1, 30)))
    replace_partitions(reports, path, ["run_id"], ["check_name"])
    return read_layer(spark, path, schemas.QUALITY_RESULT).select(*schemas.QUALITY_RESULT.names)


def quality_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report of the rows that had arrived, brought up from the night before by its changed days."""
    tables = _farm_market(spark, data_dir)
    path = work_dir(spark, "quality-days") + "/failures"
    since = None
    for run in (QUALITY_RUN_TS - timedelta(days=1), QUALITY_RUN_TS):
        farm, market = (rows.where(F.col("created_at") <= F.lit(run)) for rows in tables)
        quality_by_day.refresh_days(farm, market, path, quality_by_day.changed_days(farm, market, since))
        since = run
    return quality_by_day.report(spark, path, QUALITY_RUN_TS, QUALITY_TODAY)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed error-severity checks that would stop the nightly load."""
    return quality.gate_failures(_quality(spark, data_dir).report)


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside so that the others pass the quality gate, with the reasons."""
    root = work_dir(spark, "quarantine")
    done = repair_tables(spark, *_farm_market(spark, data_dir), root, QUALITY_RUN_TS, QUALITY_TODAY)
    tables = {"daily_farm_performance": done.farm_quarantine, "daily_market_prices": done.market_quarantine}
    farm, market = (rows.select(F.lit(name).alias("table_name"), "id", "reasons") for name, rows in tables.items())
    return farm.unionByName(market)


# ---------------------------------------------------------------- historical medallion


def _lake(spark: SparkSession) -> historical.Lake:
    return historical.Lake(work_dir(spark, "lake"))


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.crop_bronze(_read(spark, data_dir, "crop_files"))


def crop_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze crop rows, written to the bronze layer and read back."""
    return historical.build_bronze(spark, _read(spark, data_dir, "crop_files"), _lake(spark))


def crop_production_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with the recomputed production and its gap to the declared one."""
    return history.production_gap(_bronze(spark, data_dir))


def top_production_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five crop-year rows with the largest production gap."""
    return history.top_production_gaps(history.production_gap(_bronze(spark, data_dir)))


def climate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key of the climate document, written to bronze and read back."""
    return historical.build_climate(
        spark, _read(spark, data_dir, "climate_documents"), _lake(spark)
    )


def _territorial(spark: SparkSession, data_dir: str):
    return (
        _read(spark, data_dir, "regions"),
        _read(spark, data_dir, "infrastructures"),
        _read(spark, data_dir, "subventions_agricoles"),
    )


def _silver(spark: SparkSession, data_dir: str, lake: historical.Lake) -> DataFrame:
    historical.build_bronze(spark, _read(spark, data_dir, "crop_files"), lake)
    return historical.build_silver(spark, lake, *_territorial(spark, data_dir))


def crop_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows built from stored bronze, written and read back."""
    return _silver(spark, data_dir, _lake(spark))


def crop_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level gold from stored silver, written and read back."""
    lake = _lake(spark)
    _silver(spark, data_dir, lake)
    climate = historical.build_climate(spark, _read(spark, data_dir, "climate_documents"), lake)
    return historical.build_gold_rows(spark, lake, climate)


def crop_unmatched_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired crop-file region names that match no region record."""
    return history.unmatched_regions(_bronze(spark, data_dir), _read(spark, data_dir, "regions"))


def crop_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crop history with known regions, decimal commas read and measures repaired."""
    return crop_repair.repaired_history(_read(spark, data_dir, "crop_files"), _read(spark, data_dir, "regions"))


def production_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's production of a crop in 2012, forecast from the years before."""
    return crop_repair.production_forecast(crop_history_repair(spark, data_dir), FORECAST_SEASON)


def territorial_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the territorial tables' keys, references and year range."""
    return territory.constraint_violations(*_territorial(spark, data_dir))


def territorial_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-year keys held by several infrastructure or subsidy rows."""
    _, infra, subs = _territorial(spark, data_dir)
    return territory.duplicate_region_years(infra, subs)


def historical_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole historical job; returns regional gold."""
    regions, infra, subs = _territorial(spark, data_dir)
    return historical.historical_medallion(
        spark,
        _read(spark, data_dir, "crop_files"),
        regions,
        infra,
        subs,
        _read(spark, data_dir, "climate_documents"),
        _lake(spark),
    )


# ---------------------------------------------------------------- sensor topic


def _sensor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "sensor_raw")


def _sensor_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.valid_readings(topic.decode_sensor_messages(_sensor_records(spark, data_dir)))


def sensor_topic_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred messages of the raw sensor topic."""
    return readings.topic_peek(_sensor_records(spark, data_dir), SENSOR_PEEK)


def sensor_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed reading per valid raw sensor message."""
    return _sensor_valid(spark, data_dir)


def sensor_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sensor messages that are not valid readings."""
    return topic.rejected_messages(topic.decode_sensor_messages(_sensor_records(spark, data_dir)))


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor rules that fire on each valid reading, in rule order."""
    return readings.with_reasons(_sensor_valid(spark, data_dir)).select(
        "topic", "partition", "offset", "sequence", "reasons"
    )


def sensor_evapotranspiration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed evapotranspiration and stress index beside the values sent."""
    return readings.evapotranspiration(_sensor_valid(spark, data_dir))


def sensor_stress_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose sent evapotranspiration or stress index disagrees with the formula."""
    return readings.stress_mismatches(_sensor_valid(spark, data_dir))


def sensor_repolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the device served more than once, with poll counts and broker times."""
    return readings.repolls(_sensor_valid(spark, data_dir))


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest sensor reading."""
    return readings.latest_reading(_sensor_valid(spark, data_dir))


def last_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last ten readings, oldest first."""
    return readings.last_readings(_sensor_valid(spark, data_dir), 10)


def last_readings_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's last ten readings within the retained history."""
    return readings.last_readings_by_region(_sensor_valid(spark, data_dir))


def sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health figures of the retained sensor history."""
    return readings.sensor_stats(_sensor_valid(spark, data_dir))


def sensor_detector_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts among the first 150 raw sensor messages."""
    first = readings.first_messages(_sensor_records(spark, data_dir), SENSOR_DETECTOR_READ)
    valid = topic.valid_readings(topic.decode_sensor_messages(first))
    return readings.flagged(readings.with_reasons(valid)).select(
        "partition", "offset", "sequence", "reasons"
    )


def sensor_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages read, valid, rejected and alerts published over the whole sensor topic."""
    return readings.alert_counts(topic.decode_sensor_messages(_sensor_records(spark, data_dir)))


def sensor_label_vs_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the device's fault label against the detector's rules."""
    return readings.label_vs_rules(_sensor_valid(spark, data_dir))


def sensor_alerts_by_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sensor alert counts per region and reason."""
    return readings.alerts_by_region_day(_sensor_valid(spark, data_dir))


def sensor_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor alerts of a region and reason that follow each other within six hours, as episodes."""
    return episodes.alert_episodes(_sensor_valid(spark, data_dir))


def sensor_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of air temperature and soil moisture per region."""
    return readings.quantiles_by_region(_sensor_valid(spark, data_dir))


# ---------------------------------------------------------------- field log


def _pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_log.log_pieces(_read(spark, data_dir, "field_raw_lines"))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_log.valid_events(field_log.decode_pieces(_pieces(spark, data_dir)))


def field_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed field events from the landed log lines, legacy lines repaired."""
    return _events(spark, data_dir)


def field_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank field log pieces that are not valid events."""
    return field_log.rejected_pieces(field_log.decode_pieces(_pieces(spark, data_dir)))


def field_log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events among each file's last fifty non-blank pieces."""
    tail = field_log.last_pieces(_pieces(spark, data_dir), FIELD_TAIL)
    return field_log.valid_events(field_log.decode_pieces(tail)).select(
        "file_name", "line_no", "piece_no", "event_id"
    )


def field_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the raw field topic: each valid event's JSON text, without a key."""
    decoded = field_log.decode_pieces(_pieces(spark, data_dir))
    return decoded.where(F.col("valid")).select(
        F.lit("field.raw").alias("topic"), F.col("text").alias("value")
    )


def field_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The field rules that fire on each valid event, in rule order."""
    return field_events.field_anomalies(_events(spark, data_dir))


def field_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces read, valid events, rejects and alerts published over the whole log."""
    return field_events.alert_counts(field_log.decode_pieces(_pieces(spark, data_dir)))


def field_detector_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts among the first 120 messages of the raw field topic."""
    first = field_events.first_published(_events(spark, data_dir), FIELD_DETECTOR_READ)
    anomalies = field_events.field_anomalies(first)
    return anomalies.where(F.size("reasons") > 0)


def field_alerts_by_region_culture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field alert counts per region, crop and reason, beside the events behind them."""
    return field_events.alerts_by_region_culture(_events(spark, data_dir))


def field_event_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and regions with events stamped over an hour before the event ahead of them."""
    return field_context.clock_skew(_events(spark, data_dir))


def disease_sensor_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor means of the 24 hours before each reported crop disease, in its region."""
    return field_context.disease_context(_events(spark, data_dir), _sensor_valid(spark, data_dir))


def plot_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plot's latest observation, intervention priority and untreated disease."""
    return plot_status.plot_status_board(*_farm_market(spark, data_dir), _events(spark, data_dir))


def regional_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plots at risk, sensor alerts and field alerts by region and day."""
    return dashboard.regional_dashboard(
        _read(spark, data_dir, "regions"),
        _all_kpi_rows(spark, data_dir),
        readings.with_reasons(_sensor_valid(spark, data_dir)),
        field_events.with_reasons(_events(spark, data_dir)),
    )


# ---------------------------------------------------------------- streaming jobs


def device_fault_rules() -> list[Rule]:
    """The four kinds of reading that a faulty device sends."""
    air, soil, ph = F.col("temperature_air"), F.col("humidite_sol"), F.col("ph_sol")
    return [
        Rule("temperature_air_extreme", air >= 42),
        Rule("humidite_sol_tres_basse", soil <= 18),
        Rule("ph_sol_hors_plage", (ph <= 5.2) | (ph >= 8.2)),
        Rule("stress_hydrique_extreme", (air >= 40) & (F.col("pluviometrie") <= 2) & (soil <= 18)),
    ]
