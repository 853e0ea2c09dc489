"""Rule boundaries, formulas and the worked examples of each job."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from agrolake import schemas
from agrolake.operators import field_events, history, kpi, readings
from agrolake.sources import topic


def _readings(spark, texts):
    rows = [("sensor.raw", 0, i, None, t) for i, t in enumerate(texts)]
    return topic.valid_readings(
        topic.decode_sensor_messages(spark.createDataFrame(rows, schemas.TOPIC_RECORD))
    )


def test_sensor_rules_are_strict_and_ordered(spark):
    texts = [
        '{"temperature_air": 38, "humidite_sol": 20, "indice_stress_hydrique": 1.8, "ph_sol": 5.5}',
        '{"ph_sol": 7.8}',
        '{"temperature_air": 38.01, "humidite_sol": 19.99, "indice_stress_hydrique": 1.81, "ph_sol": 5.49}',
        "{}",
        '{"ph_sol": 7.81}',
        '{"temperature_air": null, "ph_sol": null}',
    ]
    got = [r["reasons"] for r in readings.with_reasons(_readings(spark, texts)).orderBy("offset").collect()]
    assert got == [
        [],
        [],
        ["temperature_air_gt_38", "humidite_sol_lt_20", "indice_stress_hydrique_gt_1_8", "ph_sol_out_of_range"],
        [],
        ["ph_sol_out_of_range"],
        [],
    ]


def test_evapotranspiration_example_and_nulls(spark):
    texts = [
        '{"temperature_air": 25.94, "rayonnement_solaire": 15.24, "pluviometrie": 10.17}',
        '{"temperature_air": 40, "rayonnement_solaire": 20, "pluviometrie": 1}',
        '{"temperature_air": 25.94, "rayonnement_solaire": 15.24}',
        '{"rayonnement_solaire": 15.24, "pluviometrie": 1}',
    ]
    rows = readings.evapotranspiration(_readings(spark, texts)).orderBy("offset").collect()
    assert (rows[0]["evapotranspiration_calc"], rows[0]["stress_calc"]) == (3.36, 0.0)
    assert (rows[1]["evapotranspiration_calc"], rows[1]["stress_calc"]) == (5.0, 0.4)
    assert rows[2]["evapotranspiration_calc"] == 3.36 and rows[2]["stress_calc"] is None
    assert rows[3]["evapotranspiration_calc"] is None and rows[3]["stress_calc"] is None


FIELD_COLUMNS = (
    "file_name string, line_no bigint, piece_no int, event_id string, region string, "
    "parcelle_id string, culture string, stade_croissance string, irrigation_active boolean, "
    "dose_irrigation_mm double, engrais_applique_kg double, presence_maladie boolean, "
    "type_maladie string, niveau_infestation string, intervention_humaine string, event_ts timestamp"
)


def _event(line, **kw):
    base = dict(
        file_name="f", line_no=line, piece_no=1, event_id=str(line), region="Dakar",
        parcelle_id="PARC-1", culture="riz", stade_croissance="recolte", irrigation_active=True,
        dose_irrigation_mm=0.0, engrais_applique_kg=0.0, presence_maladie=False,
        type_maladie=None, niveau_infestation="faible", intervention_humaine="desherbage",
        event_ts=None,
    )
    base.update(kw)
    return tuple(base.values())


def test_field_rules_examples(spark):
    rows = [
        _event(1, presence_maladie=True, stade_croissance="semis", irrigation_active=None,
               intervention_humaine=None, niveau_infestation=None),
        _event(2, presence_maladie=True, niveau_infestation="fort", intervention_humaine="aucune",
               dose_irrigation_mm=25.0, engrais_applique_kg=22.0, stade_croissance="recolte"),
        _event(3, presence_maladie=True, niveau_infestation="Fort", intervention_humaine=""),
        _event(4, dose_irrigation_mm=25.01, engrais_applique_kg=22.01),
        _event(5, stade_croissance="croissance", irrigation_active=False),
        _event(6, presence_maladie=None, niveau_infestation="fort", intervention_humaine=None),
    ]
    events = spark.createDataFrame(rows, FIELD_COLUMNS)
    got = [r["reasons"] for r in field_events.field_anomalies(events).orderBy("line_no").collect()]
    assert got == [
        ["maladie_sans_intervention", "stress_hydrique_potentiel"],
        ["maladie_forte", "maladie_non_traitee"],
        ["maladie_sans_intervention"],
        ["sur_irrigation", "sur_dose_engrais"],
        ["stress_hydrique_potentiel"],
        [],
    ]


def test_risk_on_a_tie_keeps_the_unrounded_priority(spark):
    farm = spark.createDataFrame(
        [(1, "PARC-1", "Dakar", "riz", datetime(2025, 5, 1).date(),
          *[Decimal(v) for v in ("5.00", "4.98", "100.00", "50.00", "7.00", "1.00")])],
        "id bigint, parcelle_id string, region string, culture string, date_obs date, "
        "risque_maladie_score decimal(5,2), stress_hydrique_score decimal(5,2), "
        "revenu_estime_fcfa decimal(12,2), cout_journalier_fcfa decimal(12,2), "
        "score_sante_culture decimal(5,2), production_estimee_tonnes decimal(10,2)",
    )
    market = spark.createDataFrame(
        [(9, "Dakar", "riz", datetime(2025, 5, 1).date(),
          *[Decimal(v) for v in ("0.02", "10.00", "5.00", "1.00")])],
        "id bigint, region string, culture string, date_prix date, "
        "indice_volatilite_prix decimal(5,2), revenu_potentiel_fcfa decimal(12,2), "
        "cout_transport_fcfa decimal(10,2), indice_penurie decimal(5,2)",
    )
    run_ts = datetime(2026, 1, 2, 2, tzinfo=timezone.utc)
    rows = kpi.kpi_rows(kpi.join_farm_market(farm, market), run_ts, keep_ids=True)
    row = rows.first()
    assert row["risque_global_score"] == 3.4999999999999996
    assert row["priorite_intervention"] == "surveillance"
    stored = kpi.kpi_table_rows(rows).first()
    assert str(stored["risque_global_score"]) == "3.50"
    assert stored["priorite_intervention"] == "surveillance"


def test_null_and_negative_margin_priorities(spark):
    df = spark.createDataFrame(
        [(None, -1.0), (None, None), (3.5, 5.0), (2.3, 1.0), (2.29, 0.0)], "risk double, margin double"
    )
    got = [
        r[0]
        for r in df.select(kpi.intervention_priority(F.col("risk"), F.col("margin"))).collect()
    ]
    assert got == ["critique", "stable", "critique", "surveillance", "stable"]


def test_crop_gap_example_has_no_overflow(spark):
    df = spark.createDataFrame(
        [("Dakar", "riz", 2003, 1000000.0, 3000.0, 2999000.0), ("Dakar", "riz", 2004, None, 1.0, 1.0)],
        "region string, culture string, annee int, superficie_ha double, rendement_kg_ha double, "
        "production_tonnes double",
    )
    rows = history.production_gap(df).orderBy("annee").collect()
    assert (rows[0]["production_calculee"], rows[0]["ecart"]) == (3000000.0, 1000.0)
    assert rows[1]["production_calculee"] is None and rows[1]["ecart"] is None


def test_climate_indicator_example(spark):
    df = spark.createDataFrame(
        [(400.0, 30.0, -10.0, 1200.0, 0.2), (0.0, 0.0, 1.0, 1.0, 1.0)],
        "annual_avg_precip double, annual_avg_temp double, projected_precip_change_2050 double, "
        "rendement_kg_ha double, production_par_habitant_rural double",
    )
    rows = history.climate_indicators(df).collect()
    assert rows[0]["climate_risk_index"] == 290.0
    assert abs(rows[0]["climate_adjusted_yield"] - 1000.0) < 1e-9
    assert abs(rows[0]["economic_vulnerability_score"] - 0.05) < 1e-12
    assert rows[1]["climate_adjusted_yield"] is None
    assert rows[1]["economic_vulnerability_score"] is None


def test_crop_cells_only_take_plain_numerals(spark):
    cells = ["12", "-3.5", "", "nd", "-", "n/a", "NaN", "1,5", " 7", "7.", ".5", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    from agrolake.functions.numbers import plain_number

    got = [r[0] for r in df.select(plain_number(F.col("c"))).collect()]
    assert got == [12.0, -3.5] + [None] * 10


def test_region_repairs_are_whole_value(spark):
    wide = spark.createDataFrame(
        [("riz-a.csv", name) for name in ["KŽdougou", "SŽdhiou", "Thi\u008fs", "This", "Thiès ", None]],
        "file_name string, region string",
    )
    for year in schemas.CROP_YEARS:
        for prefix in ("superf_ha_", "rdt_kg_ha_", "prod_tonn_"):
            wide = wide.withColumn(f"{prefix}{year}", F.lit(None).cast("string"))
    bronze = history.crop_bronze(wide)
    assert bronze.count() == 60
    names = [r["region"] for r in bronze.where(F.col("annee") == 2003).collect()]
    assert names == ["Kédougou", "Sédhiou", "Thiès", "This", "Thiès ", None]
    assert {r["culture"] for r in bronze.collect()} == {"riz"}


def test_an_empty_rule_list_gives_no_reasons(spark):
    from agrolake.functions.rules import reasons

    assert spark.range(1).select(reasons([]).alias("r")).first()["r"] == []
