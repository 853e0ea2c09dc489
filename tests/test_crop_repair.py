"""Repaired crop history and the forecast made from it."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from agrolake import queries
from agrolake.operators.crop_repair import production_forecast, repair_measures

HISTORY = "file_name string, region string, culture string, annee int, superficie_ha double, rendement_kg_ha double, production_tonnes double"


@pytest.mark.parametrize(
    ("measures", "expected"),
    [
        ((1000.0, 2000.0, 1990000.0), (1000.0, 2000.0, 1990.0, "unit")),
        ((1000.0, 2000.0, 2.1), (1000.0, 2000.0, 2100.0, "unit")),
        ((1000.0, 2000.0, 2100.0), (1000.0, 2000.0, 2100.0, None)),
        ((1000.0, 2000.0, 30000.0), (1000.0, 2000.0, 30000.0, None)),
        ((1000.0, 2000.0, 2e7), (1000.0, 2000.0, 2e7, None)),
        ((0.0, 2000.0, 5.0), (0.0, 2000.0, 5.0, None)),
        ((None, 2000.0, 2000.0), (1000.0, 2000.0, 2000.0, "filled")),
        ((1000.0, None, 2000.0), (1000.0, 2000.0, 2000.0, "filled")),
        ((1000.0, 2000.0, None), (1000.0, 2000.0, 2000.0, "filled")),
        ((0.0, 2000.0, None), (0.0, 2000.0, 0.0, "filled")),
        ((0.0, None, 2000.0), (0.0, None, 2000.0, None)),
        ((None, None, 2000.0), (None, None, 2000.0, None)),
        ((None, None, None), (None, None, None, None)),
    ],
)
def test_measures_are_repaired_only_where_the_others_tell_how(spark, measures, expected):
    rows = spark.createDataFrame([measures], "superficie_ha double, rendement_kg_ha double, production_tonnes double")
    got = tuple(repair_measures(rows).first())
    assert got[3] == expected[3]
    assert got[:3] == tuple(v if v is None else pytest.approx(v) for v in expected[:3])


def test_forecast_beats_a_constant_and_ignores_the_season_itself(spark, sf001):
    history = queries.crop_history_repair(spark, sf001).cache()
    forecast = {r[:2]: r[2] for r in production_forecast(history, 2012).collect()}
    blind = production_forecast(history.where("annee < 2012"), 2012).collect()
    assert forecast == {r[:2]: r[2] for r in blind} and len(blind) == len(forecast)

    past = history.where("annee < 2012 and production_tonnes is not null")
    assert set(forecast) == {tuple(r) for r in past.select("file_name", "region").distinct().collect()}
    constant = statistics.median(r[0] for r in past.select("production_tonnes").collect())
    expected = F.col("superficie_ha") * F.col("rendement_kg_ha") / 1000
    sound = history.where("annee = 2012 and coalesce(repair, '') <> 'filled'").where(
        F.abs(F.col("production_tonnes") - expected) <= 0.1 * expected
    )
    judged = [(forecast[r[:2]], r[2]) for r in sound.select("file_name", "region", "production_tonnes").collect() if r[:2] in forecast]
    assert len(judged) >= 200
    error = statistics.mean(abs(p - actual) for p, actual in judged)
    assert error <= 0.85 * statistics.mean(abs(constant - actual) for _, actual in judged)


def test_forecast_is_finite_for_odd_histories(spark):
    rows = [
        ("riz-a", None, "riz", 2010, None, None, 40.0),
        ("riz-a", "Dakar", "riz", 2010, math.inf, 1000.0, math.inf),
        ("mil-a", "Dakar", "mil", 2011, 1e308, 1e308, 7.0),
        ("riz-a", "Louga", "riz", 2011, 100.0, 1000.0, None),
        ("riz-a", "Matam", "riz", 2012, 100.0, 1000.0, 100.0),
        (None, "Louga", None, 2011, 100.0, 1000.0, 100.0),
    ]
    got = {r[:2]: r[2] for r in production_forecast(spark.createDataFrame(rows, HISTORY), 2012).collect()}
    assert got == {("riz-a", None): 40.0, ("riz-a", "Dakar"): 0.0, ("mil-a", "Dakar"): 7.0, (None, "Louga"): 100.0}
