"""Alert episodes and the state of single plots, worked out by hand."""

from datetime import datetime, timedelta, timezone

from agrolake.operators.episodes import alert_episodes
from agrolake.operators.plot_status import disease_status

START = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
READING = (
    "topic string, partition int, offset bigint, sequence bigint, region string, reading_ts timestamp, "
    "temperature_air double, humidite_sol double, indice_stress_hydrique double, ph_sol double"
)


def hours(n):
    return START + timedelta(hours=n)


def test_episodes_end_after_a_longer_pause_only(spark):
    def hot(offset, at, region="Dakar", sequence=None, temperature=40.0):
        return ("t", 0, offset, sequence or offset, region, at, temperature, None, None, None)

    just_over = hours(18) + timedelta(microseconds=1)
    rows = [
        hot(9, hours(12)), hot(2, hours(0)), hot(3, hours(6)), hot(4, hours(6)),  # six hours apart, not in order
        hot(5, just_over),
        hot(6, hours(1), region=None), hot(7, hours(1), region="dakar"),
        hot(8, hours(30), sequence=5),  # polled again: the first message stands
        hot(10, None), hot(11, hours(24), temperature=20.0),
        hot(12, datetime(1969, 12, 31, 19, tzinfo=timezone.utc)), hot(13, datetime(1970, 1, 1, 5, tzinfo=timezone.utc)),
    ]
    got = alert_episodes(spark.createDataFrame(rows, READING)).selectExpr(
        "region", "reason", "unix_micros(started_at)", "unix_micros(ended_at)", "alerts"
    )
    micros = lambda t: (t - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    expected = [
        ("Dakar", hours(0), hours(12), 4), ("Dakar", just_over, just_over, 1),
        (None, hours(1), hours(1), 1), ("dakar", hours(1), hours(1), 1),
        *[("Dakar", r[5], r[5], 1) for r in rows[-2:]],
    ]
    assert {tuple(r) for r in got.collect()} == {
        (region, "temperature_air_gt_38", micros(a), micros(b), n) for region, a, b, n in expected
    }
    assert got.count() == len(expected)


def test_a_disease_stays_open_until_a_treatment_follows(spark):
    rows = [
        ("a", hours(1), True, "aucune"), ("a", hours(2), True, None), ("a", hours(3), False, None),
        ("b", hours(1), True, None), ("b", hours(2), None, "traitement_fongicide"), ("b", hours(3), True, "desherbage"),
        ("c", hours(1), True, "traitement_biologique"),
        ("d", hours(1), True, None), ("d", hours(1), False, "traitement_fongicide"),
        ("e", None, True, None), (None, hours(1), True, None),
    ]
    events = spark.createDataFrame(rows * 2, "parcelle_id string, event_ts timestamp, presence_maladie boolean, intervention_humaine string")
    got = disease_status(events).selectExpr("parcelle_id", "unix_seconds(last_event_ts)", "unix_seconds(untreated_since)")
    at = lambda n: int(hours(n).timestamp())
    assert sorted(map(tuple, got.collect())) == [
        ("a", at(3), at(1)), ("b", at(3), at(3)), ("c", at(1), None), ("d", at(1), None), ("e", None, None)
    ]
