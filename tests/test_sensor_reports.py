"""Sensor reports against a brute-force Python reading of the raw messages."""

import json
from collections import Counter
from datetime import datetime, timezone

from agrolake.operators import readings
from agrolake.sources import topic
from agrolake.sources.lake import read_table
from tests.test_json_decode import sensor_valid


def _python_reasons(obj):
    out = []
    t, soil, stress, ph = (obj.get(k) for k in ("temperature_air", "humidite_sol", "indice_stress_hydrique", "ph_sol"))
    if t is not None and t > 38:
        out.append("temperature_air_gt_38")
    if soil is not None and soil < 20:
        out.append("humidite_sol_lt_20")
    if stress is not None and stress > 1.8:
        out.append("indice_stress_hydrique_gt_1_8")
    if ph is not None and (ph < 5.5 or ph > 7.8):
        out.append("ph_sol_out_of_range")
    return out


def _messages(spark, folder):
    raw = read_table(spark, folder, "sensor_raw")
    rows = raw.collect()
    valid = [json.loads(r["value"]) for r in rows if sensor_valid(r["value"])]
    return raw, rows, valid


def test_alert_counts(spark, odd):
    raw, rows, valid = _messages(spark, odd)
    got = readings.alert_counts(topic.decode_sensor_messages(raw)).first().asDict()
    assert got == {
        "messages_read": len(rows),
        "valid_messages": len(valid),
        "rejected_messages": len(rows) - len(valid),
        "alerts_published": sum(1 for o in valid if _python_reasons(o)),
    }


def test_alerts_by_region_day(spark, odd):
    raw, _, valid = _messages(spark, odd)
    expected = Counter()
    for o in valid:
        ts = o.get("timestamp")
        day = (
            datetime.fromisoformat(ts.replace("Z", "+00:00")).astimezone(timezone.utc).date()
            if ts else None
        )
        for reason in _python_reasons(o):
            expected[(o.get("region"), day, reason)] += 1
    decoded = topic.valid_readings(topic.decode_sensor_messages(raw))
    got = {(r["region"], r["day"], r["reason"]): r["alerts"] for r in readings.alerts_by_region_day(decoded).collect()}
    assert got == dict(expected)


def test_label_vs_rules_per_region(spark, odd):
    raw, _, valid = _messages(spark, odd)
    by_sequence = {}
    for o in valid:
        if o.get("sequence") is not None:
            by_sequence.setdefault(o["sequence"], o)
    decoded = topic.valid_readings(topic.decode_sensor_messages(raw))
    got = {r["region"]: r.asDict() for r in readings.label_vs_rules(decoded).collect()}
    totals = Counter()
    for o in by_sequence.values():
        labelled = o.get("is_anomaly") is True
        flagged = bool(_python_reasons(o))
        totals[(o.get("region"), "readings")] += 1
        totals[(o.get("region"), "labelled")] += labelled
        totals[(o.get("region"), "flagged")] += flagged
        totals[(o.get("region"), "both")] += labelled and flagged
    regions = {region for region, _ in totals}
    assert set(got) == regions
    for region in regions:
        row = got[region]
        for col in ("readings", "labelled", "flagged", "both"):
            assert row[col] == totals[(region, col)], (region, col)
        assert row["label_only"] + row["both"] == row["labelled"]
        assert row["rules_only"] + row["both"] == row["flagged"]


def test_repolls(spark, odd):
    raw, _, valid = _messages(spark, odd)
    polls = Counter(o["sequence"] for o in valid if o.get("sequence") is not None)
    decoded = topic.valid_readings(topic.decode_sensor_messages(raw))
    got = {r["sequence"]: r["polls"] for r in readings.repolls(decoded).collect()}
    assert got == {seq: n for seq, n in polls.items() if n > 1}


def test_evapotranspiration_and_mismatches_follow_the_formula(spark, odd):
    raw, _, valid = _messages(spark, odd)
    decoded = topic.valid_readings(topic.decode_sensor_messages(raw))
    got = {(r["partition"], r["offset"]): r for r in readings.evapotranspiration(decoded).collect()}
    coordinates = [
        (r["partition"], r["offset"]) for r in raw.collect() if sensor_valid(r["value"])
    ]
    mismatched = set()
    for key, o in zip(coordinates, valid):
        t, solar, rain = o.get("temperature_air"), o.get("rayonnement_solaire"), o.get("pluviometrie")
        row = got[key]
        if t is None or solar is None:
            assert row["evapotranspiration_calc"] is None and row["stress_calc"] is None
            et, stress = None, None
        else:
            et = t * 0.1 + solar * 0.05
            assert abs(row["evapotranspiration_calc"] - et) <= 0.005 + 1e-9
            if rain is None:
                assert row["stress_calc"] is None
                stress = None
            else:
                stress = max(0.0, (row["evapotranspiration_calc"] - rain) / 10)
                assert abs(row["stress_calc"] - stress) <= 0.005 + 1e-9
        for sent, calc in ((o.get("evapotranspiration"), row["evapotranspiration_calc"]),
                           (o.get("indice_stress_hydrique"), row["stress_calc"])):
            if (sent is None) != (calc is None) or (sent is not None and abs(sent - calc) > 0.01 + 1e-9):
                mismatched.add(key)
    flagged = {(r["partition"], r["offset"]) for r in readings.stress_mismatches(decoded).collect()}
    assert flagged == mismatched
