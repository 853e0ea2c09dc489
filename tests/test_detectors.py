"""Bounded detector runs and the raw field topic, against brute-force Python readings."""

import json

from agrolake import queries
from agrolake.sources.lake import read_table
from tests.test_json_decode import field_valid, sensor_valid
from tests.test_sensor_reports import _python_reasons


def test_sensor_detector_reads_the_first_messages_valid_or_not(spark, odd):
    rows = sorted(read_table(spark, odd, "sensor_raw").collect(), key=lambda r: (r["partition"], r["offset"]))
    expected = []
    for r in rows[: queries.SENSOR_DETECTOR_READ]:
        if sensor_valid(r["value"]):
            reasons = _python_reasons(json.loads(r["value"]))
            if reasons:
                expected.append((r["partition"], r["offset"], reasons))
    got = [
        (r["partition"], r["offset"], r["reasons"])
        for r in queries.sensor_detector_first_n(spark, odd).orderBy("partition", "offset").collect()
    ]
    assert got == expected


def _python_pieces(lines):
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r)
    pieces = []
    for name, rows in by_file.items():
        single = len({r["line_no"] for r in rows}) == 1
        for r in rows:
            parts = r["line"].split("\\n") if single and "\\n" in r["line"] else [r["line"]]
            for i, part in enumerate(parts, start=1):
                text = part.strip()
                if text:
                    pieces.append((name, r["line_no"], i, text))
    return sorted(pieces)


def test_field_topic_publish_holds_every_valid_piece(spark, odd):
    lines = read_table(spark, odd, "field_raw_lines").collect()
    expected = sorted(json.dumps(json.loads(t), sort_keys=True) for *_, t in _python_pieces(lines) if field_valid(t))
    published = queries.field_topic_publish(spark, odd).collect()
    assert {r["topic"] for r in published} <= {"field.raw"}
    got = sorted(json.dumps(json.loads(r["value"]), sort_keys=True) for r in published)
    assert got == expected


def test_field_detector_reads_the_first_valid_events(spark, odd):
    lines = read_table(spark, odd, "field_raw_lines").collect()
    valid = [p for p in _python_pieces(lines) if field_valid(p[3])][: queries.FIELD_DETECTOR_READ]
    got = {(r["file_name"], r["line_no"], r["piece_no"]) for r in queries.field_detector_first_n(spark, odd).collect()}
    assert got <= {p[:3] for p in valid}
    anomalies = {
        (r["file_name"], r["line_no"], r["piece_no"]): r["reasons"]
        for r in queries.field_anomalies(spark, odd).collect()
    }
    assert got == {p[:3] for p in valid if anomalies[p[:3]]}
