"""The strict JSON decoder agrees with a brute-force Python reading of the same rules."""

import datetime
import json
import re

from agrolake import schemas
from agrolake.sources import topic
from agrolake.sources.field_log import decode_pieces
from agrolake.sources.lake import read_table

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def _instant_ok(v):
    if v is None:
        return True
    if not isinstance(v, str) or not ISO.match(v):
        return False
    try:
        datetime.datetime.fromisoformat(v.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _loads_strict(text):
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def sensor_valid(text):
    obj = _loads_strict(text)
    if obj is None:
        return False
    g = obj.get
    seq = g("sequence")
    if seq is not None and not (isinstance(seq, int) and not isinstance(seq, bool)):
        return False
    if seq is not None and not -(2**63) <= seq < 2**63:
        return False
    if g("region") is not None and not isinstance(g("region"), str):
        return False
    if any(g(m) is not None and not _number(g(m)) for m in schemas.SENSOR_MEASURES):
        return False
    if g("is_anomaly") is not None and not isinstance(g("is_anomaly"), bool):
        return False
    types = g("anomaly_types")
    if types is not None and not (
        isinstance(types, list) and all(t is None or isinstance(t, str) for t in types)
    ):
        return False
    return _instant_ok(g("timestamp")) and _instant_ok(g("ingested_at"))


FIELD_STRINGS = (
    "event_id", "region", "parcelle_id", "culture", "stade_croissance", "type_maladie",
    "niveau_infestation", "intervention_humaine",
)


def field_valid(text):
    obj = _loads_strict(text)
    if obj is None:
        return False
    g = obj.get
    if any(g(k) is not None and not isinstance(g(k), str) for k in FIELD_STRINGS):
        return False
    if any(g(k) is not None and not isinstance(g(k), bool) for k in ("irrigation_active", "presence_maladie")):
        return False
    if any(g(k) is not None and not _number(g(k)) for k in ("dose_irrigation_mm", "engrais_applique_kg")):
        return False
    return _instant_ok(g("timestamp"))


# Made-up messages for the test, covering the ways a message can be malformed.
EDGE_MESSAGES = [
    '{"sequence": 1, "temperature_air": 25}',
    ' {"sequence": 1} ',
    '{"sequence": 1} x',
    '{"sequence": 1}}',
    '{"sequence": 1.5}',
    '{"sequence": "1"}',
    '{"sequence": 99999999999999999999}',
    '{"region": 5}',
    '{"region": null, "ph_sol": null}',
    '{"temperature_air": "25"}',
    '{"temperature_air": "NaN"}',
    '{"temperature_air": NaN}',
    '{"is_anomaly": "true"}',
    '{"is_anomaly": 1}',
    '{"anomaly_types": ["a", 1]}',
    '{"anomaly_types": []}',
    '{"anomaly_types": "a"}',
    '{"timestamp": "2025-01-01T00:00:00+00:00"}',
    '{"timestamp": "2025-01-01T00:00:00.123456Z"}',
    '{"timestamp": "2025-01-01T00:00:00"}',
    '{"timestamp": "yesterday"}',
    '{"timestamp": "2025-13-01T00:00:00+00:00"}',
    "{'sequence': 1}",
    "null",
    "[]",
    "[{}]",
    "",
    "   ",
    "{}",
    '{"sequence": 1',
    '{"a": 1}],[{"b": 1}',
    '{"a": 1} {"b": 1}',
    '{"a": "}"}',
    '{"a": {"b": [1]}}',
    '{"a": [1}',
    '{"a": 1]}',
    '{"sequence": 1,}',
    '{"sequence": 1 "a"}',
    '}',
    '\n {"a": "}"}\t\r\n',
    '{"timestamp": 20250101}',
    '{"timestamp": ""}',
    '{"timestamp": ["2025-01-01T00:00:00Z"]}',
    '{"ingested_at": {"2025-01-01T00:00:00Z": 1}}',
    '{"timestamp": true, "ingested_at": null}',
    None,
]


def test_sensor_decoder_matches_python_on_edge_cases(spark):
    rows = [("sensor.raw", 0, i, None, text) for i, text in enumerate(EDGE_MESSAGES)]
    records = spark.createDataFrame(rows, schemas.TOPIC_RECORD)
    decoded = topic.decode_sensor_messages(records).select("offset", "valid").collect()
    got = {r["offset"]: r["valid"] for r in decoded}
    for i, text in enumerate(EDGE_MESSAGES):
        assert got[i] == sensor_valid(text), text


def test_sensor_decoder_matches_python_on_odd_table(spark, odd):
    raw = read_table(spark, odd, "sensor_raw")
    decoded = topic.decode_sensor_messages(raw).select("value", "valid").collect()
    wrong = [r["value"] for r in decoded if r["valid"] != sensor_valid(r["value"])]
    assert not wrong, wrong[:3]


def test_valid_and_rejected_split_the_topic(spark, sf001):
    raw = read_table(spark, sf001, "sensor_raw")
    decoded = topic.decode_sensor_messages(raw)
    valid = topic.valid_readings(decoded).count()
    rejected = topic.rejected_messages(decoded).count()
    assert valid + rejected == raw.count()


def test_field_decoder_matches_python(spark, odd):
    from agrolake.sources.field_log import log_pieces

    pieces = log_pieces(read_table(spark, odd, "field_raw_lines"))
    decoded = decode_pieces(pieces).select("text", "valid").collect()
    wrong = [r["text"] for r in decoded if r["valid"] != field_valid(r["text"])]
    assert not wrong, wrong[:3]


def test_typed_values_keep_what_was_sent(spark):
    text = (
        '{"sequence": 7, "region": "Thiès", "timestamp": "2025-03-01T10:00:00.5+01:00",'
        ' "indice_stress_hydrique": 0, "is_anomaly": false, "anomaly_types": ["x"], "extra": 1}'
    )
    records = spark.createDataFrame([("sensor.raw", 0, 0, None, text)], schemas.TOPIC_RECORD)
    row = topic.valid_readings(topic.decode_sensor_messages(records)).first()
    assert row["sequence"] == 7
    assert row["region"] == "Thiès"
    assert row["reading_ts"] == datetime.datetime(2025, 3, 1, 9, 0, 0, 500000)
    assert row["indice_stress_hydrique"] == 0.0
    assert row["is_anomaly"] is False
    assert row["anomaly_types"] == ["x"]
    assert row["ph_sol"] is None


def test_ordinary_messages_are_parsed_once(spark):
    # Instants are read as text, and the probes for trailing text stand in the branch for other messages.
    records = spark.createDataFrame([("t", 0, 0, None, "{}")], schemas.TOPIC_RECORD)
    plan = topic.decode_sensor_messages(records)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"variant_get\(__j#\d+\.(timestamp|ingested_at)", plan)
    assert re.search(r"CASE WHEN \(instr\(__text#\d+, }\) = length\(__text#\d+\)\) THEN true ELSE", plan)
