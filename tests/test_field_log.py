"""Field log pieces: legacy repair, tail quota, rejects and run figures."""

from pyspark.sql import functions as F

from agrolake import schemas
from agrolake.operators import field_events
from agrolake.sources import field_log

# Made-up field events for the test.
EVENT_A = '{"event_id": "a", "stade_croissance": "semis", "irrigation_active": false}'
EVENT_B = '{"event_id": "b", "presence_maladie": true, "intervention_humaine": "aucune"}'


def _lines(spark, rows):
    return spark.createDataFrame(rows, schemas.FIELD_LINES)


def test_legacy_single_line_file_is_split(spark):
    legacy = EVENT_A + "\\n" + EVENT_B + "\\n"
    lines = _lines(spark, [("legacy.ndjson", 1, legacy), ("new.ndjson", 1, EVENT_A), ("new.ndjson", 2, EVENT_B)])
    pieces = field_log.log_pieces(lines).orderBy("file_name", "line_no", "piece_no").collect()
    assert [(p["file_name"], p["line_no"], p["piece_no"]) for p in pieces] == [
        ("legacy.ndjson", 1, 1),
        ("legacy.ndjson", 1, 2),
        ("new.ndjson", 1, 1),
        ("new.ndjson", 2, 1),
    ]
    decoded = field_log.decode_pieces(field_log.log_pieces(lines))
    assert field_log.rejected_pieces(decoded).count() == 0
    assert field_log.valid_events(decoded).count() == 4


def test_backslash_n_in_a_multi_line_file_is_not_split(spark):
    lines = _lines(spark, [("f", 1, EVENT_A + "\\n" + EVENT_B), ("f", 2, EVENT_B)])
    pieces = field_log.log_pieces(lines).collect()
    assert len(pieces) == 2
    rejects = field_log.rejected_pieces(field_log.decode_pieces(field_log.log_pieces(lines)))
    assert [r["line_no"] for r in rejects.collect()] == [1]


def test_tail_counts_bad_lines_against_the_quota(spark):
    lines = _lines(spark, [("f", 1, EVENT_A), ("f", 2, "   "), ("f", 3, '{"broken": '), ("f", 4, EVENT_B)])
    tail = field_log.last_pieces(field_log.log_pieces(lines), 2)
    events = field_log.valid_events(field_log.decode_pieces(tail)).collect()
    assert [(e["line_no"], e["event_id"]) for e in events] == [(4, "b")]
    assert field_log.last_pieces(field_log.log_pieces(lines), 0).count() == 0


def test_rejects_keep_trimmed_text_and_figures_add_up(spark):
    lines = _lines(
        spark,
        [
            ("f", 1, "  " + EVENT_A + "\t"),
            ("f", 2, ""),
            ("f", 3, EVENT_A + " trailing"),
            ("f", 4, '{"irrigation_active": "true"}'),
            ("f", 5, "[1, 2]"),
            ("f", 6, EVENT_B),
            ("f", 6, EVENT_B),
        ],
    )
    decoded = field_log.decode_pieces(field_log.log_pieces(lines))
    rejects = field_log.rejected_pieces(decoded).orderBy("line_no").collect()
    assert [r["line_no"] for r in rejects] == [3, 4, 5]
    assert rejects[0]["text"] == EVENT_A + " trailing"
    figures = field_events.alert_counts(decoded).first()
    assert figures.asDict() == {
        "lines_read": 6, "valid_events": 3, "rejected_lines": 3, "alerts_published": 3,
    }


def test_alerts_by_region_culture_counts_events_beside_alerts(spark):
    rows = [
        ("f", i, '{"event_id": "%d", "region": %s, "culture": "riz", "stade_croissance": "%s"}'
         % (i, region, stage))
        for i, (region, stage) in enumerate(
            [('"Dakar"', "semis"), ('"Dakar"', "recolte"), ("null", "semis"), ('"Dakar"', "semis")]
        )
    ]
    events = field_log.valid_events(field_log.decode_pieces(field_log.log_pieces(_lines(spark, rows))))
    got = {
        (r["region"], r["culture"], r["reason"]): (r["alerts"], r["events"])
        for r in field_events.alerts_by_region_culture(events).collect()
    }
    assert got == {
        ("Dakar", "riz", "stress_hydrique_potentiel"): (2, 3),
        (None, "riz", "stress_hydrique_potentiel"): (1, 1),
    }
    assert events.where(F.col("region").isNull()).count() == 1


def test_first_pieces_from_the_beginning(spark):
    lines = _lines(spark, [("f", 1, "[1]"), ("f", 2, EVENT_A), ("f", 3, EVENT_B), ("g", 1, EVENT_B)])
    head = field_log.last_pieces(field_log.log_pieces(lines), 2, from_beginning=True)
    events = field_log.valid_events(field_log.decode_pieces(head)).orderBy("file_name", "line_no")
    assert [(e["file_name"], e["line_no"]) for e in events.collect()] == [("f", 2), ("g", 1)]


def test_a_legacy_line_written_twice_is_still_split(spark):
    legacy = EVENT_A + "\\n" + EVENT_B
    lines = _lines(spark, [("legacy.ndjson", 1, legacy), ("legacy.ndjson", 1, legacy)])
    events = field_log.valid_events(field_log.decode_pieces(field_log.log_pieces(lines)))
    assert sorted(e["event_id"] for e in events.collect()) == ["a", "a", "b", "b"]
