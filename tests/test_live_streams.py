"""Ingestion, rotating archives and the live history: any cut into micro-batches, with restarts."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from agrolake.functions.json import with_text_field
from agrolake.operators import readings
from agrolake.schemas import TOPIC_RECORD

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_one_key_of_a_json_object_is_set(spark):
    texts = [
        "{}", "{ }", '{"a":1.10,"b":null}', '{"at":"x","n":12345678901234567890123}', '{"a":{"at":"in"},"at" : null}',
        r'{"a":"\"at\": \"q\"","c":[{"at":1}]}', r'{"at":"2","z":"}{"}', '{"d":"' + "x\\n" * 50_000 + '","at":"1"}',
        '{"a":"at"}', '{"at":"a","k":{"b":[1,2]},"at":"b"}',
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", with_text_field(F.col("t"), "at", "now").alias("set"))
    for r in rows.collect():
        assert json.loads(r["set"]) == json.loads(r.t) | {"at": "now"}
        assert "12345678901234567890123" in r["set"] or "n" not in json.loads(r.t)


def feed(spark, folder, rows):
    """Add one finished file of records to a landing folder."""
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)


def expected_files(seconds, limit, age):
    files = []
    for offset, second in enumerate(seconds):
        if not files or len(files[-1]) == limit or second - seconds[files[-1][0]] >= age:
            files.append([])
        files[-1].append(offset)
    return sorted((f[0], f[-1], len(f)) for f in files)
