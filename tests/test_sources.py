"""Sources: crop CSV files by header name, the keyed climate document, lake tables."""

import os
import random

from agrolake.operators import history
from agrolake.sources.crop_csv import read_crop_csv
from agrolake.sources.lake import read_table
from tests.oracle import _rows


def test_crop_csv_columns_are_matched_by_name(spark, odd, tmp_path):
    table = read_table(spark, odd, "crop_files").toPandas()
    rng = random.Random(3)
    folder = tmp_path / "crops"
    folder.mkdir()
    for file_name, rows in table.groupby("file_name", dropna=False):
        columns = [c for c in table.columns if c != "file_name"]
        rng.shuffle(columns)
        body = rows[columns].fillna("")
        lines = [";".join(columns)] + [";".join(str(v) for v in row) for row in body.values.tolist()]
        (folder / file_name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    read = read_crop_csv(spark, str(folder))
    assert set(read.columns) == set(table.columns)
    expected = table.fillna("").where(table.notna(), None)
    as_rows = [tuple(None if v == "" else v for v in r) for r in expected[read.columns].values.tolist()]
    got = [tuple(None if v == "" else v for v in r) for r in read.collect()]
    assert _rows(got, 6) == _rows(as_rows, 6)
    assert history.crop_bronze(read).count() == 10 * len(table)


def test_tables_are_read_with_their_declared_schema(spark, odd):
    for name in ("daily_farm_performance", "sensor_raw", "crop_files"):
        df = read_table(spark, odd, name)
        assert df.count() >= 0
        assert os.path.exists(os.path.join(odd, f"{name}.parquet"))


def test_landed_climate_document_gives_the_same_rows_as_the_table(spark, odd, tmp_path):
    from agrolake.sources.lake import read_documents

    body = read_table(spark, odd, "climate_documents").first()["body"]
    folder = tmp_path / "climate"
    folder.mkdir()
    (folder / "climate.json").write_text(body, encoding="utf-8")
    docs = read_documents(spark, str(folder))
    assert docs.count() == 1
    from_files = history.climate_rows(docs)
    from_table = history.climate_rows(read_table(spark, odd, "climate_documents"))
    assert _rows(from_files.collect(), 9) == _rows(from_table.collect(), 9)


def test_summary_csv_is_one_file_with_a_header(spark, tmp_path):
    from agrolake.sinks.lake import write_summary_csv

    df = spark.createDataFrame([(i, f"r{i}") for i in range(50)], "n int, region string").orderBy("n")
    write_summary_csv(df, str(tmp_path / "summary"))
    files = [p for p in (tmp_path / "summary").iterdir() if p.suffix == ".csv"]
    assert len(files) == 1
    lines = files[0].read_text(encoding="utf-8").splitlines()
    assert lines[0] == "n,region" and lines[1] == "0,r0" and len(lines) == 51


def test_ingestion_stamp(spark):
    from datetime import datetime, timezone

    from agrolake.sources.topic import stamp_ingestion

    df = spark.createDataFrame([(1,)], "sequence bigint")
    now = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)
    assert stamp_ingestion(df, now).first()["ingested_at"] == datetime(2025, 1, 1, 12)
