"""Comparing a Spark result with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "regions",
    "infrastructures",
    "subventions_agricoles",
    "climate_documents",
    "crop_files",
    "daily_farm_performance",
    "daily_market_prices",
    "sensor_raw",
    "field_raw_lines",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", round(float(value), places))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, places))
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def _rows(rows, places):
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def compare(spark_df, data_dir: str, sql: str, places: int = 6, ordered: bool = False) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when they agree.

    Numbers are compared after rounding to ``places`` decimals; rows as multisets unless
    ``ordered``.
    """
    cols, expected = duckdb_rows(data_dir, sql)
    actual = [tuple(r) for r in spark_df.collect()]
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    if ordered:
        a = [tuple(_norm(v, places) for v in r) for r in actual]
        e = [tuple(_norm(v, places) for v in r) for r in expected]
        if a != e:
            problems.append(f"ordered rows differ (spark {len(a)}, sql {len(e)})")
            for x, y in zip(a, e):
                if x != y:
                    problems.append(f"  spark {x}\n  sql   {y}")
                    break
        return problems
    a, e = _rows(actual, places), _rows(expected, places)
    if a != e:
        only_a, only_e = a - e, e - a
        problems.append(
            f"rows differ: spark {sum(a.values())}, sql {sum(e.values())}, "
            f"only in spark {sum(only_a.values())}, only in sql {sum(only_e.values())}"
        )
        for row in list(only_a)[:3]:
            problems.append(f"  spark only {row}")
        for row in list(only_e)[:3]:
            problems.append(f"  sql only   {row}")
    return problems
