"""Order-insensitive comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb

TABLES = ("flight_records", "flight_messages", "export_lines")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same(spark_rows, duck_rows) -> None:
    got, want = bag(spark_rows), bag(duck_rows)
    assert got == want, (
        f"{sum(got.values())} vs {sum(want.values())} rows; only in Spark: {list((got - want).items())[:3]}; "
        f"only in DuckDB: {list((want - got).items())[:3]}")
