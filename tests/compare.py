"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("enrollments", "chronic_roster", "programs", "exit_reasons", "household_members")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _norm(v, digits):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, digits))
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, (dt.date,)):
        return (1, v.isoformat())
    if isinstance(v, bool):
        return (1, int(v))
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return (1, v)


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def rows_of_sql(con, sql):
    return con.execute(sql).fetchall()


def assert_same_rows(spark_rows, sql_rows, digits: int = 6, ordered: bool = False):
    a = [tuple(_norm(v, digits) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, digits) for v in r) for r in sql_rows]
    if not ordered:
        a, b = sorted(a), sorted(b)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\n spark {x}\n sql   {y}"
