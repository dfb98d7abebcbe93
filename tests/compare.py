"""Comparing a Spark result with rows computed by DuckDB from the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("raw_streams", "raw_games", "games_dim", "streamers_dim", "streams_fct", "transform_runs")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Rows of a Spark result; instants are read as UTC whatever the session zone."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    instants = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    out = []
    for r in df.select(*cols).collect():
        row = []
        for name, v in zip(df.columns, r):
            if name in instants and v is not None:
                v = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=v)
            row.append(v)
        out.append(tuple(row))
    return df.columns, out


def assert_same_rows(df: DataFrame, tables_dir: str, sql: str) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    assert not only_spark and not only_duck, f"spark-only {only_spark}\nsql-only {only_duck}"
    return sum(a.values())
