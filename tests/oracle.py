"""Compare Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple((k, normalise(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalise(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(df, sql: str, base_dir: str) -> None:
    """The DataFrame and the statement return the same multiset of rows and the same column names."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, base_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    left = sorted((tuple(normalise(v) for v in r) for r in s_rows), key=repr)
    right = sorted((tuple(normalise(v) for v in r) for r in d_rows), key=repr)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
