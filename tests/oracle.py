"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row


def _norm(v, json_cols=(), name=None):
    if name in json_cols and isinstance(v, str):
        return _norm(json.loads(v))
    if isinstance(v, Row):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for p in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches(df: DataFrame, sql: str, data_dir: str, json_cols=()) -> int:
    """The Spark rows equal the SQL rows as a multiset, column by column name."""
    cols, drows = duck_rows(sql, data_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    srows = df.collect()
    left = Counter(tuple(_norm(r[c], json_cols, c) for c in cols) for r in srows)
    right = Counter(tuple(_norm(r[i], json_cols, c) for i, c in enumerate(cols)) for r in drows)
    if left != right:
        only_spark = list((left - right).elements())[:5]
        only_sql = list((right - left).elements())[:5]
        raise AssertionError(
            f"{sum(left.values())} vs {sum(right.values())} rows; only Spark: {only_spark}; "
            f"only SQL: {only_sql}"
        )
    return len(srows)
