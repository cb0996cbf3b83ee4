"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 exports (``TEST_DATA_DIR``)."""
    return os.environ["TEST_DATA_DIR"]


def export_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(sf_dir)
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def diff(df, sf_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark frame and the SQL agree as multisets of rows, else a description."""
    cols, expected = rows_of_sql(sf_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} sql {cols}"
    got = rows_of_spark(df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return f"{len(got)} spark rows vs {len(expected)} sql rows; only spark: {extra}; only sql: {missing}"
