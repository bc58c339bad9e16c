"""Comparing a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["price_snapshots", "raw_envelopes", "api_pages", "fetch_runs", "events"]


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 12) -> int:
    """Spark's rows equal DuckDB's as multisets (same columns, same order of columns);
    floats compared to ``digits`` significant digits. Returns the row count."""
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duck(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = Counter(_norm(r, digits) for r in s_rows)
    b = Counter(_norm(r, digits) for r in d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; only Spark: {only_s}; only DuckDB: {only_d}")
    return len(s_rows)
