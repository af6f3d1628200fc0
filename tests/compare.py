"""Helpers to compare Spark results with DuckDB results as multisets of rounded rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

LINE_TABLES = ("follow_lines", "post_lines", "term_count_lines", "dense_count_lines", "seed_lines", "embeddings")


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat()
    return v


def rows_of(records, places=6):
    return Counter(tuple(_norm(x, places) for x in r) for r in records)


def duckdb_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LINE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    assert names == columns, f"columns differ: {names} vs {columns}"
    return rel.fetchall()


def assert_same(spark_df, folder: str, sql: str, places: int = 6):
    columns = spark_df.columns
    expected = rows_of(duckdb_rows(folder, sql, columns), places)
    got = rows_of([tuple(r) for r in spark_df.collect()], places)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
