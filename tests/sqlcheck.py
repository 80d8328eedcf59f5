"""Comparison helpers: run a SQL statement in DuckDB over the test tables and compare with a Spark result."""

from __future__ import annotations

import datetime
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("order_lines", "sheet_cells", "style_master", "design_xref", "party_styles", "style_summaries",
          "base_styles", "parties", "product_groups", "stock_items", "common_masters", "design_collections")


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con

def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, float):
        return Decimal(repr(v)).normalize() if v == v else None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
        return v.date() if v.time() == datetime.time(0) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v)
    return v


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same(spark_df, con, sql: str, columns=None):
    """The Spark result equals the SQL result as a multiset of rows."""
    got = spark_df.collect()
    cols = columns or spark_df.columns
    want_df = con.execute(sql).fetchdf()
    assert list(want_df.columns)[: len(cols)] == list(cols) or set(cols) <= set(want_df.columns), (
        f"columns differ: {list(want_df.columns)} vs {cols}")
    want = rows_of(want_df.to_dict("records"), cols)
    have = rows_of([r.asDict() for r in got], cols)
    assert len(have) == len(want), f"row count {len(have)} != {len(want)}"
    if have != want:
        diff = [(a, b) for a, b in zip(have, want) if a != b][:5]
        raise AssertionError(f"rows differ, first differences (spark, sql): {diff}")
