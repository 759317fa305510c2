"""Helpers for comparing Spark results with DuckDB statements in tests."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["article_docs", "inproc_docs", "venue_areas", "area_updates", "dump_lines"]


def data_root(scale: str) -> str | None:
    """Folder of the stored tables at ``scale`` (``sf0.001`` ...), from TEST_DATA_DIR."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        return None
    return os.path.join(base, scale)


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def duck_for_frames(frames: dict) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with pandas frames registered under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def sort_key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=sort_key) == sorted(b, key=sort_key)


def diff(a: list[tuple], b: list[tuple], n: int = 5) -> str:
    sa, sb = set(a), set(b)
    return f"only spark: {sorted(sa - sb, key=sort_key)[:n]} only sql: {sorted(sb - sa, key=sort_key)[:n]} sizes {len(a)} {len(b)}"
