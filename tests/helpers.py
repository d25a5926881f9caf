"""Comparison helpers: results as multisets of rows, doubles compared to 9 places."""

from __future__ import annotations

import math

import duckdb

TABLES = [
    "movie_ratings",
    "rating_lines",
    "films",
    "viewers",
    "professions",
    "hotel_reviews",
    "review_lines",
    "stop_terms",
]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duckdb_over_frames(frames: dict) -> duckdb.DuckDBPyConnection:
    """Register pandas frames as views, for hand-built inputs."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con
