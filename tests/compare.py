"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb

from emporium.schema import TABLES


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for file in sorted(glob.glob(os.path.join(path, "*.parquet"))):
        name = os.path.basename(file)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    return con


def duck_frames(frames: dict) -> duckdb.DuckDBPyConnection:
    """DuckDB views over small in-memory pandas tables named like the eleven tables."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(f"_{name}", pdf)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return Decimal(value).normalize() if value == value else value
    if isinstance(value, float):
        return float(f"{value:.12g}") if math.isfinite(value) else value
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> int:
    got = normalized(spark_df.collect())
    cur = con.execute(sql)
    want = normalized(cur.fetchall())
    names = [d[0] for d in cur.description]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != duckdb {w}"
    return len(got)


__all__ = ["TABLES", "assert_same", "duck", "duck_frames", "normalized"]
