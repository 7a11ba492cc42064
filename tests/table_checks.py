"""Comparison of Spark results with DuckDB results over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def data_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duck_views(root: str, extra: dict[str, pd.DataFrame] | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    for name, pdf in (extra or {}).items():
        con.register(name, pdf)
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return ("", None)
    if isinstance(v, float):
        if math.isnan(v):
            return ("", None)
        return ("n", round(v, 9))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return ("l", tuple(_norm(x) for x in v.tolist()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return ("t", v.to_pydatetime().replace(tzinfo=None))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
        if isinstance(v, float):
            return ("n", round(v, 9))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    return (type(v).__name__, v)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False)), key=repr)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same(df: DataFrame, sql: str, root: str, extra: dict[str, pd.DataFrame] | None = None) -> None:
    """The Spark result equals the DuckDB result as a multiset, with matching column names."""
    cur = duck_views(root, extra).execute(sql)
    expected = pd.DataFrame(cur.fetchall(), columns=[d[0] for d in cur.description])
    got = to_pandas(df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
