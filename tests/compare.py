"""Helpers that compare a Spark result with a DuckDB statement of the same query."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["trade_ticks", "landed_payloads", "bar_lines", "bronze_bars", "bronze_quotes",
          "silver_bars", "coverage_marks", "read_requests", "signal_rows", "model_catalog",
          "rating_events", "embeddings"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: v.isoformat() if hasattr(v, "isoformat") else
                           (list(v) if hasattr(v, "__len__") and not isinstance(v, str) else v))
    return out


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    a = None if a is pd.NA or a is pd.NaT else a
    b = None if b is pd.NA or b is pd.NaT else b
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "to_pydatetime") or hasattr(b, "to_pydatetime"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (1, str(v))


def assert_same(spark_df, con, sql: str, rel: float = 1e-6):
    got = _norm(spark_df.toPandas())
    want = _norm(con.execute(sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows {len(got)} != {len(want)}"
    cols = list(got.columns)
    g = sorted((tuple(r) for r in got.itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    w = sorted((tuple(r) for r in want.itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(cols, a, b):
            x = None if x is pd.NaT else x
            y = None if y is pd.NaT else y
            assert _close(x, y, rel), f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"
