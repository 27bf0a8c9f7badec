"""Helpers for comparing Spark results with DuckDB oracles and with brute-force answers."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["plays", "tracks", "artists", "audio_features", "history_files", "lyrics_hits", "lyrics"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
        except (TypeError, ValueError):
            return v
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-7) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    def one(x):
        if x is None:
            return (0, "")
        if isinstance(x, bool):
            return (1, str(x))
        if isinstance(x, (int, float)):
            return (2, f"{float(x):.6e}")
        return (3, str(x))
    return tuple(one(x) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    """Compare a Spark result with an expected frame as multisets of rows, floats nearly equal."""
    columns = columns or list(spark_df.columns)
    got_pd = spark_df.toPandas()
    assert list(got_pd.columns) == columns or set(columns) <= set(got_pd.columns), (
        f"columns {list(got_pd.columns)} != {columns}")
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected frame lacks {missing}"
    got = sorted(rows_of(got_pd, columns), key=_key)
    exp = sorted(rows_of(expected, columns), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} expected"
    for g, e in zip(got, exp):
        assert _close(g, e), f"row differs:\n got {g}\n exp {e}"
