"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sensor_messages", "sensor_points", "training_readings"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, np.ma.MaskedArray):
        return tuple(None if m else _norm_value(x) for x, m in zip(v.data, np.ma.getmaskarray(v)))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, np.datetime64):
        return _norm_value(pd.Timestamp(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if pd.isna(v) if not isinstance(v, (str, dict)) else False:
        return None
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    rows = [tuple(_norm_value(v) for v in r) for r in sdf.collect()]
    return cols, sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(sdf, sql: str, folder: str, rel: float = 1e-6):
    cols, left = spark_rows(sdf)
    ddf = duck(sql, folder)
    assert list(ddf.columns) == cols, (list(ddf.columns), cols)
    right = normalise(ddf)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
