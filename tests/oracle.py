"""Compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("gauge_readings", "water_samples", "gauge_stations", "parameter_limits", "sampling_times")


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(x):
    if isinstance(x, float):
        return (False, f"{x:.4g}")
    return (x is None, str(x))


def canonical(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return sorted(rows, key=lambda r: tuple(_key(x) for x in r))


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def spark_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns, dtype=object)


def assert_same_rows(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = (), ordered: bool = False):
    expected = duckdb_rows(folder, sql)
    got = spark_pandas(spark_df)
    cols = [c for c in spark_df.columns if c not in ignore]
    assert sorted(cols) == sorted(c for c in expected.columns if c not in ignore), (
        cols, list(expected.columns))
    exp_df = expected.astype(object).where(expected.notna(), None)
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got[cols].itertuples(index=False, name=None)]
        b = [tuple(_norm(v) for v in r) for r in exp_df[cols].itertuples(index=False, name=None)]
    else:
        a = canonical(got, cols)
        b = canonical(exp_df, cols)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if not all(_same(p, q) for p, q in zip(x, y))]
    assert not bad, bad[:5]
