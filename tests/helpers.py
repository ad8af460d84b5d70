"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ("media_weeks", "spend_lines", "plan_units", "markets", "channel_overrides", "budget_plans",
          "score_requests", "scenario_plans", "model_specs")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys, rtol=1e-9, atol=1e-9):
    """Same multiset of rows on ``actual``'s columns, floats within tolerance, NaN matching NULL."""
    cols = list(actual.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"expected result lacks {missing}"
    a = actual[cols].map(_norm) if hasattr(actual, "map") else actual[cols].applymap(_norm)
    e = expected[cols].map(_norm) if hasattr(expected, "map") else expected[cols].applymap(_norm)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    a = a.sort_values(list(keys), kind="mergesort").reset_index(drop=True)
    e = e.sort_values(list(keys), kind="mergesort").reset_index(drop=True)
    def null(v):
        return v is None or (isinstance(v, float) and np.isnan(v))

    for c in cols:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            if null(x) or null(y):
                assert null(x) and null(y), f"{c} row {i}: {x!r} != {y!r} ({a.loc[i, list(keys)].tolist()})"
            elif isinstance(x, float) or isinstance(y, float):
                assert abs(float(x) - float(y)) <= atol + rtol * abs(float(y)), \
                    f"{c} row {i}: {x!r} != {y!r} ({a.loc[i, list(keys)].tolist()})"
            else:
                assert x == y, f"{c} row {i}: {x!r} != {y!r}"


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
