"""Comparing a Spark result with a reference result, independent of row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RAW_TABLES = (
    "deposit_cohorts", "deposit_contracts", "new_business", "account_funds", "party_versions",
    "balance_versions", "ledger_entries", "ftp_feed", "option_spreads", "scenario_inputs",
    "book_targets", "market_rates",
)


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each raw table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else v) for v in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns, rel: float = 1e-6, abs_tol: float = 1e-6):
    """Same multiset of rows; floats equal within a relative tolerance."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i} col {c}: {x!r} != {y!r}\n{ra}\n{re_}"
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"row {i} col {c}: {x!r} != {y!r}\n{ra}\n{re_}"
            else:
                if isinstance(x, dt.datetime) and isinstance(y, dt.date) and not isinstance(y, dt.datetime):
                    x = x.date()
                if isinstance(y, dt.datetime) and isinstance(x, dt.date) and not isinstance(x, dt.datetime):
                    y = y.date()
                assert x == y, f"row {i} col {c}: {x!r} != {y!r}\n{ra}\n{re_}"
