"""Helpers shared by the tests: the data folder, DuckDB views and frame comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = [
    "instruments", "watchlists", "daily_bars", "trade_ticks", "price_payloads", "option_payloads",
    "quote_pages", "corpus_docs", "prompts", "digit_vectors", "model_outcomes", "sampler_draws",
]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (no default)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm_value(float(v), digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x, digits)) for k, x in v.items()))
    return v


def normalise(pdf: pd.DataFrame, digits: int = 9) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v, digits) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, digits: int = 9) -> list[tuple]:
    pdf = pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)
    return normalise(pdf, digits)


def duck_rows(con, sql: str, digits: int = 9) -> list[tuple]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    pdf = pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)
    return normalise(pdf, digits)


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
