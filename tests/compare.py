"""Compare a DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("incident_reports", "temperature_obs", "rainfall_obs", "humidity_obs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), places)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, places) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def rows(pdf: pd.DataFrame, places: int) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, places) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df, places: int = 6) -> tuple[list[str], list[tuple]]:
    recs = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([[r[c] for c in cols] for r in recs], columns=cols, dtype=object)
    return cols, rows(pdf, places)


def assert_matches(df, sql: str, data_dir: str, places: int = 6) -> None:
    cols, got = spark_rows(df, places)
    con = duck(data_dir)
    cur = con.execute(sql)
    ref_cols = [d[0] for d in cur.description]
    ref = pd.DataFrame(cur.fetchall(), columns=ref_cols, dtype=object)
    assert ref_cols == cols, f"columns differ: {ref_cols} vs {cols}"
    want = rows(ref, places)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n spark  {g}\n duckdb {w}"
