"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    import os

    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        # DuckDB hands DATE columns to pandas as midnight timestamps.
        return ("ts", dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (decimal.Decimal,)):
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(records: list, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    return rows_of([r.asDict(recursive=False) for r in df.collect()], cols)


def duck_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return rows_of(pdf.to_dict("records"), columns)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark={len(a)} duck={len(b)} only_spark={only_a} only_duck={only_b}"
