"""Helpers that run reference SQL in DuckDB and compare it with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("patients", "admissions", "chartevents", "diagnoses_icd", "procedures_icd",
          "labevents", "prescriptions", "dose_corrections")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every raw table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "toArray"):
        return [float(x) for x in v.toArray()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, list):
            out.append((2, str([round(x, 6) if isinstance(x, float) else x for x in v])))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_close(x, y, rel) for x, y in zip(a, b)))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[list]]:
    return df.columns, [[_norm(v) for v in r] for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[list]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [[_norm(v) for v in r] for r in res.fetchall()]


def assert_same(spark_df, con, sql: str, rel: float = 1e-9) -> int:
    """Assert equal columns and equal row multisets; returns the row count."""
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: {len(srows)} vs {len(drows)}"
    srows.sort(key=_key)
    drows.sort(key=_key)
    for i, (a, b) in enumerate(zip(srows, drows)):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row {i} differs: {a} vs {b}"
    return len(srows)
