"""Comparing a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("drive_snapshots", "snapshot_files", "archives", "drive_placements")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    import datetime as dt
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _rows(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((3, 0.0, ""))
        elif isinstance(v, (bool, int, float)):
            out.append((0, round(float(v), 6), ""))
        elif isinstance(v, str):
            out.append((1, 0.0, v))
        else:
            out.append((2, 0.0, str(v)[:19]))
    return tuple(out)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    """Same column names, same multiset of rows (floats compared with tolerance)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(_rows(got, got.columns), key=_key)
    b = sorted(_rows(expected, expected.columns), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    # Sorting by repr can interleave floats differently; fall back to greedy matching on floats.
    mismatches = []
    for x, y in zip(a, b):
        if not _row_eq(x, y, rel, abs_tol):
            mismatches.append((x, y))
    if mismatches:
        remaining = list(b)
        bad = []
        for x in a:
            for i, y in enumerate(remaining):
                if _row_eq(x, y, rel, abs_tol):
                    remaining.pop(i)
                    break
            else:
                bad.append(x)
        assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]} vs {remaining[:3]}"


def _row_eq(x, y, rel, abs_tol):
    for u, v in zip(x, y):
        if u is None or v is None:
            if not (u is None and v is None):
                return False
        elif isinstance(u, float) or isinstance(v, float):
            if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif isinstance(u, bool) or isinstance(v, bool):
            if bool(u) != bool(v):
                return False
        elif hasattr(u, "isoformat") and hasattr(v, "isoformat"):
            if str(u)[:19] != str(v)[:19]:
                return False
        elif u != v:
            return False
    return True


def check_against_sql(spark_df, folder: str, sql: str, **tol):
    assert_same_rows(spark_df, duck(folder, sql), **tol)
