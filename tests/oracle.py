"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("regions", "villes", "grossistes", "medicaments", "pharmacies", "patients",
          "ventes", "approvisionnement", "requetes")


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float))
                 else (1, f"{v:.6g}") for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_equal(spark_rows, duck_rows, rel=1e-9, abs_=1e-9):
    """Order-insensitive comparison with a tolerance on floating values."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            return False, f"first difference: spark {a} vs duckdb {b}"
    return True, ""


def assert_matches(df, sql: str, location: str, rel=1e-9, abs_=1e-9):
    con = duck(location)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in names], (df.columns, names)
    ok, msg = rows_equal(df.collect(), expected, rel, abs_)
    assert ok, msg
