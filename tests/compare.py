"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["fx_minute_bars", "fx_minute_raw", "fx_hourly_raw", "fx_hourly_bars", "fx_hourly_history", "forecast_models"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round((v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1e6))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(v):
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        if math.isinf(v):
            return (1, str(v))
        return (0, f"{v:.6g}")
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    if v is None:
        return (-1, "")
    return (4, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return _close(float(a), float(b))
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    cols = table.column_names
    return cols, [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    table = result.to_arrow_table() if hasattr(result, "to_arrow_table") else result.arrow()
    cols = table.column_names
    return cols, [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]


def assert_same(df, con, sql: str) -> int:
    """Same columns in the same order and the same multiset of rows."""
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_sql(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    srows.sort(key=lambda r: tuple(_key(x) for x in r))
    drows.sort(key=lambda r: tuple(_key(x) for x in r))
    for a, b in zip(srows, drows):
        assert _close(a, b), f"rows differ:\n spark {a}\n sql   {b}"
    return len(srows)
