"""Property checks against brute-force pandas versions, on generated odd rows."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cambio import schemas
from cambio.operators.dedupe import dedupe_bars
from cambio.operators.resample import resample_bars

T0 = datetime(2024, 1, 1)

value = st.one_of(st.none(), st.sampled_from([0.5, 1.0, 1.5, 2.0, float("nan")]))
row = st.tuples(
    st.sampled_from(["C:EURUSD", "C:USDJPY", "C:eurusd"]),
    st.integers(0, 3),  # bar hour
    st.integers(0, 2),  # write minute
    value, value, value,
)


def _bars(spark, rows):
    data = [
        (v3, 1.0, 1.0, v1, v2, 1.0, 1, T0 + timedelta(hours=h), T0 + timedelta(hours=h, minutes=m), tk)
        for tk, h, m, v1, v2, v3 in rows
    ]
    return spark.createDataFrame(data, schemas.BARS)


def _rank_key(r):
    """Newest write first, then larger values; NULL is smallest, NaN largest."""
    def v(x):
        if x is None:
            return (0, 0.0)
        if isinstance(x, float) and math.isnan(x):
            return (2, 0.0)
        return (1, x)
    return (r["created_at"], *[v(r[c]) for c in schemas.VALUE_PRIORITY])


def _norm(r):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_dedupe_equals_brute_force(spark, rows):
    df = _bars(spark, rows)
    want = {}
    for r in df.collect():
        k = (r["ticker"], r["time"])
        if k not in want or _rank_key(r) > _rank_key(want[k]):
            want[k] = r
    got = dedupe_bars(df.repartition(3)).collect()
    assert sorted(map(repr, map(_norm, got))) == sorted(map(repr, map(_norm, want.values())))


minute_row = st.tuples(
    st.sampled_from(["C:EURUSD", "C:USDJPY"]),
    st.integers(0, 150),  # minute offset
    st.floats(0.5, 2.0), st.one_of(st.none(), st.floats(0, 100)), st.one_of(st.none(), st.floats(0.5, 2.0)),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(minute_row, min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1])))
def test_resample_equals_brute_force(spark, rows):
    data = [
        (c, c + 0.1, c - 0.1, c, vol, vw, 2, T0 + timedelta(minutes=m), T0 + timedelta(minutes=m + 1), tk)
        for tk, m, c, vol, vw in rows
    ]
    df = spark.createDataFrame(data, schemas.BARS)
    got = {(r["ticker"], r["time"]): r for r in resample_bars(df.repartition(4)).collect()}
    pdf = pd.DataFrame(data, columns=schemas.BAR_COLUMNS)
    pdf["hour"] = pdf["time"].dt.floor("h")
    assert len(got) == pdf.groupby(["ticker", "hour"]).ngroups
    for (tk, hour), g in pdf.groupby(["ticker", "hour"]):
        g = g.sort_values("time")
        r = got[(tk, hour.to_pydatetime())]
        assert r["opening_price"] == g["opening_price"].iloc[0]
        assert r["closing_price"] == g["closing_price"].iloc[-1]
        assert r["n_minutes"] == len(g)
        both = g.dropna(subset=["volume", "avg_volume_weight"])
        if len(both) == 0 or both["volume"].sum() == 0:
            assert r["avg_volume_weight"] is None
        else:
            want = (both["volume"] * both["avg_volume_weight"]).sum() / both["volume"].sum()
            assert math.isclose(r["avg_volume_weight"], want, rel_tol=1e-9)


def test_grain_parsing():
    from cambio.operators.resample import grain_seconds

    assert grain_seconds("1 hour") == 3600
    assert grain_seconds("15 minutes") == 900
    assert grain_seconds("2 days") == 172800
    import pytest

    with pytest.raises(ValueError):
        grain_seconds("1 month")


def test_quarter_hour_resample_equals_brute_force(spark):
    rows = [("C:EURUSD", m, 1.0 + m / 1000, 10.0 + m, 1.0 + m / 500) for m in range(0, 95, 3)]
    data = [
        (c, c + 0.1, c - 0.1, c, vol, vw, 2, T0 + timedelta(minutes=m), T0 + timedelta(minutes=m + 1), tk)
        for tk, m, c, vol, vw in rows
    ]
    df = spark.createDataFrame(data, schemas.BARS)
    got = {r["time"]: r for r in resample_bars(df, "15 minutes").collect()}
    pdf = pd.DataFrame(data, columns=schemas.BAR_COLUMNS)
    pdf["bucket"] = pdf["time"].dt.floor("15min")
    assert len(got) == pdf["bucket"].nunique()
    for bucket, g in pdf.groupby("bucket"):
        r = got[bucket.to_pydatetime()]
        assert r["n_minutes"] == len(g)
        assert r["closing_price"] == g.sort_values("time")["closing_price"].iloc[-1]
        assert r["volume"] == g["volume"].sum()
