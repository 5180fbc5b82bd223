"""The scheduled hourly run, and the audits of its feeds."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cambio import schemas
from cambio.operators import aligned
from cambio.operators.ingest import poll_coverage
from cambio.plans import arbitrage, forecast, hourly, ingest
from cambio.sources import sinks
from tests.test_cases import T0, bars


def folder() -> str:
    return tempfile.mkdtemp(prefix="cambio-hourly-")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def tables(spark, place):
    found = [sinks.read_replaced(spark, f"{place}/hourly_bars", schemas.BARS)]
    found += [spark.read.parquet(f"{place}/{name}") for name in ("quarantine", "arbitrage", "predictions")]
    return [sorted(map(str, df.collect())) for df in found]


def test_a_run_equals_its_separate_jobs_on_the_merged_bars(spark, sf001):
    got = hourly.hourly_run(spark, sf001).collect()
    as_of = got[0]["run_time"]
    data = folder()
    ingest.upsert_hourly_bars(spark, sf001).write.parquet(f"{data}/fx_hourly_bars.parquet")
    spark.read.parquet(f"{sf001}/forecast_models.parquet").write.parquet(f"{data}/forecast_models.parquet")
    top = arbitrage.arbitrage_snapshot(spark, data).orderBy(F.desc("arbitrage_value"), "ticker1", "ticker2", "ticker3").collect()
    expected = {
        ("arbitrage", i + 1, "->".join([r["ticker1"], r["ticker2"], r["ticker3"], r["ticker1"]])): r["arbitrage_value"]
        for i, r in enumerate(top)
    }
    for r in forecast.forecast_job(spark, data).collect():
        expected |= {("forecast", h, r["ticker"]): r[f"price_{h}"] for h in (1, 2, 3)}
    assert {(r["kind"], r["position"], r["name"]): r["value"] for r in got} == pytest.approx(expected, rel=1e-12)
    assert {r["run_time"] for r in got} == {as_of}


def test_runs_repeat_and_follow_each_other(spark, sf001):
    last = hourly._last_landing(spark, sf001)
    place, once = folder(), folder()
    hourly.hourly_run(spark, sf001, as_of=last - timedelta(days=20), location=place)
    first = rows(hourly.hourly_run(spark, sf001, location=place))
    assert {r[0] for r in first} == {"arbitrage", "forecast"}
    before = tables(spark, place)
    assert rows(hourly.hourly_run(spark, sf001, location=place)) == first
    assert tables(spark, place) == before
    hourly.hourly_run(spark, sf001, location=once)
    assert tables(spark, once)[:2] == before[:2]


def test_a_broken_run_is_completed(spark, sf001, monkeypatch):
    place = folder()

    def lost(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(sinks, "append_predictions", lost)
        with pytest.raises(RuntimeError):
            hourly.hourly_run(spark, sf001, location=place)
    assert rows(hourly.hourly_run(spark, sf001, location=place)) == rows(hourly.hourly_run(spark, sf001))


def test_one_bad_quote_is_named_alone(spark):
    worth = {"EUR": 1.1, "GBP": 1.3, "JPY": 0.0065, "USD": 1.0, "CHF": 1.15}
    fair = {f"C:{a}{b}": worth[a] / worth[b] for a in worth for b in worth if a != b}
    quotes = [(t, T0, c * (1.05 if t == "C:EURJPY" else 1.0)) for t, c in fair.items()]
    # Too few routes to judge by, and tickers and closes that are none.
    quotes += [("C:EURUSD", T0 + timedelta(minutes=1), 9.0), ("C:USDEUR", T0 + timedelta(minutes=1), 1.0)]
    quotes += [("C:AAAAAA", T0, 1.0), ("EURUSD", T0, 1.0), ("C:EURSEK", T0, float("nan")), ("C:SEKUSD", T0, None), ("C:SEKEUR", T0, 0.0)]
    (found,) = aligned.mispriced_quotes(bars(spark, quotes)).collect()
    assert found["ticker"] == "C:EURJPY" and found["n_routes"] == 4
    assert found["gap"] == pytest.approx(0.05) and found["implied_rate"] == pytest.approx(fair["C:EURJPY"])


def test_coverage_of_late_and_corrected_landings(spark):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)

    def landing(minute, close, after):
        at = start + timedelta(minutes=minute)
        return ("C:EURUSD", close, close, close, close, 1.0, None, 1, int(at.timestamp() * 1000), at + timedelta(seconds=after))

    # Made-up landings: on time; on the last poll; one second too late; corrected in time; corrected too late.
    raw = [landing(0, 1.0, 60), landing(1, 1.0, 300), landing(2, 1.0, 301), landing(3, 1.0, 60), landing(3, 2.0, 200)]
    raw += [landing(4, 1.0, 60), landing(4, 2.0, 400), landing(5, 1.0, 60), landing(5, 1.0, 400)]
    df = spark.createDataFrame(raw + raw[:2], schemas.RAW_BARS)
    minute = timedelta(minutes=1)
    assert [tuple(r) for r in poll_coverage(df, minute, 5 * minute).collect()] == [("C:EURUSD", 6, 5, 1, 1)]
    assert [tuple(r) for r in poll_coverage(df, minute, 6 * minute).collect()] == [("C:EURUSD", 6, 6, 0, 1)]
    assert poll_coverage(df.limit(0), minute, minute).isEmpty()
