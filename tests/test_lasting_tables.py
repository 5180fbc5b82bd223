"""Jobs that write: quarantine contents, lasting tables, and odd landings and models."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cambio import schemas
from cambio.plans import arbitrage, forecast, ingest
from cambio.sources.landing import reject_bad_rows
from cambio.sources.tables import scan_landings
from cambio.streaming import ingest as SI

MINUTE = timedelta(minutes=1)


def folder() -> str:
    return tempfile.mkdtemp(prefix="cambio-lasting-")


@pytest.mark.parametrize("job, table", [(ingest.ingest_minute_poll, "fx_minute_raw"), (ingest.ingest_hourly_poll, "fx_hourly_raw")])
def test_polls_quarantine_every_rejected_landing_once(spark, sf001, job, table):
    raw = scan_landings(spark, f"{sf001}/{table}.parquet")
    as_of = raw.agg(F.max("received_at")).first()[0]
    middle = as_of - timedelta(days=2000)
    place = folder()
    for at in (middle, as_of, as_of):
        job(spark, sf001, as_of=at.replace(tzinfo=timezone.utc), location=place)
    kept = spark.read.parquet(f"{place}/quarantine")
    expected = reject_bad_rows(raw)[1]
    assert kept.count() == expected.count() > 0
    assert dict(kept.groupBy("reason").count().collect()) == dict(expected.groupBy("reason").count().collect())


def test_polls_accumulate_in_one_table(spark, sf001):
    raw = scan_landings(spark, f"{sf001}/fx_minute_raw.parquet")
    last = ingest._default_poll_time(raw, MINUTE)
    place = folder()
    first = ingest.ingest_minute_poll(spark, sf001, as_of=last - 5 * MINUTE, lookback=4 * MINUTE, location=place).count()
    both = ingest.ingest_minute_poll(spark, sf001, as_of=last, lookback=4 * MINUTE, location=place).count()
    assert both == first + ingest.ingest_minute_poll(spark, sf001, as_of=last, lookback=4 * MINUTE).count() > first > 0


def test_a_repeated_merge_changes_nothing(spark, sf0001):
    place = folder()
    first = ingest.upsert_hourly_bars(spark, sf0001, location=place)
    again = ingest.upsert_hourly_bars(spark, sf0001, location=place)
    assert again.count() == first.count() > 0 and again.exceptAll(first).isEmpty()


def test_a_poll_without_accepted_landings_still_quarantines(spark):
    data, place = folder(), folder()
    got = datetime(2024, 1, 1, 0, 1)
    # Made-up landings with malformed tickers.
    rows = [("EURUSD", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1_704_067_200_000, got)] * 2
    spark.createDataFrame(rows, schemas.RAW_BARS).write.parquet(f"{data}/fx_minute_raw.parquet")
    assert ingest.ingest_minute_poll(spark, data, location=place).isEmpty()
    assert spark.read.parquet(f"{place}/quarantine").count() == 2


def test_dates_get_few_files(spark, sf001):
    place = folder()
    ingest.ingest_minute_poll(spark, sf001, lookback=timedelta(days=9000), location=place)
    dates = [d for d in os.listdir(f"{place}/bars") if d.startswith("date=")]
    files = [sum(f.endswith(".parquet") for f in os.listdir(f"{place}/bars/{d}")) for d in dates]
    assert len(dates) > 10 and max(files) <= 2


def test_an_incomplete_model_is_reported_and_left_out(spark, sf0001):
    data = folder()
    models = spark.read.parquet(f"{sf0001}/forecast_models.parquet")
    bad = F.when(F.col("ticker") == "C:USDJPY", F.map_filter("weights", lambda k, v: k != "fc.bias")).otherwise(F.col("weights"))
    models.withColumn("weights", bad).write.parquet(f"{data}/forecast_models.parquet")
    spark.read.parquet(f"{sf0001}/fx_hourly_bars.parquet").write.parquet(f"{data}/fx_hourly_bars.parquet")
    checked = {r["ticker"]: r["valid"] for r in forecast.load_models(spark, data).collect()}
    assert checked == {"C:USDEUR": True, "C:USDGBP": True, "C:USDJPY": False}
    scored = {r["ticker"] for r in forecast.score_sequences(spark, data).select("ticker").distinct().collect()}
    assert "C:USDJPY" not in scored


@pytest.mark.parametrize("files", [1, 2])
def test_ties_do_not_depend_on_batches(spark, files):
    work = folder()
    start = datetime(2024, 1, 1)
    ms = 1_704_067_200_000
    # Made-up landings received at the same instant.
    rows = [("C:EURUSD", 1.0, 1.0, 1.0, c, 1.0, 1.0, 1, ms, start + 2 * MINUTE) for c in (1.0, 2.0)]
    for part in ([rows] if files == 1 else [[r] for r in rows]):
        spark.createDataFrame(part, schemas.RAW_BARS).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        SI.stream_ingest(
            SI.read_landings(spark, f"{work}/landing"), f"{work}/bars", f"{work}/quarantine", f"{work}/ck", MINUTE, 5 * MINUTE
        ).awaitTermination()
    assert [r["closing_price"] for r in SI.read_bar_sink(spark, f"{work}/bars").collect()] == [2.0]


def test_a_day_of_arbitrage_runs_once(spark, sf0001):
    place = folder()
    whole = arbitrage.arbitrage_history(spark, sf0001)
    days = sorted({r[0] for r in whole.select(F.date_sub("created_at", 1)).distinct().collect()})
    middle = days[len(days) // 2]
    some = arbitrage.arbitrage_history(spark, sf0001, start=middle, end=middle, location=place)
    assert {r[0] for r in some.select(F.date_sub("created_at", 1)).distinct().collect()} == {middle}
    for _ in range(2):  # the rest of the days, then nothing new
        every = arbitrage.arbitrage_history(spark, sf0001, location=place)
        assert every.exceptAll(whole).isEmpty() and every.count() == whole.count()


def test_snapshots_accumulate(spark, sf0001):
    place = folder()
    for hour in (1, 2, 2):
        rows = arbitrage.arbitrage_snapshot(spark, sf0001, as_of=datetime(2024, 5, 10, hour), location=place)
    assert rows.count() == 6 and rows.select("created_at").distinct().count() == 2


def test_a_rejected_landing_that_turns_up_late_is_kept(spark):
    """Also one that was received when others already in quarantine were."""
    data, place = folder(), folder()
    got = datetime(2024, 1, 1, 0, 1)
    # Made-up landings with malformed tickers.
    bad = lambda ticker: (ticker, 1.0, 1.0, 1.0, 1.0, 1.0, float("nan"), None, 1_704_067_200_000, got)
    for rows in ([bad("EURUSD")] * 2, [bad("USD")], [bad("EURUSD")]):
        spark.createDataFrame(rows, schemas.RAW_BARS).write.mode("append").parquet(f"{data}/fx_minute_raw.parquet")
        for _ in range(2):
            ingest.ingest_minute_poll(spark, data, location=place)
    kept = spark.read.parquet(f"{place}/quarantine").groupBy("ticker").count().collect()
    assert dict(kept) == {"EURUSD": 3, "USD": 1}


def test_overlapping_polls_return_each_bar_once(spark, sf001):
    last = ingest._default_poll_time(scan_landings(spark, f"{sf001}/fx_minute_raw.parquet"), MINUTE)
    place = folder()
    for at in (last - 2 * MINUTE, last, last):
        both = ingest.ingest_minute_poll(spark, sf001, as_of=at, location=place)
    assert both.count() == both.select("ticker", "time").distinct().count() > 0
    newest = ingest.ingest_minute_poll(spark, sf001, as_of=last)
    assert newest.exceptAll(both).isEmpty()
