"""Streaming jobs: final results equal the batch definition, across batches and restarts."""

from __future__ import annotations

import math
import os
import tempfile
import time
from datetime import datetime, timedelta

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cambio import schemas
from cambio.operators.features import feature_series
from cambio.plans import ingest_sql as IQ
from cambio.plans import streams as P
from cambio.plans import streams_sql as Q
from cambio.sources.landing import reject_bad_rows
from cambio.sources.tables import scan_landings
from cambio.streaming import forecast as SF
from tests.compare import assert_same, duck, rows_of_spark, rows_of_sql

MINUTE = timedelta(minutes=1)


def test_stream_ingest_minute_matches_batch(spark, sf001):
    assert_same(P.stream_ingest_minute(spark, sf001), duck(sf001), Q.STREAM_INGEST_MINUTE_SQL)


def test_stream_ingest_hourly_matches_batch(spark, sf001):
    assert_same(P.stream_ingest_hourly(spark, sf001), duck(sf001), Q.STREAM_INGEST_HOURLY_SQL)


def test_stream_opportunities_matches_batch(spark, sf001):
    assert_same(P.stream_opportunities(spark, sf001), duck(sf001), Q.STREAM_OPPORTUNITIES_SQL)


def test_stream_hourly_rollup_matches_batch(spark, sf001):
    assert_same(P.stream_hourly_rollup(spark, sf001), duck(sf001), IQ.RESAMPLE_BARS_SQL)


def _check_top(got, sf001):
    _, want = rows_of_sql(duck(sf001), Q.STREAM_TOP_ARBITRAGE_SQL)
    _, every = rows_of_sql(duck(sf001), Q.STREAM_TOP_ARBITRAGE_SQL.replace(
        "WHERE time + INTERVAL 1 MINUTE <= (SELECT max(time) FROM bars) - INTERVAL 5 MINUTE", ""))
    _, rows = rows_of_spark(got)
    assert set(want) <= set(rows)
    # Minutes emitted beyond the closed ones must still be right.
    assert set(rows) <= set(every)
    assert len(rows) == len(set(rows))


def test_stream_top_arbitrage_has_every_closed_minute(spark, sf001):
    _check_top(P.stream_top_arbitrage(spark, sf001), sf001)


class Feed:
    """A landing table that receives the rows of another one file by file, as polls would."""

    def __init__(self, source: str, parts: int, order: str = "received_at"):
        self.data_dir = tempfile.mkdtemp(prefix="cambio-feed-")
        self.location = f"{self.data_dir}/out"
        self.folder = f"{self.data_dir}/fx_minute_raw.parquet"
        os.makedirs(self.folder)
        table = pq.read_table(os.path.join(source, "fx_minute_raw.parquet"))
        table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
        step = -(-table.num_rows // parts)
        self.waiting = [table.slice(i * step, step) for i in range(parts)]
        self.landed = 0

    def land(self, files: int) -> None:
        for _ in range(files):
            draft = f"{self.data_dir}/draft"
            pq.write_table(self.waiting[self.landed], draft)
            os.rename(draft, f"{self.folder}/landing-{self.landed:03d}.parquet")
            self.landed += 1


@pytest.mark.parametrize(
    "job, sql",
    [
        (P.stream_ingest_minute, Q.STREAM_INGEST_MINUTE_SQL),
        (P.stream_opportunities, Q.STREAM_OPPORTUNITIES_SQL),
        (P.stream_hourly_rollup, IQ.RESAMPLE_BARS_SQL),
        (P.stream_top_arbitrage, None),
    ],
)
def test_jobs_go_on_where_they_stopped(spark, sf001, job, sql):
    feed = Feed(sf001, 5)
    for files in (2, 3):  # each file is a micro-batch of its own, and the stream stops in between
        feed.land(files)
        got = job(spark, feed.data_dir, location=feed.location, files=1)
    if sql is None:
        _check_top(got, sf001)
    else:
        assert_same(got, duck(sf001), sql)
    rows = got.count()
    assert job(spark, feed.data_dir, location=feed.location).count() == rows
    rejected = spark.read.parquet(f"{feed.location}/quarantine").where("reason <> 'late'")
    assert rejected.count() == reject_bad_rows(scan_landings(spark, feed.folder))[1].count()


def test_the_rollup_takes_landings_in_any_order(spark, sf001):
    """Corrections that land before the minutes they correct, and minutes in price order."""
    feed = Feed(sf001, 4, order="close")
    feed.land(4)
    assert_same(P.stream_hourly_rollup(spark, feed.data_dir, location=feed.location, files=1), duck(sf001), IQ.RESAMPLE_BARS_SQL)


def _bar(ticker: str, close: float, minute: int, landed: int) -> tuple:
    """A made-up landing; ``landed`` counts minutes too."""
    start = datetime(2024, 1, 1)
    return (ticker, close, close, close, close, 1.0, close, 1, 1_704_067_200_000 + 60_000 * minute, start + landed * MINUTE)


def test_a_bar_that_lands_twice_at_once_counts_once(spark):
    """Two versions with one landing time, in two batches: the larger one replaces the other."""
    work = tempfile.mkdtemp(prefix="cambio-ties-")
    legs = [_bar("C:EURUSD", 1.1, 0, 2), _bar("C:USDJPY", 150.0, 0, 2), _bar("C:JPYEUR", 0.0062, 0, 2)]
    counts = []
    for part in (legs, [_bar("C:EURUSD", 1.2, 0, 2)], [_bar("C:EURUSD", 1.3, 0, 3)]):
        spark.createDataFrame(part, schemas.RAW_BARS).coalesce(1).write.mode("append").parquet(f"{work}/fx_minute_raw.parquet")
        flagged = P.stream_opportunities(spark, work, location=f"{work}/flagged").collect()
        top = P.stream_top_arbitrage(spark, work, location=f"{work}/top").collect()
        counts.append((len(flagged), len(top)))
    assert counts == [(1, 1)] * 3
    assert flagged[0]["rate1"] == 1.2 and top[0]["arbitrage_value"] == pytest.approx(1.2 * 150 * 0.0062)


def test_a_batch_reads_only_the_dates_it_touches(spark):
    work = tempfile.mkdtemp(prefix="cambio-dates-")
    place = f"{work}/fx_minute_raw.parquet"
    spark.createDataFrame([_bar("C:EURUSD", 1.1, 0, 1)], schemas.RAW_BARS).write.parquet(place)
    assert P.stream_hourly_rollup(spark, work, location=f"{work}/a").count() == 1
    assert P.stream_ingest_minute(spark, work, location=f"{work}/b").count() == 1
    for folder in (f"{work}/a/minutes", f"{work}/b/bars"):  # a file that no reader could open
        with open(f"{folder}/date=2024-01-01/part-broken.parquet", "w") as f:
            f.write("not a table")
    day = 24 * 60
    spark.createDataFrame([_bar("C:EURUSD", 1.2, day, day + 1)], schemas.RAW_BARS).write.mode("append").parquet(place)
    P.stream_hourly_rollup(spark, work, location=f"{work}/a")
    P.stream_ingest_minute(spark, work, location=f"{work}/b")
    assert all(os.path.isdir(f"{f}/date=2024-01-02") for f in (f"{work}/a/minutes", f"{work}/b/bars"))


def test_a_stream_at_an_interval_goes_on_by_itself(spark):
    work = tempfile.mkdtemp(prefix="cambio-interval-")
    place = f"{work}/fx_minute_raw.parquet"
    spark.createDataFrame([_bar("C:EURUSD", 1.1, 0, 1)], schemas.RAW_BARS).write.parquet(place)
    before = {q.id for q in spark.streams.active}
    P.stream_hourly_rollup(spark, work, location=f"{work}/out", every="1 second")
    (query,) = [q for q in spark.streams.active if q.id not in before]
    try:
        query.processAllAvailable()
        spark.createDataFrame([_bar("C:EURUSD", 1.2, 1, 2)], schemas.RAW_BARS).write.mode("append").parquet(place)
        for _ in range(60):
            query.processAllAvailable()
            rows = P.SR.read_rollup(spark, f"{work}/out").collect()
            if rows[0]["n_minutes"] == 2:
                break
            time.sleep(0.5)
    finally:
        query.stop()
    assert [(r["n_minutes"], r["closing_price"]) for r in rows] == [(2, 1.2)]


def test_stream_forecast_writes_rows_for_touched_modelled_tickers(spark, sf001):
    rows = P.stream_forecast(spark, sf001).collect()
    tickers = {r["ticker"] for r in rows}
    assert tickers and tickers <= {"C:USDEUR", "C:USDGBP", "C:USDJPY"}
    for r in rows:
        assert all(math.isfinite(r[f"price_{h}"]) for h in (1, 2, 3))
        assert r["bar_time"] <= r["prediction_time"]


def test_the_tail_keeps_the_first_landing_of_a_bar():
    nan = math.nan
    bar = lambda t, landed, close, volume=1.0: [t, landed, close, volume, 1.0, 1.0, 1.0, 1.0, 1.0]
    held, counts = SF.merge_tail(np.zeros((0, 9)), np.array([bar(1, 2, 5.0), bar(1, 2, 6.0), bar(2, 3, 7.0, nan), bar(3, 4, 8.0)]), 2, 10)
    assert counts and held[:, [0, 2]].tolist() == [[1, 6], [2, 7], [3, 8]]
    held, counts = SF.merge_tail(held, np.array([bar(3, 5, 9.0), bar(2, 4, 7.0)]), 2, 10)
    assert not counts and held[:, [0, 2]].tolist() == [[1, 6], [2, 7], [3, 8]]
    held, counts = SF.merge_tail(held, np.array([bar(30, 31, 1.0)]), 2, 10)
    assert counts and held[:, 0].tolist() == [3, 30]
