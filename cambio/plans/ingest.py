"""Ingest jobs over landed vendor aggregates: polls, backfill, merge, resample."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio import schemas
from cambio.functions.tickers import split_ticker_columns
from cambio.functions.timefmt import epoch_ms_to_time, iso_text, ts_lit, utc_date
from cambio.operators import aligned, graph, ingest, resample
from cambio.operators.dedupe import latest_landing
from cambio.plans.common import current_hourly, hourly_landings, minute_landings, scalar, stored_hourly
from cambio.session import run_folder, stage
from cambio.sources import landing, sinks

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

#: Default ingest universe: every ordered pair of EUR, GBP, JPY and USD.
INGEST_CURRENCIES = ["EUR", "GBP", "JPY", "USD"]
INGEST_TICKERS = [f"C:{b}{q}" for b in INGEST_CURRENCIES for q in INGEST_CURRENCIES if b != q]

#: Default backfill span, UTC dates, both inclusive.
BACKFILL_START = date(2023, 3, 1)
BACKFILL_END = date(2024, 5, 6)


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.distinct_tickers(minute_landings(spark, data_dir))


def split_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = minute_landings(spark, data_dir).select("ticker").distinct()
    return texts.select("ticker", *split_ticker_columns("ticker"))


def epoch_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    stamps = minute_landings(spark, data_dir).select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    t = epoch_ms_to_time("timestamp")
    return stamps.select("timestamp", t.alias("time"), iso_text(t).alias("time_text"), utc_date(t).alias("day"))


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.normalize_bars(minute_landings(spark, data_dir))


def reject_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.reject_bad_rows(minute_landings(spark, data_dir))[1]


def _default_poll_time(raw: DataFrame, grain: timedelta) -> datetime:
    """Just after the newest accepted bar closes; without one, when the last landing came."""
    newest = scalar(landing.accepted(raw), F.max("timestamp"))
    if newest is None:
        newest = scalar(raw, F.max(F.unix_millis("received_at"))) or 0
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=newest) + grain


def run_poll(
    spark: SparkSession,
    raw: DataFrame,
    name: str,
    as_of: datetime,
    lookback: timedelta,
    same_day: bool,
    location: str | None = None,
) -> DataFrame:
    """Quarantine rejects, append the poll's bars by UTC date, return the bar table.

    All rejected landings received by ``as_of`` go to quarantine, however short the
    lookback.  With a ``location``, polls accumulate in one lasting table there, which is
    returned with the newest version of every bar.
    """
    folder = location or run_folder(spark, name)
    received = raw.where(F.col("received_at") <= ts_lit(as_of))
    sinks.write_quarantine(landing.reject_bad_rows(received)[1], f"{folder}/quarantine")
    sinks.append_bars(ingest.poll_bars(raw, as_of, lookback, same_day), f"{folder}/bars")
    return latest_landing(sinks.read_partitioned(spark, f"{folder}/bars", schemas.BARS))


def ingest_minute_poll(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None,
    lookback: timedelta = 5 * MINUTE, same_day: bool = False, location: str | None = None,
) -> DataFrame:
    raw = minute_landings(spark, data_dir)
    as_of = as_of or _default_poll_time(raw, MINUTE)
    return run_poll(spark, raw, "minute_poll", as_of, lookback, same_day, location)


def filter_recent_same_day_as_written(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, lookback: timedelta = 5 * MINUTE
) -> DataFrame:
    """The minute poll with its lookback also cut at the start of the poll's UTC day."""
    raw = minute_landings(spark, data_dir)
    as_of = as_of or _default_poll_time(raw, MINUTE)
    return ingest.poll_bars(raw, as_of, lookback, same_day=True)


def ingest_hourly_poll(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None,
    lookback: timedelta = HOUR, same_day: bool = False, location: str | None = None,
) -> DataFrame:
    raw = hourly_landings(spark, data_dir)
    as_of = as_of or _default_poll_time(raw, HOUR)
    return run_poll(spark, raw, "hourly_poll", as_of, lookback, same_day, location)


def backfill_hourly(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] = INGEST_TICKERS,
    start: date = BACKFILL_START, end: date = BACKFILL_END, location: str | None = None,
) -> DataFrame:
    """Hourly history of ``tickers``; with a ``location``, backfills accumulate in one table there."""
    raw = hourly_landings(spark, data_dir)
    folder = location or run_folder(spark, "backfill")
    sinks.write_quarantine(landing.reject_bad_rows(raw)[1], f"{folder}/quarantine")
    sinks.append_bars(ingest.backfill_bars(raw, tickers, start, end), f"{folder}/bars")
    return latest_landing(sinks.read_partitioned(spark, f"{folder}/bars", schemas.BARS))


def upsert_hourly_bars(
    spark: SparkSession, data_dir: str, location: str | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Merge the hourly landings into the stored table and publish the result atomically.

    With a ``location``, the table lasts there: the first run starts from the stored bars,
    later ones from the table that the last run published.  With ``as_of``, landings received
    after it are left for a later run.
    """
    raw = hourly_landings(spark, data_dir)
    if as_of is not None:
        raw = raw.where(F.col("received_at") <= ts_lit(as_of))
    folder = location or run_folder(spark, "hourly_upsert")
    table = f"{folder}/hourly_bars"
    stored = (
        sinks.read_replaced(spark, table, schemas.BARS)
        if sinks.live_snapshot(spark, table)
        else stored_hourly(spark, data_dir)
    )
    sinks.write_quarantine(landing.reject_bad_rows(raw)[1], f"{folder}/quarantine")
    sinks.replace_table(ingest.merge_bars(stored, raw), table)
    return sinks.read_replaced(spark, f"{folder}/hourly_bars", schemas.BARS)


def resample_bars(spark: SparkSession, data_dir: str, grain: str = "1 hour") -> DataFrame:
    return resample.resample_bars(ingest.minute_bars(minute_landings(spark, data_dir)), grain)


def minute_triangle_scan(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Complete cycles at every minute; edges come from a ticker-only scan of the landings."""
    raw = minute_landings(spark, data_dir)
    edges = stage(graph.pair_edges(raw.select("ticker")), "edges")
    return aligned.complete_cycle_scan(ingest.minute_bars(raw), threshold, edges)


def hourly_minute_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the two feeds: stored hourly closes against hours resampled from minute bars."""
    resampled = resample.resample_bars(ingest.minute_bars(minute_landings(spark, data_dir)), "1 hour")
    return resample.feed_consistency(current_hourly(spark, data_dir), resampled)


def cycle_spread_stats(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """How often each cycle is complete at a minute, how far it strays, how often it fires."""
    return aligned.cycle_spread_stats(minute_triangle_scan(spark, data_dir, threshold))


def poll_coverage(
    spark: SparkSession, data_dir: str, minute_lookback: timedelta = 5 * MINUTE, hourly_lookback: timedelta = HOUR
) -> DataFrame:
    """Audit of both polls: how many landed bars they store, miss, or keep in an outdated version."""
    feeds = [
        ("minute", minute_landings(spark, data_dir), MINUTE, minute_lookback),
        ("hourly", hourly_landings(spark, data_dir), HOUR, hourly_lookback),
    ]
    minute, hourly = (
        ingest.poll_coverage(raw, grain, lookback).select(F.lit(feed).alias("feed"), "*") for feed, raw, grain, lookback in feeds
    )
    return minute.unionByName(hourly)
