"""Scans, filters, summaries and dashboard series of the stored hourly bars."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cambio.operators import filters
from cambio.operators.dedupe import dedupe_bars as _dedupe
from cambio.plans.arbitrage import DEFAULT_TRIANGLE
from cambio.plans.common import after_newest_bar, current_hourly, stored_hourly


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_hourly(spark, data_dir)


def dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dedupe(stored_hourly(spark, data_dir))


def filter_ticker(spark: SparkSession, data_dir: str, ticker: str = "C:EURUSD") -> DataFrame:
    return filters.filter_ticker(stored_hourly(spark, data_dir), ticker)


def filter_tickers(spark: SparkSession, data_dir: str, tickers: Sequence[str] = DEFAULT_TRIANGLE) -> DataFrame:
    return filters.filter_tickers(stored_hourly(spark, data_dir), tickers)


def filter_time_range(
    spark: SparkSession, data_dir: str, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Current bars in ``[start, end)``; by default the two days before just after the newest bar."""
    current = current_hourly(spark, data_dir)
    if end is None:
        end = after_newest_bar(current, timedelta(hours=1))
    if start is None:
        start = end - timedelta(days=2)
    return filters.filter_time_range(current, start, end)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.select_features(stored_hourly(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return filters.preview_rows(stored_hourly(spark, data_dir), n)


def latest_bars(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    return filters.latest_bars(current_hourly(spark, data_dir), n)


def time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.time_extent(stored_hourly(spark, data_dir))


def price_series(spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None) -> DataFrame:
    return filters.price_series(current_hourly(spark, data_dir), tickers)


def daily_close(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return filters.daily_close(current_hourly(spark, data_dir), start, end)



def pivot_close(spark: SparkSession, data_dir: str, tickers: Sequence[str] = DEFAULT_TRIANGLE) -> DataFrame:
    """Closes of a triangle's legs side by side at each time, one column per ticker."""
    return filters.pivot_close(current_hourly(spark, data_dir), tickers)
