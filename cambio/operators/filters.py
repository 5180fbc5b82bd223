"""Projections, filters, previews and the newest bars of each ticker."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cambio import schemas
from cambio.functions.timefmt import as_utc, instant_col, ts_lit, utc_date


def filter_ticker(bars: DataFrame, ticker: str) -> DataFrame:
    """Rows whose ticker equals ``ticker`` as exact text."""
    return bars.where(F.col("ticker") == F.lit(ticker))


def filter_tickers(bars: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Rows whose ticker is in ``tickers``; repeats in the list change nothing."""
    return bars.where(F.col("ticker").isin(sorted(set(tickers))))


def filter_recent(
    bars: DataFrame, as_of: datetime, lookback: timedelta, same_day: bool = False
) -> DataFrame:
    """Bars with ``time >= as_of - lookback`` (inclusive, no upper cap).

    ``same_day`` also requires the UTC date of ``time`` to equal that of ``as_of``.
    """
    out = bars.where(F.col("time") >= ts_lit(as_utc(as_of) - lookback))
    if same_day:
        out = out.where(utc_date("time") == F.lit(as_utc(as_of).date()))
    return out


def filter_time_range(bars: DataFrame, start, end) -> DataFrame:
    """Half-open range ``start <= time < end`` (datetimes or Columns)."""
    return bars.where((F.col("time") >= instant_col(start)) & (F.col("time") < instant_col(end)))


def select_features(bars: DataFrame) -> DataFrame:
    """``ticker``, ``time`` and the six model inputs in feature order."""
    return bars.select("ticker", "time", *schemas.FEATURES)


def preview_rows(bars: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed total order, so the preview repeats."""
    order = ["time", "ticker", "created_at", *schemas.VALUE_PRIORITY]
    return bars.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def latest_bars(current: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` newest bars of each ticker, ``rank`` 1 the newest.

    The rank filter is planned as a per-partition group limit before the window, so
    a ticker contributes at most ``n`` rows to the final sort.
    """
    w = Window.partitionBy("ticker").orderBy(F.desc("time"))
    return (
        current.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(*schemas.BAR_COLUMNS, "rank")
    )


def time_extent(bars: DataFrame) -> DataFrame:
    """Earliest and latest bar time."""
    return bars.agg(F.min("time").alias("min_time"), F.max("time").alias("max_time"))


def price_series(current: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """``(ticker, time, price)`` for charting; bars with a NULL close are left out."""
    bars = current if tickers is None else filter_tickers(current, tickers)
    return bars.where(F.col("closing_price").isNotNull()).select(
        "ticker", "time", F.col("closing_price").alias("price")
    )


def daily_close(current: DataFrame, start=None, end=None) -> DataFrame:
    """Last non-NULL close of each UTC day per ticker; ``start`` and ``end`` dates inclusive."""
    bars = current.where(F.col("closing_price").isNotNull()).withColumn("day", utc_date("time"))
    if start is not None:
        bars = bars.where(F.col("day") >= F.lit(start))
    if end is not None:
        bars = bars.where(F.col("day") <= F.lit(end))
    return bars.groupBy("ticker", "day").agg(
        F.max_by("closing_price", "time").alias("close"), F.max("time").alias("last_time")
    )


def pivot_close(current: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Time-by-ticker matrix of closes, one column per ticker in the given order.

    The ticker list is passed to ``pivot``, so Spark plans one aggregation and runs
    no extra job to discover the column values.
    """
    wanted = list(dict.fromkeys(tickers))
    return (
        filter_tickers(current, wanted)
        .groupBy("time")
        .pivot("ticker", wanted)
        .agg(F.max("closing_price"))
    )
