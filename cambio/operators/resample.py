"""Bars at a coarser grain, aggregated from minute bars."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def grain_seconds(grain: str) -> int:
    """Seconds in a fixed grain such as ``"1 hour"`` or ``"15 minutes"``."""
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day|week)s?\s*", grain.lower())
    if not m:
        raise ValueError(f"unsupported grain {grain!r}")
    return int(m.group(1)) * _UNIT_SECONDS[m.group(2)]


def bucket_start(time: str | Column, grain: str) -> Column:
    """Start of the epoch-aligned window of ``grain`` holding ``time``.

    A plain timestamp column, so grouping on it leaves the result hash-partitioned
    by (ticker, time), the partitioning that joins with other bar tables expect.
    """
    t = F.col(time) if isinstance(time, str) else time
    g = grain_seconds(grain) * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(t) / F.lit(g)).cast("long") * F.lit(g))


def resample_bars(minute_bars: DataFrame, grain: str = "1 hour") -> DataFrame:
    """One bar per ticker and epoch-aligned window of ``grain`` that has a minute bar.

    Open is the earliest minute's open and close the latest minute's close; high and
    low are extremes; volume and transactions are sums; VWAP is volume-weighted over
    minutes with both VWAP and volume, NULL when there are none or volume sums to 0.
    Every aggregate is partial-aggregation friendly, so each task pre-combines its
    minutes before the shuffle.
    """
    both = F.col("avg_volume_weight").isNotNull() & F.col("volume").isNotNull()
    return (
        minute_bars.groupBy("ticker", bucket_start("time", grain).alias("bucket"))
        .agg(
            F.min_by("opening_price", "time").alias("opening_price"),
            F.max("highest_price").alias("highest_price"),
            F.min("lowest_price").alias("lowest_price"),
            F.max_by("closing_price", "time").alias("closing_price"),
            F.sum("volume").alias("volume"),
            F.try_divide(
                F.sum(F.when(both, F.col("avg_volume_weight") * F.col("volume"))),
                F.sum(F.when(both, F.col("volume"))),
            ).alias("avg_volume_weight"),
            F.sum("transactions").alias("transactions"),
            F.count(F.lit(1)).alias("n_minutes"),
        )
        .select(
            "ticker",
            F.col("bucket").alias("time"),
            "opening_price", "highest_price", "lowest_price", "closing_price",
            "volume", "avg_volume_weight", "transactions", "n_minutes",
        )
    )


def feed_consistency(hourly: DataFrame, resampled: DataFrame) -> DataFrame:
    """Stored hourly closes next to the closes resampled from minute bars.

    One row per (ticker, hour) present in both with a stored close; ``rel_gap`` is
    ``minute_close / stored_close - 1``, near zero when the two feeds agree.
    """
    h = hourly.where(F.col("closing_price").isNotNull()).select(
        "ticker", "time", F.col("closing_price").alias("stored_close")
    )
    m = resampled.select("ticker", "time", F.col("closing_price").alias("minute_close"), "n_minutes")
    return h.join(m, ["ticker", "time"]).select(
        "ticker", "time", "stored_close", "minute_close", "n_minutes",
        (F.try_divide(F.col("minute_close"), F.col("stored_close")) - F.lit(1.0)).alias("rel_gap"),
    )
