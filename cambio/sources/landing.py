"""Validation and normalisation of landed vendor aggregates.

A landing is accepted when its ticker is exactly ``C:`` plus six upper-case ASCII
letters with base different from quote, its epoch-millisecond timestamp is present,
not before 2000-01-01 and not after ``received_at``, and its close is present, not
NaN and positive.  Every other landing gets the first reason it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio import schemas
from cambio.functions.tickers import is_pair_ticker
from cambio.functions.timefmt import epoch_ms_to_time

#: 2000-01-01T00:00:00Z in epoch milliseconds; earlier stamps are seconds or zero.
EARLIEST_VALID_MS = 946_684_800_000

REASONS = ("bad_ticker", "bad_time", "bad_close")


def rejection_reason() -> Column:
    """First failed check of a landing, or NULL when it is accepted."""
    ts = F.col("timestamp")
    # Compare in whole milliseconds so far-future stamps cannot overflow.
    received_ms = F.floor(F.unix_micros(F.col("received_at")) / F.lit(1000))
    bad_time = ts.isNull() | (ts < F.lit(EARLIEST_VALID_MS)) | (ts > received_ms)
    close = F.col("close")
    bad_close = close.isNull() | F.isnan(close) | (close <= F.lit(0.0))
    return (
        F.when(~is_pair_ticker("ticker"), F.lit("bad_ticker"))
        .when(F.coalesce(bad_time, F.lit(True)), F.lit("bad_time"))
        .when(bad_close, F.lit("bad_close"))
    )


def reject_bad_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landings into (accepted, rejected); rejected rows carry ``reason``."""
    tagged = raw.withColumn("reason", rejection_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def accepted(raw: DataFrame) -> DataFrame:
    """Only the landings the bar table accepts."""
    return reject_bad_rows(raw)[0]


def normalize_bars(raw: DataFrame) -> DataFrame:
    """Rename vendor fields to the stored bar schema; ``created_at`` is the landing time.

    No validation: NULL timestamps give NULL times and values pass through as they are.
    """
    renamed = [F.col(src).alias(dst) for src, dst in schemas.RAW_TO_BAR.items()]
    return raw.select(
        *renamed,
        epoch_ms_to_time("timestamp").alias("time"),
        F.col("received_at").alias("created_at"),
        F.col("ticker"),
    ).select(*schemas.BAR_COLUMNS)
