"""Batch ingest of landed vendor aggregates: polls, backfills and merges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio import schemas
from cambio.functions.timefmt import as_utc, ts_lit, utc_date
from cambio.operators.dedupe import keep_best, latest_landing, newest_first
from cambio.operators.filters import filter_recent
from cambio.sources.landing import accepted, normalize_bars


def minute_bars(raw: DataFrame) -> DataFrame:
    """Every accepted landing reduced to the one received last per (ticker, time)."""
    return latest_landing(normalize_bars(accepted(raw)))


def poll_bars(
    raw: DataFrame,
    as_of: datetime,
    lookback: timedelta,
    same_day: bool = False,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """The bars a poll at ``as_of`` sees: landed by then, accepted, within the lookback.

    Each (ticker, time) keeps the landing received last before ``as_of``.  All
    tickers are polled in one job unless ``tickers`` narrows it.
    """
    lower_ms = _epoch_ms(as_utc(as_of) - lookback)
    # The same bounds on the raw columns let Parquet skip row groups before any parsing.
    landed = poll_window(raw, as_of, lookback).where(F.col("timestamp") >= F.lit(lower_ms))
    if tickers is not None:
        landed = landed.where(F.col("ticker").isin(sorted(set(tickers))))
    bars = filter_recent(normalize_bars(accepted(landed)), as_of, lookback, same_day)
    return latest_landing(bars)


def poll_window(raw: DataFrame, as_of: datetime, lookback: timedelta) -> DataFrame:
    """Landings that can hold a bar of the poll at ``as_of``: received in ``[as_of - lookback, as_of]``.

    A bar never lands before it starts, so every bar with ``time >= as_of - lookback``
    that has landed by ``as_of`` is inside this window.
    """
    start = as_utc(as_of) - lookback
    return raw.where((F.col("received_at") >= ts_lit(start)) & (F.col("received_at") <= ts_lit(as_of)))


def _epoch_ms(value) -> int:
    from datetime import datetime, timezone

    return int((value - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1000)


def backfill_bars(
    raw: DataFrame, tickers: Sequence[str], start: date, end: date
) -> DataFrame:
    """History for ``tickers`` with UTC dates of time in ``[start, end]``, one bar per hour."""
    lo = _epoch_ms(datetime(start.year, start.month, start.day, tzinfo=timezone.utc))
    hi = _epoch_ms(datetime(end.year, end.month, end.day, tzinfo=timezone.utc) + timedelta(days=1))
    in_range = (F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi))
    bars = normalize_bars(accepted(raw.where(F.col("ticker").isin(sorted(set(tickers))) & in_range)))
    day = utc_date("time")
    return latest_landing(bars.where((day >= F.lit(start)) & (day <= F.lit(end))))


def merge_bars(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored bars plus accepted landings, one newest-written row per (ticker, time).

    Idempotent: merging the same landings into the result again changes nothing.
    """
    candidates = stored.unionByName(normalize_bars(accepted(raw)))
    return keep_best(candidates, ["ticker", "time"], newest_first("created_at"))


def poll_coverage(raw: DataFrame, grain: timedelta, lookback: timedelta) -> DataFrame:
    """What polls at every whole ``grain`` make of the landed bars, one row per ticker.

    A bar is seen by the polls from its landing until ``lookback`` after its start.  So it is
    stored if it had landed by the last of these, in the newest version landed by then, and
    outdated if a later landing changed a value.  No poll needs to be run to know that.
    """
    step = int(grain / timedelta(microseconds=1))
    visible_until = F.unix_micros(F.col("time") + F.lit(lookback))
    in_time = F.unix_micros("created_at") <= visible_until - visible_until % F.lit(step)
    version = F.struct("created_at", *schemas.VALUE_PRIORITY)
    bars = normalize_bars(accepted(raw)).groupBy("ticker", "time").agg(
        F.max(version).alias("newest"), F.max(F.when(in_time, version)).alias("polled")
    )
    values = [F.col(c).dropFields("created_at") for c in ("newest", "polled")]
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count("polled").alias("stored"),
        F.count_if(F.col("polled").isNull()).alias("lost"),
        F.count_if(F.col("polled").isNotNull() & ~values[0].eqNullSafe(values[1])).alias("outdated"),
    )
