"""Epoch milliseconds to UTC time, ISO-8601 text and calendar date.

These assume the session time zone is UTC (see ``cambio.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_to_time(ms: str | Column = "timestamp") -> Column:
    """UTC instant ``ms`` milliseconds after the epoch; NULL stays NULL."""
    return F.timestamp_millis(_c(ms))


def iso_text(ts: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00``, with ``.SSS`` only when milliseconds are non-zero."""
    t = _c(ts)
    millis = F.date_format(t, "SSS")
    return F.concat(
        F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(millis != "000", F.concat(F.lit("."), millis)).otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant, in UTC."""
    return F.to_date(_c(ts))


def as_utc(value):
    """A parameter datetime as a UTC-aware value; naive datetimes are read as UTC."""
    from datetime import datetime, timezone

    if isinstance(value, datetime):
        return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)
    return value


def ts_lit(value) -> Column:
    """Timestamp literal for an instant given as a (naive = UTC) datetime."""
    return F.lit(as_utc(value)).cast("timestamp")


def instant_col(value) -> Column:
    """An instant given as a (naive = UTC) datetime literal or already as a Column."""
    return value if isinstance(value, Column) else ts_lit(value)
