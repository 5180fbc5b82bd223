"""Ticker text: ``C:`` + base currency + quote currency, e.g. ``C:EURUSD``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exact ticker form: no trimming, no case folding; ``\z`` so a trailing newline fails.
TICKER_PATTERN = r"^C:[A-Z]{6}\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def base_of(ticker: str | Column = "ticker") -> Column:
    """Characters 3 to 5: the currency sold."""
    return F.substring(_c(ticker), 3, 3)


def quote_of(ticker: str | Column = "ticker") -> Column:
    """Characters 6 to 8: the currency bought."""
    return F.substring(_c(ticker), 6, 3)


def has_ticker_form(ticker: str | Column = "ticker") -> Column:
    """True for exactly ``C:`` plus six upper-case ASCII letters."""
    return F.coalesce(_c(ticker).rlike(TICKER_PATTERN), F.lit(False))


def is_pair_ticker(ticker: str | Column = "ticker") -> Column:
    """Ticker form with base different from quote: a usable conversion edge."""
    return has_ticker_form(ticker) & (base_of(ticker) != quote_of(ticker))


def make_ticker(base: str | Column, quote: str | Column) -> Column:
    """The ticker converting ``base`` into ``quote``."""
    return F.concat(F.lit("C:"), _c(base), _c(quote))


def split_ticker_columns(ticker: str | Column = "ticker") -> list[Column]:
    """``base``, ``quote`` and ``well_formed`` for any text.

    Text that starts with ``C:`` and has at least four more characters splits into
    the next three characters and the rest, as they are; anything else gives NULLs.
    """
    t = _c(ticker)
    splittable = F.coalesce(t.startswith("C:") & (F.length(t) >= 6), F.lit(False))
    base = F.when(splittable, F.substring(t, 3, 3))
    quote = F.when(splittable, F.substring(t, 6, 1 << 30))
    well_formed = splittable & F.coalesce(
        base.rlike(r"^[A-Z]{3}\z") & quote.rlike(r"^[A-Z]{3}\z"), F.lit(False)
    )
    return [base.alias("base"), quote.alias("quote"), well_formed.alias("well_formed")]
