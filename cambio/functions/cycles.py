"""Arithmetic on currency cycles and triangle legs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cycle_product(r1: str | Column, r2: str | Column, r3: str | Column) -> Column:
    """Round-trip value of converting through three legs; 1 is break-even."""
    return _c(r1) * _c(r2) * _c(r3)


def cycle_value(r1: str | Column, r2: str | Column, r3: str | Column) -> Column:
    """Round-trip value, or minus infinity when any leg has no rate."""
    return F.coalesce(cycle_product(r1, r2, r3), F.lit(float("-inf")))


def spread(r1: str | Column, r2: str | Column, r3: str | Column, formula: str = "product") -> Column:
    """Per-timestamp round-trip profit.

    ``product`` is ``r1 * r2 * r3 - 1``, near 0 at fair prices.  ``ratio`` is
    ``r1 * r2 / r3 - 1``, which divides by the closing leg and so fires without any
    mispricing whenever that leg is below one.
    """
    if formula == "product":
        return cycle_product(r1, r2, r3) - F.lit(1.0)
    if formula == "ratio":
        return F.try_divide(_c(r1) * _c(r2), _c(r3)) - F.lit(1.0)
    raise ValueError(f"unknown spread formula {formula!r}")


def opportunity_label(spread_col: str | Column, threshold: float = 0.01) -> Column:
    """``Opportunity`` when the spread is strictly above the threshold, else ``None`` text."""
    return F.when(_c(spread_col) > F.lit(threshold), F.lit("Opportunity")).otherwise(F.lit("None"))


def rate_text(rate: str | Column) -> Column:
    """Plain decimal text with exactly 8 digits after the point, rounded half away from zero."""
    return _c(rate).cast("decimal(38,8)").cast("string")


def flow_step(frm: str | Column, to: str | Column, rate: str | Column) -> Column:
    """One conversion step, e.g. ``EUR -> USD @ 1.11823400``."""
    return F.concat(_c(frm), F.lit(" -> "), _c(to), F.lit(" @ "), rate_text(rate))


def cycle_path(a: str | Column, b: str | Column, c: str | Column) -> Column:
    """Four-stop path ``a->b->c->a``."""
    return F.concat_ws("->", _c(a), _c(b), _c(c), _c(a))
