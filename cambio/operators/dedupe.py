"""Keep one row per key, choosing by an explicit total order.

The choice is a grouped ``max`` over a struct whose leading fields rank the rows.  Spark
combines within each task before the shuffle, and a key's rows are never held together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio import schemas


def keep_best(df: DataFrame, keys: Sequence[str], rank: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row whose ``rank`` values are largest, the first one counting most.

    A rank is an expression or the name of a column.  Struct order puts NULL below any
    value, so a NULL loses a tie.  Rows equal in ``rank`` are then compared on their
    remaining columns, making the pick total.  Each named column is carried once.
    """
    named = [r for r in rank if isinstance(r, str)]
    others = [c for c in df.columns if c not in keys and c not in named]
    fields = [r if isinstance(r, str) else r.alias(f"_rank{i}") for i, r in enumerate(rank)]
    kept = [c if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns]
    return df.groupBy(*keys).agg(F.max(F.struct(*fields, *others)).alias("_best")).select(*kept)


def newest_first(recency: str) -> list[Column | str]:
    """Rank by newest ``recency``, then larger values in the bar tie-break order."""
    return [recency, *schemas.VALUE_PRIORITY]


def earliest_first(recency: str) -> list[Column | str]:
    """Rank by earliest ``recency``, then larger values in the bar tie-break order."""
    return [-F.unix_micros(F.col(recency)), *schemas.VALUE_PRIORITY]


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """Current bars: the newest-written row per (ticker, time)."""
    return keep_best(bars, ["ticker", "time"], newest_first("created_at"))


def latest_landing(bars: DataFrame) -> DataFrame:
    """Per (ticker, time), the normalised landing received last."""
    return keep_best(bars, ["ticker", "time"], newest_first("created_at"))


def first_landing(bars: DataFrame) -> DataFrame:
    """Per (ticker, time), the normalised landing received first."""
    return keep_best(bars, ["ticker", "time"], earliest_first("created_at"))
