"""Row-offset windows over long per-ticker series without one task per ticker.

A window partitioned by ticker alone sends a ticker's whole history to one task; a
ticker holding a third of all rows would then stall the job.  Instead:

1. ``number_rows`` gives each row its 1-based position within its key.  Rows are
   counted per (key, chunk), where ``chunk`` is monotone in the order (the UTC day
   by default); prefix sums over the small count table give each chunk's offset,
   and a window over (key, chunk) numbers rows inside it.
2. ``with_context`` cuts each key's numbered series into blocks of ``block_rows``
   rows and copies the last ``before`` rows of every block into the next block and
   the first ``after`` rows into the previous one, marked ``_core = false``.

A window partitioned by (key, ``_block``) and ordered by ``_rn`` then sees, for each
core row, exactly the rows ``before`` above and ``after`` below it, so ``lag``,
``lead`` and bounded frames are exact while every task holds at most
``block_rows + before + after`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

#: Rows per window block; a block is one window partition of bounded size.
DEFAULT_BLOCK_ROWS = 200_000


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    chunk: Column,
) -> DataFrame:
    """Add ``_rn``, the 1-based position of each row within ``keys`` by ``order``.

    ``order`` must be a total order within a key, and ``chunk`` non-decreasing in it.
    """
    keys = list(keys)
    d = df.withColumn("_chunk", chunk)
    counts = d.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    return (
        d.join(offsets, [*keys, "_chunk"])
        .withColumn("_rn", F.col("_off") + F.row_number().over(inside))
        .drop("_chunk", "_off")
    )


def with_context(
    numbered: DataFrame, before: int, after: int, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Assign ``_block`` and copy ``before``/``after`` context rows across block edges."""
    if not (0 <= before < block_rows and 0 <= after < block_rows):
        raise ValueError("context must be smaller than a block")
    pos = F.col("_rn") - 1
    blk = F.floor(pos / F.lit(block_rows))
    within = pos - blk * F.lit(block_rows)
    copies = F.concat(
        F.array(F.struct(blk.alias("_block"), F.lit(True).alias("_core"))),
        F.when(
            within >= F.lit(block_rows - before),
            F.array(F.struct((blk + 1).alias("_block"), F.lit(False).alias("_core"))),
        ).otherwise(F.array().cast("array<struct<_block:bigint,_core:boolean>>")),
        F.when(
            (within < F.lit(after)) & (blk > 0),
            F.array(F.struct((blk - 1).alias("_block"), F.lit(False).alias("_core"))),
        ).otherwise(F.array().cast("array<struct<_block:bigint,_core:boolean>>")),
    )
    cols = [c for c in numbered.columns]
    return numbered.select(*cols, F.inline(copies))


def block_window(keys: Sequence[str]) -> Window:
    """The window to use over ``with_context`` output."""
    return Window.partitionBy(*keys, "_block").orderBy("_rn")
