"""Train/validation splits and mini-batch numbering of training examples.

Positions within a ticker come from ``cambio.operators.series.number_rows``, so no
ticker is ever sorted in one task.  Pseudo-random orders use ``xxhash64`` of a seed
and the example key, which depends only on the data, never on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.functions.timefmt import utc_date
from cambio.operators import series as S

#: Bits dropped from a 64-bit hash to form counting chunks (4,096 chunks per key).
_HASH_CHUNK_SHIFT = 52


def _hash_order(seed: int | Column, *cols: str) -> Column:
    return F.xxhash64(seed if isinstance(seed, Column) else F.lit(seed), *[F.col(c) for c in cols])


def train_val_split(
    examples: DataFrame, fraction: float = 0.8, method: str = "chronological", seed: int = 0
) -> DataFrame:
    """``split`` is ``train`` for exactly ``floor(fraction * n)`` examples of each ticker.

    ``chronological`` trains on the oldest; ``random`` on a seeded pseudo-random set.
    """
    if method == "chronological":
        numbered = S.number_rows(examples, ["ticker"], [F.col("time")], utc_date("time"))
    elif method == "random":
        h = _hash_order(seed, "ticker", "time")
        keyed = examples.withColumn("_h", h)
        numbered = S.number_rows(
            keyed, ["ticker"], [F.col("_h"), F.col("time")], F.shiftright(F.col("_h"), _HASH_CHUNK_SHIFT)
        ).drop("_h")
    else:
        raise ValueError(f"unknown split method {method!r}")
    n = examples.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n"))
    return numbered.join(n, "ticker").withColumn(
        "split",
        F.when(F.col("_rn") <= F.floor(F.col("_n") * F.lit(fraction)), F.lit("train")).otherwise(
            F.lit("validation")
        ),
    ).drop("_rn", "_n")


def assign_batches(split_rows: DataFrame, epoch: int, size: int = 64, seed: int = 0) -> DataFrame:
    """Batch numbers per ticker and split: validation in time order, training reshuffled per epoch."""
    is_val = F.col("split") == "validation"
    micros = F.unix_micros(F.col("time"))
    shuffled = _hash_order(F.lit(seed) * F.lit(1_000_003) + F.lit(epoch), "ticker", "time")
    order = F.when(is_val, micros).otherwise(shuffled)
    chunk = F.when(is_val, F.floor(micros / F.lit(86_400_000_000))).otherwise(
        F.shiftright(shuffled, _HASH_CHUNK_SHIFT)
    )
    keyed = split_rows.withColumn("_o", order)
    numbered = S.number_rows(keyed, ["ticker", "split"], [F.col("_o"), F.col("time")], chunk)
    return numbered.select(
        "ticker", "time", "split",
        F.lit(epoch).cast("int").alias("epoch"),
        F.floor((F.col("_rn") - 1) / F.lit(size)).cast("int").alias("batch"),
    )
