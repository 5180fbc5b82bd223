"""Mixing sources to target weights by systematic sampling.

Documents of a source are expected equally often: the source's target over its size.  They
stand in a row, and their expected copies add up along it.  With one random offset per
source, a document is taken once for each whole number that the running sum crosses at it.
The number of copies is therefore off by less than one, and as the row is ordered by size,
the number of words by little more than one document.

A few documents may hold much of a small source.  Those over a twentieth of the target
stand in a row of their own, and the others are expected so often that they make up for
what the large ones take too much or too little.

The running sum is built from blocks of the row, so a source that holds most documents is
still counted by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambio.llm.tables import read
from cambio.session import stage

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: Times that a source may be taken at most.
MOST_COPIES = 2.0
#: Share of its source's target above which a document is sampled apart from the others.
LARGE = 0.05
#: Documents in one block of the running sum, about.
BLOCK_ROWS = 1_000_000


def n_words(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_COPIES,
) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``; one row per source.

    Targets are in proportion to the weights but stop at ``most`` times the source's size;
    the rest is shared by weight among the others until none exceeds its limit.  In the
    order of limit per weight, the level that fills the mix is the largest of the levels
    found by letting the first sources, one more each time, stop at their limits.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    which = (F.row_number().over(listed) - 1) % len(weights) + 1
    limit = F.lit(float(most)) * F.col("source_size")
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everyone = Window.partitionBy()
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    total = F.lit(float(share)) * F.sum("source_size").over(everyone)
    stopped = F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select("source", "source_size", F.row_number().over(listed).alias("number"), F.get(F.array(*map(F.lit, weights)), which - 1).alias("weight"), limit.alias("limit"))
        .withColumn("level", (total - stopped) / weight_left)
        .withColumn("target", F.least("limit", F.max("level").over(everyone) * F.col("weight")))
        .select("source", "number", "source_size", "target")
    )


def mix_sources(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_COPIES,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """How often each document is taken into the mix.

    ``sizes`` has ``doc_id``, ``source`` and ``size``; it is read several times.  Returns it
    with ``source_size``, ``target`` and ``copies``.  Sources named null are one source.
    Repeated rows are separate documents.  A source without words has a target of 0 and its
    documents are not taken.  The same rows and seed give the same copies.
    """
    goal = source_targets(sizes, weights, share, most).withColumnRenamed("source", "goal_of")
    parts = 1 + sizes.count() // block_rows
    docs = (
        sizes.select("doc_id", "source", "size")
        .join(goal, F.col("source").eqNullSafe(F.col("goal_of")))
        .drop("goal_of")
        .withColumns(
            {
                "large": F.col("size") > F.lit(LARGE) * F.col("target"),
                "step": F.floor(4 * F.log2(F.col("size") + F.lit(1.0))),  # of similar size
                "part": F.pmod(F.xxhash64("doc_id"), F.lit(parts)),
            }
        )
    )
    row, block = ["number", "large"], ["number", "large", "step", "part"]
    before = Window.partitionBy(*row).orderBy("step", "part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        docs.groupBy(*block)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(*block, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    )
    inside = F.row_number().over(Window.partitionBy(*block).orderBy("size", "doc_id"))
    placed = stage(
        docs.join(blocks, block).withColumn("place", F.col("rows_before") + inside).drop("rows_before"),
        "mix_places",
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "number"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def crossed(expected: Column) -> Column:
        """Whole numbers that the running sum of expected copies crosses at a document."""
        return F.floor(F.col("place") * expected + offset) - F.floor(
            (F.col("place") - 1) * expected + offset
        )

    over = lambda words, size: F.coalesce(words / F.nullif(size, F.lit(0)), F.lit(0.0))
    even = over(F.col("target"), F.col("source_size"))
    large = F.col("large")
    rest = (
        placed.groupBy("number")
        .agg(
            F.first("target").alias("goal"),
            F.sum(F.when(large, crossed(even) * F.col("size")).otherwise(0)).alias("taken"),
            F.sum(F.when(~large, F.col("size")).otherwise(0)).alias("left"),
        )
        .select(
            "number",
            F.greatest(F.lit(0.0), F.least(F.lit(float(most)), over(F.col("goal") - F.col("taken"), F.col("left")))).alias("expected"),
        )
    )
    return placed.join(rest, "number").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        crossed(F.when(large, even).otherwise(F.col("expected"))).alias("copies"),
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of every document, stored for repeated reads."""
    return stage(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            n_words(F.col("text").cast("string")).alias("size"),
        ),
        "document_sizes",
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes from every document."""
    return mix_sources(document_sizes(read(spark, data_dir, "documents"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
    )
