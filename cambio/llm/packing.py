"""Best-fit packing of documents into training sequences, with conflicts.

Documents are dealt into shards of bounded size, and each shard is packed by one task,
longest documents first.  A bin carries two bitmaps: one of the sources and one of the
groups of duplicates that it holds.  Bins are ordered by the room they have left.  For each
document the search begins at the tightest bin with room for it and goes on to the next
larger ones until one has no conflict; if none has, a new bin is opened.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.mixing import n_words
from cambio.llm.tables import read
from cambio.session import stage

#: Words in a training sequence.
CAPACITY = 2048
#: Documents of one source that a sequence may hold.
PER_SOURCE = 4
#: Documents in one shard, about; a task packs one shard at a time.
SHARD_ROWS = 4096


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    capacity: int,
    per_source: int,
) -> list[int]:
    """The bin of each item; items must come in the order in which they are to be placed.

    ``sources`` and ``clusters`` are small whole numbers, the bits of the bitmaps.  A source
    has ``per_source`` bits, which its items in a bin use up one by one.  A cluster of -1
    conflicts with nothing.
    """
    room: list[tuple[int, int]] = []  # (room left, bin), in order
    held_sources: list[int] = []
    held_clusters: list[int] = []
    all_of_one = (1 << per_source) - 1
    out = []
    for size, source, cluster in zip(sizes, sources, clusters):
        full = all_of_one << per_source * source
        bit = 1 << cluster if cluster >= 0 else 0
        for at in range(bisect_left(room, (size, -1)), len(room)):
            left, chosen = room[at]
            if held_sources[chosen] & full != full and not held_clusters[chosen] & bit:
                del room[at]
                break
        else:
            left, chosen = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        used = (held_sources[chosen] & full) >> per_source * source
        held_sources[chosen] |= (used + 1) << per_source * source
        held_clusters[chosen] |= bit
        if left > size:
            insort(room, (left - size, chosen))
        out.append(chosen)
    return out


def _numbered(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _pack(capacity: int, per_source: int):
    def run(table: pa.Table) -> pa.Table:
        size, source, cluster, ids = (
            table.column(c).to_numpy() for c in ("size", "source_key", "cluster", "row_id")
        )
        order = np.lexsort((ids, -(size % capacity)))
        size, source, cluster = size[order], _numbered(source[order]), cluster[order]
        _, group, times = np.unique(cluster, return_inverse=True, return_counts=True)
        # Only groups with two members in this shard can conflict; they get a bit each.
        bits = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[group]
        whole, rest = size // capacity, size % capacity
        tail = np.flatnonzero((rest > 0) | (size == 0))
        shared = np.full(len(size), -1)
        shared[tail] = best_fit(
            rest[tail].tolist(), source[tail].tolist(), bits[tail].tolist(), capacity, per_source
        )
        # A long document fills bins of its own, numbered after the shared ones.
        first = shared.max(initial=-1) + 1 + np.cumsum(whole) - whole
        return table.take(pa.array(order)).select(["doc_id", "size", "source", "shard"]).append_column(
            "bin", pa.array(shared, pa.int64())
        ).append_column("first_full", pa.array(first, pa.int64()))

    return run


def pack(
    items: DataFrame,
    capacity: int = CAPACITY,
    per_source: int = PER_SOURCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Assign every document to bins of ``capacity``.

    ``items`` has ``doc_id``, ``size``, ``source`` and ``cluster`` (long; documents of one
    cluster never share a bin).  A bin holds at most ``per_source`` documents of one source.
    A document longer than ``capacity`` fills bins of its own, and only its last part shares
    one.  Returns a row per part: ``shard``, ``bin``, ``doc_id``, ``source``, ``start`` and
    ``length``.  Empty documents take part with a length of 0.  Null sources are one source,
    and a null cluster is that of the null ``cluster`` value.  Repeated rows are separate
    documents.
    """
    shards = 1 + items.count() // shard_rows
    dealt = items.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("size").cast("long"), F.lit(0).cast("long")).alias("size"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64("source").alias("source_key"),
        F.coalesce(F.col("cluster").cast("long"), F.lit(0).cast("long")).alias("cluster"),
        F.xxhash64("doc_id", "cluster").alias("row_id"),
    ).withColumn("shard", F.pmod("row_id", F.lit(shards)))
    packed = dealt.groupBy("shard").applyInArrow(
        _pack(capacity, per_source),
        "doc_id long, size long, source string, shard long, bin long, first_full long",
    )
    whole = (F.col("size") / capacity).cast("long")
    part = lambda b, start, length: F.struct(
        b.alias("bin"), start.cast("long").alias("start"), length.cast("long").alias("length")
    )
    full = F.when(
        whole > 0,
        F.transform(
            F.sequence(F.lit(0).cast("long"), whole - 1),
            lambda i: part(F.col("first_full") + i, i * capacity, F.lit(capacity)),
        ),
    ).otherwise(F.array().cast("array<struct<bin: long, start: long, length: long>>"))
    last = F.when(
        F.col("bin") >= 0,
        F.array(part(F.col("bin"), whole * capacity, F.col("size") - whole * capacity)),
    ).otherwise(F.array().cast("array<struct<bin: long, start: long, length: long>>"))
    return packed.select("shard", "doc_id", "source", F.inline(F.concat(full, last))).select(
        "shard", "bin", "doc_id", "source", "start", "length"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents by their number of words; equal texts never share a sequence."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return pack(
        stage(
            docs.select("doc_id", "source", n_words(text).alias("size"), F.xxhash64(text).alias("cluster")),
            "packing_items",
        )
    )


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences that hold all documents."""
    return pack_documents(read(spark, data_dir, "documents"))
