"""Exact nearest vectors by inner product, with bounds that spare most of the arithmetic.

Vectors are kept sorted by length, longest first, and rotated so that their first coordinates
hold most of their length (the eigenvectors of the sum of outer products, which Spark adds
up).  A query is compared with blocks of vectors in that order:

* a block whose longest vector, times the query's length, can't beat the query's ``k``-th
  best score is skipped, and with it all later ones;
* otherwise the first coordinates give a partial product, and the lengths of what is left
  bound the rest (Cauchy-Schwarz); only pairs that may still win are multiplied in full.

Scores are computed from the integers themselves, so the rotation's rounding never shows.
Queries go out in blocks of bounded size, one job each, over the stored vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambio.llm.tables import read
from cambio.session import stage

NEAREST = 5
#: Queries sent to all tasks at a time, and longest vectors that set the first bars.
QUERY_BLOCK, OPENERS = 8192, 4096
#: Vectors compared at a time.
BLOCK = 1024
#: Rounding of the rotated products, relative to the product of lengths.
SLACK = 1e-9
#: Products below this are exact in double precision.
EXACT = float(1 << 53)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """List column -> rows of doubles; shorter vectors are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of pairs of rows with integer values, exact at any size."""
    if (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1) < EXACT).all():
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    whole = [sum(int(x) * int(y) for x, y in zip(p, q)) for p, q in zip(a, b)]
    return np.array([min(max(s, -(1 << 63)), (1 << 63) - 1) for s in whole], dtype=np.int64)


class Queries:
    """A block of queries with the best scores seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.vectors, self.rotation, self.k = ids, vectors, rotation, k
        self.lengths = np.linalg.norm(vectors, axis=1)
        rotated = vectors @ rotation
        # As many coordinates as hold nine tenths of the queries' squared length.
        held = np.cumsum((rotated**2).sum(axis=0))
        self.head = int(np.searchsorted(held, 0.9 * held[-1])) + 1 if len(ids) and held[-1] > 0 else 1
        self.front = rotated[:, : self.head]
        self.rest = np.linalg.norm(rotated[:, self.head :], axis=1)
        #: A query needs at least this score; the bar rises as better vectors are found.
        self.bar = np.full(len(ids), -np.inf)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of a query and a vector that may be among its best: query index, id, score."""
        found = [np.zeros((3, 0), dtype=np.int64)]
        for lo in range(0, len(ids), BLOCK):
            own, block = ids[lo : lo + BLOCK], vectors[lo : lo + BLOCK]
            lengths = np.linalg.norm(block, axis=1)
            open_ = np.flatnonzero(self.lengths * lengths.max() * (1 + SLACK) >= self.bar)
            if not len(open_):
                continue
            rotated = block @ self.rotation
            rest = np.linalg.norm(rotated[:, self.head :], axis=1)
            most = self.front[open_] @ rotated[:, : self.head].T + np.outer(self.rest[open_], rest)
            most += SLACK * np.outer(self.lengths[open_], lengths)
            q, v = np.nonzero((most >= self.bar[open_, None]) & (self.ids[open_, None] != own))
            q = open_[q]
            score = np.zeros(len(q), dtype=np.int64)
            for at in range(0, len(q), 1 << 16):
                part = slice(at, at + (1 << 16))
                score[part] = products(self.vectors[q[part]], block[v[part]])
            found.append(self.best(np.stack([q, own[v], score])))
            if sum(f.shape[1] for f in found) > 2 * self.k * len(self.ids):
                found = [self.best(np.concatenate(found, axis=1))]
        return tuple(self.best(np.concatenate(found, axis=1)))

    def best(self, pairs: np.ndarray) -> np.ndarray:
        """The ``k`` best pairs of every query; raises the bars of queries that have ``k``."""
        pairs = pairs[:, np.lexsort((pairs[1], ~pairs[2], pairs[0]))]
        first = np.searchsorted(pairs[0], np.arange(len(self.ids) + 1))
        rank = np.arange(pairs.shape[1]) - first[pairs[0]]
        last = pairs[:, rank == self.k - 1]
        self.bar[last[0]] = np.maximum(self.bar[last[0]], last[2].astype(np.float64))
        return pairs[:, rank < self.k]


def _outer(width: int):
    """Sum of the outer products of a task's vectors, as one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch.column("vector"), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"place": np.arange(width * width), "part": total.ravel()})

    return run


def rotation_of(vectors: DataFrame, width: int) -> np.ndarray:
    """An orthogonal matrix that moves most of the vectors' length to the first coordinates."""
    sums = vectors.select("vector").mapInArrow(_outer(width), "place long, part double")
    rows = sums.groupBy("place").agg(F.sum("part").alias("part")).toArrow().to_pydict()
    total = np.zeros(width * width)
    total[rows["place"]] = rows["part"]
    return np.linalg.eigh(np.nan_to_num(total.reshape(width, width)))[1][:, ::-1]


def _search(shared, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, rotation, k, bar = shared.value
        queries = Queries(ids, vectors, rotation, k)
        queries.bar = bar.copy()
        found = np.zeros((3, 0), dtype=np.int64)
        for batch in batches:
            more = queries.search(batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), width))
            found = queries.best(np.concatenate([found, np.stack(more)], axis=1))
        q, other, score = found
        yield pa.RecordBatch.from_pydict({"query_id": ids[q], "vec_id": other, "score": score})

    return run


def _arrays(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a few rows, on the driver."""
    table = rows.select("vec_id", "vector").toArrow().combine_chunks()
    if not len(table):
        return np.zeros(0, np.int64), np.zeros((0, width))
    return table.column("vec_id").to_numpy(), matrix(table.column("vector").chunk(0), width)


def nearest(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as doubles; rows for
    which ``is_query`` holds are queries too.  Returns ``query_id, rank, vec_id, score``; ties
    go to the smaller id, and a query is not compared with its own id.  Rows without an id or
    a vector, or with a component that is null or not finite, take no part.  Of rows with the
    same id the largest vector counts.  Vectors of different lengths are filled up with zeros.
    """
    spark = vectors.sparkSession
    sound = vectors.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    one_each = sound.groupBy(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("query")).agg(F.max("vector").alias("vector"))
    stored = stage(one_each.withColumn("length", F.sqrt(square)).orderBy(F.desc("length")), "vectors_by_length")
    width = stored.agg(F.max(F.size("vector"))).first()[0] or 0
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rotation = rotation_of(stored, width)
    queries = stored.where("query").select("vec_id", "vector", "length")
    blocks = -(-queries.count() // QUERY_BLOCK)
    place = F.monotonically_increasing_id()
    numbered = stage(
        queries.repartition(max(1, blocks), "vec_id").select(
            "vec_id", "vector", F.spark_partition_id().alias("task"), F.floor((place % (1 << 33)) / QUERY_BLOCK).alias("block")
        ),
        "search_queries",
    )
    openers = _arrays(stored.orderBy(F.desc("length"), "vec_id").limit(OPENERS), width)
    found = None
    for task, block in sorted(tuple(r) for r in numbered.select("task", "block").distinct().collect()):
        ids, rows = _arrays(numbered.where((F.col("task") == task) & (F.col("block") == block)), width)
        first = Queries(ids, rows, rotation, k)
        first.search(*openers)
        # Vectors too short for any query of the block are not even read.
        shortest = np.min(np.where(first.lengths > 0, first.bar / np.maximum(first.lengths, 1e-300), -np.inf))
        shared = spark.sparkContext.broadcast((ids, rows, rotation, k, first.bar))
        part = stage(
            stored.where(F.col("length") >= float(shortest) * (1 - SLACK))
            .select("vec_id", "vector")
            .mapInArrow(_search(shared, width), "query_id long, vec_id long, score long"),
            "search_found",
        )
        shared.unpersist()
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, on components in steps of 1/256."""
    table = read(spark, data_dir, "embeddings")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(finite).select("vec_id", steps.alias("vector"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
