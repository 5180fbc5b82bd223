"""Reading the corpus tables and handing their texts to Python workers in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cambio.session import ship_code, use_utc

#: Bytes of text that a worker holds in working arrays at a time (a longer text comes alone).
PIECE_BYTES = 4 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A corpus table, in a session whose workers can import this package."""
    ship_code(use_utc(spark))
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def pieces(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of ``column``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False
        )
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
