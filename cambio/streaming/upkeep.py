"""Tables that a stream keeps up to date, one micro-batch at a time.

Rows are stored by UTC date, so that a batch reads only the dates it touches, however long
the stream has run.  A derived table is recomputed where a batch touched it and stored as a
new version beside the old one; readers take the newest.  A batch that is replayed after a
failure stores the same rows again, which readers cannot tell from one copy.  So nothing is
ever deleted, and neither restarts nor batch boundaries show in a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambio.functions.timefmt import utc_date
from cambio.operators.dedupe import keep_best
from cambio.sources.fs import exists
from cambio.sources.sinks import append_partitioned_by_date, read_partitioned, write_whole

VERSION = T.StructField("version", T.LongType())


def read_touched_dates(spark: SparkSession, location: str, schema: T.StructType, touched: DataFrame) -> DataFrame:
    """The stored rows of the dates on which ``touched`` has a ``time``; other dates aren't opened."""
    dates = [r[0] for r in touched.select(utc_date("time")).distinct().collect() if r[0] is not None]
    folders = [f for f in (f"{location}/date={d}" for d in sorted(dates)) if exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def store_version(rows: DataFrame, location: str, batch_id: int) -> None:
    """Store rows with a ``time`` as the newest version of their keys."""
    append_partitioned_by_date(rows.withColumn("version", F.lit(batch_id).cast("long")), location)


def newest_version(spark: SparkSession, location: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The table as the last batches left it, one row per key."""
    stored = read_partitioned(spark, location, T.StructType([*schema.fields, VERSION]))
    return keep_best(stored, keys, ["version"]).select(*schema.fieldNames())


def write_batch_once(df: DataFrame, folder: str) -> None:
    """Write one micro-batch's rows to a folder of its own, all of them or none, exactly once.

    The folder appears under its name when it is complete, so a batch that was cut short
    leaves nothing that readers see, and a replayed one finds its work done.
    """
    if not exists(df.sparkSession, folder):
        write_whole(df, folder)
