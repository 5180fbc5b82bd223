"""Table sinks: appends partitioned by UTC date, and atomic whole-table replacement.

A replaced table is a folder of snapshots ``v=<sortable id>``; a snapshot is live
once Spark's job commit has written its ``_SUCCESS`` marker, and readers take the
newest live one, so a reader never sees a half-written table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.functions.timefmt import utc_date
from cambio.sources.fs import exists, filesystem, rename


def append_partitioned_by_date(df: DataFrame, location: str, time_col: str = "time") -> None:
    """Append rows under ``date=<UTC date of time_col>`` folders.

    Rows are first brought together by date, so a date gets a few files of good size and
    not one from every task; a date with very many rows is split again.
    """
    df.withColumn("date", utc_date(time_col)).hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(location)


def append_bars(bars: DataFrame, location: str) -> None:
    """Append normalised bars to a bar table partitioned by UTC date; no key check."""
    append_partitioned_by_date(bars, location, "time")


def append_arbitrage(top: DataFrame, location: str, as_of) -> None:
    """Append a ranking to the arbitrage table, every row stamped with one ``created_at``.

    A table that has a ranking of that instant is left as it is.
    """
    from cambio.operators.arbitrage import stamp

    append_missing(stamp(top, as_of), location, "created_at")


def append_predictions(preds: DataFrame, location: str) -> None:
    """Append one three-horizon forecast row per ticker to the prediction table.

    A table that has forecasts of that ``prediction_time`` is left as it is.
    """
    rows = preds.select("ticker", "price_1", "price_2", "price_3", "prediction_time", "bar_time")
    append_missing(rows, location, "prediction_time")


def append_missing(df: DataFrame, location: str, key: str) -> None:
    """Append the rows whose ``key`` the table doesn't have yet, all of them or none.

    A repeated run therefore changes nothing, and one that was cut short leaves no part of
    its rows behind that a repetition would take for the whole.
    """
    spark = df.sparkSession
    if exists(spark, location):
        known = spark.read.schema(df.schema).parquet(location).select(key).distinct()
        df = df.join(known, key, "left_anti").select(*df.columns)
    write_whole(df, f"{location}/run={uuid.uuid4().hex}")


def write_whole(df: DataFrame, folder: str) -> None:
    """Write a new folder that appears under its name once it is complete."""
    root, _, name = folder.rstrip("/").rpartition("/")
    draft = f"{root}/_{name}-{uuid.uuid4().hex}"  # readers skip names with an underscore
    df.write.parquet(draft)
    rename(df.sparkSession, draft, folder)


def write_quarantine(rejected: DataFrame, location: str) -> None:
    """Append the rejected landings that aren't in quarantine yet, partitioned by reason.

    Landings are told apart by their whole content, and equal ones by their number, so each
    is quarantined once, in whatever order they turn up.
    """
    spark = rejected.sparkSession
    if exists(spark, location):
        rejected = rejected.exceptAll(spark.read.schema(rejected.schema).parquet(location).select(*rejected.columns))
    rejected.write.mode("append").partitionBy("reason").parquet(location)


def live_snapshot(spark: SparkSession, root: str) -> str | None:
    """Newest committed snapshot folder of a replaced table, or None."""
    fs, path = filesystem(spark, root)
    if not fs.exists(path):
        return None
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(
            status.getPath().suffix("/_SUCCESS")
        ):
            names.append(name)
    return f"{root.rstrip('/')}/{max(names)}" if names else None


def replace_table(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new snapshot of the table at ``root``; return its folder.

    Older snapshots stay in place for readers that started before the switch.
    """
    version = f"{root.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def read_replaced(spark: SparkSession, root: str, schema) -> DataFrame:
    """The live snapshot of a replaced table (empty if none yet)."""
    snap = live_snapshot(spark, root)
    if snap is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snap)


def read_partitioned(spark: SparkSession, location: str, schema) -> DataFrame:
    """Read back a date-partitioned append table with its declared columns."""
    if not exists(spark, location):
        return spark.createDataFrame([], schema)
    cols = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(location).select(*[F.col(c) for c in cols])
