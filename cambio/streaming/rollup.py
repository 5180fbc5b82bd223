"""An hourly bar table that follows the minute landings, with no limit on lateness.

Every accepted landing enters a store of minutes.  Each batch then rebuilds the hours that it
touched, from the newest landing of every minute in them, and stores them as those hours'
newest version.  A minute that lands or is corrected months later changes its hour like any
other, and the cost of a batch depends on the dates it touches, not on the table's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio import schemas
from cambio.operators.dedupe import latest_landing
from cambio.operators.resample import bucket_start, resample_bars
from cambio.sources.landing import normalize_bars, rejection_reason
from cambio.sources.sinks import append_bars
from cambio.streaming.ingest import quarantine_once
from cambio.streaming.upkeep import newest_version, read_touched_dates, store_version

KEYS = ["ticker", "time"]


def roll_up_batch(batch: DataFrame, batch_id: int, folder: str, grain: str = "1 hour") -> None:
    """Take in one micro-batch of landings and rebuild the bars of the grain that it touches."""
    tagged = batch.withColumn("reason", rejection_reason()).persist()
    quarantine_once(tagged, f"{folder}/quarantine", batch_id)
    minutes = latest_landing(normalize_bars(tagged.where(F.col("reason").isNull()))).persist()
    append_bars(minutes, f"{folder}/minutes")
    touched = minutes.select("ticker", bucket_start("time", grain).alias("bucket")).distinct()
    stored = read_touched_dates(batch.sparkSession, f"{folder}/minutes", schemas.BARS, minutes)
    inside = (
        stored.select(*schemas.BAR_COLUMNS, bucket_start("time", grain).alias("bucket"))
        .join(touched, ["ticker", "bucket"], "left_semi")
        .drop("bucket")
    )
    store_version(resample_bars(latest_landing(inside), grain), f"{folder}/bars", batch_id)
    minutes.unpersist()
    tagged.unpersist()


def stream_rollup(landings: DataFrame, folder: str, trigger: dict | None = None, grain: str = "1 hour"):
    """Start the stream that keeps the table in ``folder``; returns the ``StreamingQuery``.

    ``folder`` also holds the store of minutes, the quarantine and the checkpoint from which
    a later run goes on.  The grain must divide a day.
    """
    return (
        landings.writeStream.foreachBatch(lambda df, batch_id: roll_up_batch(df, batch_id, folder, grain))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per ticker and hour that has a minute, as the stream last left it."""
    return newest_version(spark, f"{folder}/bars", schemas.RESAMPLED, KEYS)
