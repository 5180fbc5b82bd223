"""Continuous ingest of landed vendor aggregates with Structured Streaming.

Landings are read as a file stream with a declared schema, in landing order.  A
landing is dropped as late when it arrives more than ``lateness + grain`` after
its bar starts, so once the stream has moved that far past a bar no version of it
can come.  Each micro-batch then, in ``foreachBatch``:

1. quarantines rejected and late landings with their reason, exactly once;
2. keeps the earliest accepted landing per (ticker, time) within the batch;
3. drops bars that an earlier batch stored, unless the new landing came at the same
   instant with larger values (readers then take the larger one);
4. appends the new bars to their dates in the sink.

Step 3 reads only the dates on which the batch has bars, and only rows of lower batch
ids, so a replayed batch finds the same new bars as the first time.  The result does not
depend on restarts or on where batch boundaries fall.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambio import schemas
from cambio.operators.dedupe import first_landing
from cambio.sources.landing import normalize_bars, rejection_reason
from cambio.sources.sinks import append_bars, read_partitioned
from cambio.streaming.upkeep import read_touched_dates, write_batch_once


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, since file streams read folders or globs."""
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


#: The bar sink as written, with the batch that wrote each row.
SINK_SCHEMA = T.StructType(schemas.BARS.fields + [T.StructField("batch_id", T.LongType())])


def read_landings(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed aggregates as a stream with the declared raw schema."""
    reader = spark.readStream.schema(schemas.RAW_BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def late_condition(grain: timedelta, lateness: timedelta):
    """True when a landing arrives more than ``lateness + grain`` after its bar starts."""
    limit_ms = int((lateness + grain).total_seconds() * 1000)
    # Landed more than the limit after the bar start, in whole milliseconds; written
    # as a comparison so that junk stamps cannot overflow.
    received_ms = F.floor(F.unix_micros(F.col("received_at")) / F.lit(1000))
    exact = F.unix_micros(F.col("received_at")) > (F.col("timestamp") + F.lit(limit_ms)) * F.lit(1000)
    return (F.col("timestamp") < received_ms - F.lit(limit_ms)) | (
        (F.col("timestamp") == received_ms - F.lit(limit_ms)) & exact
    )


def timely_bars(landings: DataFrame, grain: timedelta, lateness: timedelta) -> DataFrame:
    """Accepted landings that are not late, as bars."""
    return normalize_bars(landings.where(rejection_reason().isNull() & ~late_condition(grain, lateness)))


def quarantine_once(tagged: DataFrame, quarantine: str, batch_id: int) -> None:
    """Keep a batch's landings that have a ``reason`` against them."""
    write_batch_once(tagged.where(F.col("reason").isNotNull()), f"{quarantine}/batch_id={batch_id}")


def new_bars(bars: DataFrame, sink: str, batch_id: int) -> DataFrame:
    """The bars that no earlier batch stored, or only with smaller values of the same instant."""
    written = read_touched_dates(bars.sparkSession, sink, SINK_SCHEMA, bars).where(F.col("batch_id") < F.lit(batch_id))
    values = lambda prefix: F.struct(*[F.col(prefix + c) for c in schemas.VALUE_PRIORITY])
    known = first_landing(written.select(*schemas.BAR_COLUMNS))
    known = known.select("ticker", "time", *[F.col(c).alias(f"_{c}") for c in ("created_at", *schemas.VALUE_PRIORITY)])
    better = (F.col("created_at") == F.col("_created_at")) & (values("") > values("_"))
    return (
        bars.join(known, ["ticker", "time"], "left")
        .where(F.col("_created_at").isNull() | better)
        .select(*schemas.BAR_COLUMNS)
    )


def ingest_batch(
    batch: DataFrame, batch_id: int, sink: str, quarantine: str, grain: timedelta, lateness: timedelta, after_batch=None
) -> None:
    """Process one micro-batch of landings (see the module docstring)."""
    reason = F.coalesce(rejection_reason(), F.when(late_condition(grain, lateness), F.lit("late")))
    tagged = batch.withColumn("reason", reason).persist()
    quarantine_once(tagged, quarantine, batch_id)
    bars = new_bars(first_landing(normalize_bars(tagged.where(F.col("reason").isNull()))), sink, batch_id).persist()
    append_bars(bars.withColumn("batch_id", F.lit(batch_id).cast("long")), sink)
    if after_batch is not None:
        after_batch(bars, batch_id)
    bars.unpersist()
    tagged.unpersist()


def stream_ingest(
    landings: DataFrame,
    sink: str,
    quarantine: str,
    checkpoint: str,
    grain: timedelta,
    lateness: timedelta,
    trigger: dict | None = None,
    after_batch=None,
):
    """Start the ingest stream; returns the ``StreamingQuery``.

    ``after_batch(bars, batch_id)``, if given, gets the new bars once they are stored.  A
    replayed batch gets the same bars again.
    """
    return (
        landings.writeStream.foreachBatch(
            lambda df, batch_id: ingest_batch(df, batch_id, sink, quarantine, grain, lateness, after_batch)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_bar_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The bars that the ingest stream has written, one per ticker and time."""
    return first_landing(read_partitioned(spark, sink, schemas.BARS))
