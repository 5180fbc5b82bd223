"""Streaming jobs over the landing tables.

Each job keeps its tables, its quarantine and its checkpoints in one folder.  With a
``location``, that folder lasts: the next run goes on where the last one stopped.  By default
a job runs over what has landed, waits for it, and returns its table.  With ``every`` (such
as ``"1 minute"``) its streams go on at that interval in the session (``spark.streams.active``),
and the returned table shows what they have written whenever it is read.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cambio import schemas
from cambio.operators import aligned
from cambio.operators import forecast as FC
from cambio.plans.common import HOURLY_RAW, MINUTE_RAW, models, use_utc
from cambio.session import run_folder
from cambio.sources.sinks import read_partitioned
from cambio.sources.tables import table_path
from cambio.streaming import forecast as SF
from cambio.streaming import ingest as SI
from cambio.streaming import rollup as SR
from cambio.streaming import triangles as ST

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def _landings(spark: SparkSession, data_dir: str, table: str, files: int | None = None) -> DataFrame:
    use_utc(spark)
    return SI.read_landings(spark, SI.single_file_glob(table_path(data_dir, table)), files)


def _trigger(every: str | None) -> dict:
    return {"processingTime": every} if every else {"availableNow": True}


def _finish(query, every: str | None) -> None:
    """Wait for a run over what has landed; a stream at an interval goes on by itself."""
    if every is None:
        query.awaitTermination()


def _ingest(
    spark: SparkSession, data_dir: str, table: str, folder: str, grain: timedelta, lateness: timedelta,
    every: str | None, files: int | None = None, after: Callable | None = None,
) -> str:
    sink = f"{folder}/bars"
    query = SI.stream_ingest(
        _landings(spark, data_dir, table, files), sink, f"{folder}/quarantine", f"{folder}/checkpoints/ingest",
        grain, lateness, _trigger(every), after,
    )
    _finish(query, every)
    return sink


def stream_ingest_minute(
    spark: SparkSession, data_dir: str, lateness: timedelta = 5 * MINUTE,
    location: str | None = None, every: str | None = None, files: int | None = None,
) -> DataFrame:
    """Minute bars from the stream of landings; ``files`` limits how many a micro-batch takes."""
    folder = location or run_folder(spark, "stream_minute")
    return SI.read_bar_sink(spark, _ingest(spark, data_dir, MINUTE_RAW, folder, MINUTE, lateness, every, files))


def stream_ingest_hourly(
    spark: SparkSession, data_dir: str, lateness: timedelta = HOUR,
    location: str | None = None, every: str | None = None, files: int | None = None,
) -> DataFrame:
    """Hourly bars from the stream of landings."""
    folder = location or run_folder(spark, "stream_hourly")
    return SI.read_bar_sink(spark, _ingest(spark, data_dir, HOURLY_RAW, folder, HOUR, lateness, every, files))


def _minute_tests(spark, data_dir, lateness, folder, every, files, find: Callable, schema: StructType) -> DataFrame:
    after = ST.retest_minutes(f"{folder}/bars", f"{folder}/cycles", find)
    _ingest(spark, data_dir, MINUTE_RAW, folder, MINUTE, lateness, every, files, after)
    return ST.read_minutes(spark, f"{folder}/cycles", schema)


def stream_opportunities(
    spark: SparkSession, data_dir: str, lateness: timedelta = 5 * MINUTE, threshold: float = 0.01,
    location: str | None = None, every: str | None = None, files: int | None = None,
) -> DataFrame:
    """Ingest the minute landings as a stream and flag mispriced triangles as their bars arrive."""
    folder = location or run_folder(spark, "stream_opportunities")
    find = lambda bars: ST.flagged_cycles(bars, threshold)
    return _minute_tests(spark, data_dir, lateness, folder, every, files, find, schemas.OPPORTUNITIES)


def stream_top_arbitrage(
    spark: SparkSession, data_dir: str, lateness: timedelta = 5 * MINUTE, k: int = 3,
    location: str | None = None, every: str | None = None, files: int | None = None,
) -> DataFrame:
    """Ingest the minute landings as a stream and keep every minute's best cycles up to date."""
    folder = location or run_folder(spark, "stream_top_arbitrage")
    find = lambda bars: aligned.top_cycles_by_time(bars, k)
    return _minute_tests(spark, data_dir, lateness, folder, every, files, find, schemas.TOP_CYCLES)


def stream_hourly_rollup(
    spark: SparkSession, data_dir: str, location: str | None = None, every: str | None = None, files: int | None = None
) -> DataFrame:
    """Keep an hourly bar table up to date from the minute landings, however late they come."""
    folder = location or run_folder(spark, "hourly_rollup")
    _finish(SR.stream_rollup(_landings(spark, data_dir, MINUTE_RAW, files), folder, _trigger(every)), every)
    return SR.read_rollup(spark, folder)


def stream_forecast(
    spark: SparkSession, data_dir: str, lateness: timedelta = 5 * MINUTE,
    location: str | None = None, every: str | None = None, files: int | None = None,
) -> DataFrame:
    """Append a forecast for each modelled ticker whenever a micro-batch brings it a minute bar."""
    folder = location or run_folder(spark, "stream_forecast")
    m = FC.valid_models(models(spark, data_dir))
    out = f"{folder}/predictions"
    query = SF.stream_forecasts(
        _landings(spark, data_dir, MINUTE_RAW, files), m, FC.broadcast_models(spark, m), out,
        f"{folder}/checkpoints/forecast", MINUTE, lateness, _trigger(every),
    )
    _finish(query, every)
    return read_partitioned(spark, out, schemas.PREDICTIONS)
