"""Table loading and parameter defaults shared by the named jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.operators.dedupe import dedupe_bars
from cambio.session import use_utc
from cambio.sources.tables import scan_bars, scan_landings, scan_models, table_path

MINUTE_RAW = "fx_minute_raw"
HOURLY_RAW = "fx_hourly_raw"
HOURLY_BARS = "fx_hourly_bars"
MINUTE_BARS = "fx_minute_bars"
HOURLY_HISTORY = "fx_hourly_history"
MODELS = "forecast_models"


def stored_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return scan_bars(spark, table_path(data_dir, HOURLY_BARS))


def current_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars: the stored hourly table with one newest row per (ticker, time)."""
    return dedupe_bars(stored_hourly(spark, data_dir))


def current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars of the long hourly history."""
    use_utc(spark)
    return dedupe_bars(scan_bars(spark, table_path(data_dir, HOURLY_HISTORY)))


def minute_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return scan_landings(spark, table_path(data_dir, MINUTE_RAW))


def hourly_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return scan_landings(spark, table_path(data_dir, HOURLY_RAW))


def models(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return scan_models(spark, table_path(data_dir, MODELS))


def scalar(df: DataFrame, expr: Column):
    """One aggregate value computed by Spark and returned to the caller."""
    return df.agg(expr.alias("v")).first()["v"]


def latest_write(bars: DataFrame) -> Column:
    """Default ``as_of`` of jobs run after the newest ingest: the latest ``created_at``.

    A scalar subquery, so the value is computed inside the job that uses it.
    """
    return bars.agg(F.max("created_at")).scalar()


def after_newest_bar(bars: DataFrame, grain: timedelta) -> Column:
    """Default ``as_of`` just after the newest bar closes: ``max(time) + grain``."""
    return bars.agg(F.max("time")).scalar() + F.lit(grain)
