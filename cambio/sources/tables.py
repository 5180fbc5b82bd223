"""Declared-schema readers for the bar, landing and model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cambio import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, location: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Full scan of any table with a declared schema; ``fmt`` names any Spark connector."""
    return spark.read.format(fmt).schema(schema).load(location)


def scan_bars(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Full scan of a stored bar table: every row, repeats and NULLs included."""
    return scan_table(spark, location, schemas.BARS, fmt).select(*schemas.BAR_COLUMNS)


def scan_landings(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Full scan of landed vendor aggregates (minute or hourly)."""
    return scan_table(spark, location, schemas.RAW_BARS, fmt)


def scan_models(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """The forecasting model table, one row per ticker."""
    return scan_table(spark, location, schemas.MODELS, fmt)
