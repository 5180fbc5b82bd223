"""Feature jobs: scaler fit, scaled vectors, lags, leads and the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cambio.operators import features as FT
from cambio.plans.common import current_hourly
from cambio.session import run_folder, stage
from cambio.sources import training_csv


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature series, written once because statistics and scaling both read it."""
    return stage(FT.feature_series(current_hourly(spark, data_dir)), "series")


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    ser = _series(spark, data_dir)
    return FT.standardize_features(ser, FT.feature_stats(ser))


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.feature_stats(FT.feature_series(current_hourly(spark, data_dir)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir).select("ticker", "time", "scaled")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.lag_features(_scaled(spark, data_dir))


def lead_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.lead_targets(_series(spark, data_dir))


def window_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.window_row_counts(FT.feature_series(current_hourly(spark, data_dir)))


def target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.target_stats(_series(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.training_set(current_hourly(spark, data_dir), stage=stage)


def training_set_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set and export one headed CSV per ticker; return the examples."""
    location = run_folder(spark, "training_csv")
    training_csv.export_training_csv(training_set(spark, data_dir), location)
    return training_csv.read_training_csv(spark, location)


def read_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported training set, as its CSV files say."""
    return training_set_export(spark, data_dir)
