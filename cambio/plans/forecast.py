"""Forecasting jobs: model checks, scoring, validation, serving and dashboards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cambio import schemas
from cambio.operators import forecast
from cambio.operators.features import feature_series
from cambio.plans.common import current_history, current_hourly, latest_write, models, stored_hourly
from cambio.session import run_folder, stage
from cambio.sources import sinks
from cambio.sources.sinks import read_replaced


def _inputs(spark: SparkSession, data_dir: str, staged: bool = False, model_table: str | None = None):
    """Feature series of the modelled tickers, the model table and its broadcast.

    Scoring numbers the series (a count and a join) and validation counts it again,
    so those jobs write the modelled series once first.  ``model_table`` names a table of
    fitted models to use in place of the stored ones.
    """
    stored = read_replaced(spark, model_table, schemas.MODELS) if model_table else models(spark, data_dir)
    m = forecast.valid_models(stored)
    series = forecast.modelled(feature_series(current_hourly(spark, data_dir)), m)
    if staged:
        series = stage(series, "modelled_series")
    return series, m, forecast.broadcast_models(spark, m)


def load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every stored model and ship the table to all executors."""
    m = models(spark, data_dir)
    forecast.broadcast_models(spark, m)
    return forecast.model_check(m)


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    series, m, bc = _inputs(spark, data_dir, staged=True)
    return forecast.score_sequences(series, m, bc)


def validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    series, m, bc = _inputs(spark, data_dir, staged=True)
    return forecast.validation_loss(series, m, bc)


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    series, m, bc = _inputs(spark, data_dir, staged=True)
    return forecast.predicted_vs_actual(series, m, bc)


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the stored models beat repeating the last close, on the long hourly history."""
    m = forecast.valid_models(models(spark, data_dir))
    series = stage(forecast.modelled(feature_series(current_history(spark, data_dir)), m), "modelled_series")
    return forecast.forecast_skill(series, m, forecast.broadcast_models(spark, m))


def forecast_job(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None,
    location: str | None = None, model_table: str | None = None,
) -> DataFrame:
    """Forecast the next three closes of every modelled ticker and append the rows.

    With a ``location``, forecasts accumulate there, one per ticker and ``as_of``.
    ``model_table`` is the place of models to serve from, as ``train_forecasters`` and
    ``retrain_and_forecast`` publish them.
    """
    series, m, bc = _inputs(spark, data_dir, model_table=model_table)
    as_of = as_of or latest_write(stored_hourly(spark, data_dir))
    table = location or run_folder(spark, "predictions")
    sinks.append_predictions(forecast.forecast_latest(series, m, bc, as_of), table)
    return sinks.read_partitioned(spark, table, schemas.PREDICTIONS)


def forecast_latest_as_written(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    series, m, bc = _inputs(spark, data_dir)
    as_of = as_of or latest_write(stored_hourly(spark, data_dir))
    return forecast.forecast_latest(series, m, bc, as_of, steps=1, scaling="affine")


def scale_serving_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    series = feature_series(current_hourly(spark, data_dir))
    return forecast.serving_inputs(series, forecast.valid_models(models(spark, data_dir)), "zscore")


def scale_serving_inputs_affine_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    series = feature_series(current_hourly(spark, data_dir))
    return forecast.serving_inputs(series, forecast.valid_models(models(spark, data_dir)), "affine")


def prediction_series(spark: SparkSession, data_dir: str, grain_seconds: int = 3600) -> DataFrame:
    return forecast.prediction_series(forecast_job(spark, data_dir), grain_seconds)
