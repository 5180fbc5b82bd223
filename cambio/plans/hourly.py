"""The scheduled hourly run: new landings, then rankings and forecasts from the merged bars."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from cambio import schemas
from cambio.functions.cycles import cycle_path
from cambio.functions.timefmt import instant_col
from cambio.operators import arbitrage, forecast
from cambio.operators.features import feature_series
from cambio.plans.common import hourly_landings, models, scalar, stored_hourly
from cambio.plans.ingest import upsert_hourly_bars
from cambio.session import run_folder, stage
from cambio.sources import sinks


def _last_landing(spark: SparkSession, data_dir: str) -> datetime:
    """When the newest landing came; without landings, when the newest bar was stored."""
    micros = scalar(hourly_landings(spark, data_dir), F.max(F.unix_micros("received_at")))
    if micros is None:
        micros = scalar(stored_hourly(spark, data_dir), F.max(F.unix_micros("created_at"))) or 0
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def hourly_run(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, k: int = 3,
    location: str | None = None, model_table: str | None = None,
) -> DataFrame:
    """Merge what has landed by ``as_of``, rank currency cycles and forecast prices from the result.

    Returns this run's rankings and forecasts.  The tables last at ``location``:
    ``hourly_bars``, ``quarantine``, ``arbitrage`` and ``predictions``.  Each step leaves alone
    what it did before at the same ``as_of``, so repeating a run that broke off completes it.
    ``model_table`` names a published model table to serve in place of the stored models.
    """
    folder = location or run_folder(spark, "hourly_run")
    as_of = as_of or _last_landing(spark, data_dir)
    bars = upsert_hourly_bars(spark, data_dir, folder, as_of)

    rates = stage(arbitrage.mean_rates(bars), "mean_rates")
    sinks.append_arbitrage(arbitrage.top_arbitrage(rates, k), f"{folder}/arbitrage", as_of)

    served = sinks.read_replaced(spark, model_table, schemas.MODELS) if model_table else models(spark, data_dir)
    served = forecast.valid_models(served)
    series = forecast.modelled(feature_series(bars), served)
    prices = forecast.forecast_latest(series, served, forecast.broadcast_models(spark, served), as_of)
    sinks.append_predictions(prices, f"{folder}/predictions")

    run_time = instant_col(as_of)
    ranked = sinks.read_partitioned(spark, f"{folder}/arbitrage", schemas.ARBITRAGE).where(F.col("created_at") == run_time)
    codes = ["ticker1", "ticker2", "ticker3"]
    by_value = Window.partitionBy("created_at").orderBy(F.desc("arbitrage_value"), *codes)
    forecasts = sinks.read_partitioned(spark, f"{folder}/predictions", schemas.PREDICTIONS)
    horizons = F.posexplode(F.array("price_1", "price_2", "price_3")).alias("step", "value")
    return ranked.select(
        F.lit("arbitrage").alias("kind"), F.row_number().over(by_value).alias("position"),
        cycle_path(*codes).alias("name"), F.col("arbitrage_value").alias("value"), F.col("created_at").alias("run_time"),
    ).unionByName(
        forecasts.where(F.col("prediction_time") == run_time).select("ticker", "prediction_time", horizons).select(
            F.lit("forecast").alias("kind"), (F.col("step") + 1).alias("position"),
            F.col("ticker").alias("name"), "value", F.col("prediction_time").alias("run_time"),
        )
    )
