"""Arbitrage jobs on the stored hourly bars."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio import schemas
from cambio.operators import aligned, arbitrage, graph
from cambio.operators.dedupe import dedupe_bars
from cambio.plans.common import MINUTE_BARS, after_newest_bar, current_history, current_hourly, latest_write, stored_hourly
from cambio.session import run_folder, stage, use_utc
from cambio.sources import sinks
from cambio.sources.tables import scan_bars, table_path

#: Default triangle for the leg filters: EUR -> USD -> JPY -> EUR.
DEFAULT_TRIANGLE = ["C:EURUSD", "C:USDJPY", "C:JPYEUR"]


def _rates(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Mean rates, written once: the cycle joins read them up to six times."""
    return stage(arbitrage.mean_rates(current_hourly(spark, data_dir), start, end), "mean_rates")


def _universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The currency set from a ticker-only scan, written once for the triplet joins."""
    return stage(graph.currency_universe(stored_hourly(spark, data_dir)), "universe")


def arbitrage_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, k: int = 3, location: str | None = None
) -> DataFrame:
    """Rank cycles by product of mean rates and append the top ``k`` to the arbitrage table.

    With a ``location``, rankings accumulate there, one per ``as_of``.
    """
    as_of = as_of or latest_write(stored_hourly(spark, data_dir))
    table = location or run_folder(spark, "arbitrage")
    sinks.append_arbitrage(arbitrage.top_arbitrage(_rates(spark, data_dir), k), table, as_of)
    return sinks.read_partitioned(spark, table, schemas.ARBITRAGE)


def arbitrage_history(
    spark: SparkSession, data_dir: str, start: date | None = None, end: date | None = None,
    days: int = 2, k: int = 3, location: str | None = None,
) -> DataFrame:
    """The daily arbitrage job replayed over the stored history, all its runs in one table.

    Runs every day with a bar, from ``start`` to ``end`` (both included) if given.  With a
    ``location``, runs accumulate there, and a day that has been run is left as it is.
    """
    bars = current_history(spark, data_dir)
    if start is not None:  # the first run also looks at the days before it
        bars = bars.where(F.col("time") >= F.lit(start - timedelta(days=days - 1)).cast("timestamp"))
    if end is not None:
        bars = bars.where(F.col("time") < F.lit(end + timedelta(days=1)).cast("timestamp"))
    runs = arbitrage.daily_top_arbitrage(stage(bars.select("ticker", "time", "closing_price"), "history"), days, k)
    if start is not None:
        runs = runs.where(F.col("created_at") > F.lit(start).cast("timestamp"))
    table = location or run_folder(spark, "arbitrage_history")
    sinks.append_missing(runs, table, "created_at")
    return sinks.read_partitioned(spark, table, schemas.ARBITRAGE)


def top_arbitrage_sorted_as_written(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` scoring only the sorted direction of each currency set."""
    return arbitrage.top_arbitrage_sorted(_universe(spark, data_dir), _rates(spark, data_dir), k)


def top_arbitrage_last_two_days(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, k: int = 3
) -> DataFrame:
    """Top ``k`` cycles with mean rates over ``[as_of - 2 days, as_of)``."""
    as_of = as_of or after_newest_bar(stored_hourly(spark, data_dir), timedelta(hours=1))
    rates = _rates(spark, data_dir, as_of - timedelta(days=2), as_of)
    return arbitrage.stamp(arbitrage.top_arbitrage(rates, k), as_of)


def enumerate_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.enumerate_triangles(graph.pair_edges(stored_hourly(spark, data_dir)))


def currency_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.currency_universe(stored_hourly(spark, data_dir))


def currency_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.currency_triplets(_universe(spark, data_dir))


def triplet_mean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return arbitrage.triplet_mean_rates(_universe(spark, data_dir), _rates(spark, data_dir))


def cycle_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return arbitrage.cycle_values(triplet_mean_rates(spark, data_dir))


def conversion_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return arbitrage.conversion_flow(_universe(spark, data_dir), _rates(spark, data_dir))


def make_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return arbitrage.make_ticker_table(_universe(spark, data_dir), stored_hourly(spark, data_dir))


def mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return arbitrage.mean_close(stored_hourly(spark, data_dir))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion edges from a ticker-only scan (repeated writes never add a ticker),
    written once because the cycle self-joins read them three times."""
    return stage(graph.pair_edges(stored_hourly(spark, data_dir)), "edges")


def align_triangle_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned.align_triangle_legs(current_hourly(spark, data_dir), _edges(spark, data_dir))


def triangle_opportunity_scan(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    return aligned.triangle_scan(current_hourly(spark, data_dir), threshold, "product", _edges(spark, data_dir))


def triangle_spread_ratio_as_written(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    return aligned.triangle_scan(current_hourly(spark, data_dir), threshold, "ratio", _edges(spark, data_dir))


def filter_opportunities(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    return aligned.filter_opportunities(triangle_opportunity_scan(spark, data_dir, threshold))


def top_arbitrage_by_time(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return aligned.top_cycles_by_time(current_hourly(spark, data_dir), k, _edges(spark, data_dir))


def arbitrage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned.best_cycle_series(current_hourly(spark, data_dir), _edges(spark, data_dir))


def _minute_cycles(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    """Every complete cycle at every minute of the stored minute bars with a positive close."""
    use_utc(spark)
    stored = scan_bars(spark, table_path(data_dir, MINUTE_BARS))
    priced = dedupe_bars(stored).where("closing_price > 0 AND NOT isnan(closing_price)")
    edges = stage(graph.pair_edges(stored), "edges")
    return aligned.complete_cycle_scan(priced, threshold, edges)


def arbitrage_persistence(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """How long each cycle stays mispriced: runs of flagged minutes with their peak spread."""
    return aligned.opportunity_runs(_minute_cycles(spark, data_dir, threshold))


def arbitrage_backtest(
    spark: SparkSession, data_dir: str, threshold: float = 0.01, delay: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Whether flagged cycles could have been traded: their returns at the closes ``delay`` later."""
    return aligned.delayed_returns(stage(_minute_cycles(spark, data_dir, threshold), "minute_cycles"), delay)


def mispriced_quotes(spark: SparkSession, data_dir: str, limit: float = 0.01) -> DataFrame:
    """The quotes behind flagged triangles: stored minute closes that all other pairs contradict."""
    use_utc(spark)
    return aligned.mispriced_quotes(dedupe_bars(scan_bars(spark, table_path(data_dir, MINUTE_BARS))), limit)
