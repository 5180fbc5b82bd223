"""Every job with reference SQL returns the same rows as DuckDB at two scales."""

from __future__ import annotations

import pytest

from cambio.plans import arbitrage as A
from cambio.plans import arbitrage_sql as AS
from cambio.plans import bars as B
from cambio.plans import bars_sql as BS
from cambio.plans import ingest as I
from cambio.plans import ingest_sql as IS
from tests.compare import assert_same, duck

CASES = {
    "scan_bars": (B.scan_bars, BS.SCAN_BARS_SQL),
    "dedupe_bars": (B.dedupe_bars, BS.DEDUPE_BARS_SQL),
    "filter_ticker": (B.filter_ticker, BS.FILTER_TICKER_SQL),
    "filter_tickers": (B.filter_tickers, BS.FILTER_TICKERS_SQL),
    "select_features": (B.select_features, BS.SELECT_FEATURES_SQL),
    "preview_rows": (B.preview_rows, BS.PREVIEW_ROWS_SQL),
    "latest_bars": (B.latest_bars, BS.LATEST_BARS_SQL),
    "time_extent": (B.time_extent, BS.TIME_EXTENT_SQL),
    "price_series": (B.price_series, BS.PRICE_SERIES_SQL),
    "daily_close": (B.daily_close, BS.DAILY_CLOSE_SQL),
    "filter_time_range": (B.filter_time_range, BS.FILTER_TIME_RANGE_SQL),
    "mean_close": (A.mean_close, BS.MEAN_CLOSE_SQL),
    "pivot_close": (B.pivot_close, BS.PIVOT_CLOSE_SQL),
    "enumerate_triangles": (A.enumerate_triangles, AS.ENUMERATE_TRIANGLES_SQL),
    "currency_universe": (A.currency_universe, AS.CURRENCY_UNIVERSE_SQL),
    "currency_triplets": (A.currency_triplets, AS.CURRENCY_TRIPLETS_SQL),
    "triplet_mean_rates": (A.triplet_mean_rates, AS.TRIPLET_MEAN_RATES_SQL),
    "cycle_value": (A.cycle_value, AS.CYCLE_VALUE_SQL),
    "conversion_flow": (A.conversion_flow, AS.CONVERSION_FLOW_SQL),
    "top_arbitrage_sorted_as_written": (A.top_arbitrage_sorted_as_written, AS.TOP_ARBITRAGE_SORTED_AS_WRITTEN_SQL),
    "arbitrage_snapshot": (A.arbitrage_snapshot, AS.ARBITRAGE_SNAPSHOT_SQL),
    "top_arbitrage_last_two_days": (A.top_arbitrage_last_two_days, AS.TOP_ARBITRAGE_LAST_TWO_DAYS_SQL),
    "make_ticker": (A.make_ticker, AS.MAKE_TICKER_SQL),
    "align_triangle_legs": (A.align_triangle_legs, AS.ALIGN_TRIANGLE_LEGS_SQL),
    "triangle_opportunity_scan": (A.triangle_opportunity_scan, AS.TRIANGLE_OPPORTUNITY_SCAN_SQL),
    "triangle_spread_ratio_as_written": (A.triangle_spread_ratio_as_written, AS.TRIANGLE_SPREAD_RATIO_AS_WRITTEN_SQL),
    "filter_opportunities": (A.filter_opportunities, AS.FILTER_OPPORTUNITIES_SQL),
    "top_arbitrage_by_time": (A.top_arbitrage_by_time, AS.TOP_ARBITRAGE_BY_TIME_SQL),
    "arbitrage_series": (A.arbitrage_series, AS.ARBITRAGE_SERIES_SQL),
    "arbitrage_history": (A.arbitrage_history, AS.ARBITRAGE_HISTORY_SQL),
    "arbitrage_persistence": (A.arbitrage_persistence, AS.ARBITRAGE_PERSISTENCE_SQL),
    "arbitrage_backtest": (A.arbitrage_backtest, AS.ARBITRAGE_BACKTEST_SQL),
    "mispriced_quotes": (A.mispriced_quotes, AS.MISPRICED_QUOTES_SQL),
    "distinct_tickers": (I.distinct_tickers, IS.DISTINCT_TICKERS_SQL),
    "split_ticker": (I.split_ticker, IS.SPLIT_TICKER_SQL),
    "epoch_to_time": (I.epoch_to_time, IS.EPOCH_TO_TIME_SQL),
    "normalize_bars": (I.normalize_bars, IS.NORMALIZE_BARS_SQL),
    "reject_bad_rows": (I.reject_bad_rows, IS.REJECT_BAD_ROWS_SQL),
    "ingest_minute_poll": (I.ingest_minute_poll, IS.INGEST_MINUTE_POLL_SQL),
    "filter_recent_same_day_as_written": (I.filter_recent_same_day_as_written, IS.FILTER_RECENT_SAME_DAY_AS_WRITTEN_SQL),
    "ingest_hourly_poll": (I.ingest_hourly_poll, IS.INGEST_HOURLY_POLL_SQL),
    "backfill_hourly": (I.backfill_hourly, IS.BACKFILL_HOURLY_SQL),
    "upsert_hourly_bars": (I.upsert_hourly_bars, IS.UPSERT_HOURLY_BARS_SQL),
    "resample_bars": (I.resample_bars, IS.RESAMPLE_BARS_SQL),
    "minute_triangle_scan": (I.minute_triangle_scan, IS.MINUTE_TRIANGLE_SCAN_SQL),
    "hourly_minute_consistency": (I.hourly_minute_consistency, IS.HOURLY_MINUTE_CONSISTENCY_SQL),
    "poll_coverage": (I.poll_coverage, IS.POLL_COVERAGE_SQL),
    "cycle_spread_stats": (I.cycle_spread_stats, IS.CYCLE_SPREAD_STATS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, name):
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    job, sql = CASES[name]
    assert_same(job(spark, odd), duck(odd), sql)
