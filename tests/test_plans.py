"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from cambio.plans import bars as B
from cambio.plans import features as FP


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ticker_filters_reach_the_scan(spark, sf001):
    plan = _plan(B.filter_tickers(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(ticker", plan)
    plan = _plan(B.filter_ticker(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(ticker,C:EURUSD\)", plan)


def test_projection_prunes_the_scan(spark, sf001):
    plan = _plan(B.select_features(spark, sf001))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "created_at" not in read and "transactions" not in read


def test_newest_bars_are_limited_before_the_shuffle(spark, sf001):
    plan = _plan(B.latest_bars(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_row_offset_windows_run_per_block(spark, sf001):
    for df in (FP.lag_features(spark, sf001), FP.lead_targets(spark, sf001), FP.target_stats(spark, sf001)):
        plan = _plan(df)
        windows = re.findall(r"Window \[(.*)\], \[([^\]]*)\], \[", plan)
        assert windows
        for funcs, keys in windows:
            assert keys.strip(), "a window without partition keys runs in one task"
            if "lag(" in funcs or "lead(" in funcs:
                assert "_block" in keys, keys
