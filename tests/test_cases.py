"""Hand-computed cases on small rows built here, including odd ones."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cambio import schemas
from cambio.operators import aligned, arbitrage, features, filters, graph, split
from cambio.operators import series as S
from cambio.operators.dedupe import dedupe_bars, first_landing
from cambio.operators.ingest import poll_bars
from cambio.sources.landing import reject_bad_rows


def bars(spark, rows):
    """Bar rows from (ticker, time, close[, created_at[, volume]]) tuples."""
    out = []
    for r in rows:
        ticker, t, close = r[:3]
        created = r[3] if len(r) > 3 else t + timedelta(minutes=5)
        volume = r[4] if len(r) > 4 else 10.0
        out.append((close, close, close, close, volume, close, 1, t, created, ticker))
    return spark.createDataFrame(
        [(o, h, lo, c, v, w, n, t, ca, tk) for (o, h, lo, c, v, w, n, t, ca, tk) in out], schemas.BARS
    )


T0 = datetime(2024, 1, 1, 0, 0)
H = timedelta(hours=1)


@pytest.fixture()
def triangle(spark):
    # Rotation EUR -> USD -> JPY -> EUR: fair at 00:00, mispriced at 01:00, a missing leg at 02:00.
    return bars(
        spark,
        [
            ("C:EURUSD", T0, 2.0), ("C:USDJPY", T0, 4.0), ("C:JPYEUR", T0, 0.125),
            ("C:EURUSD", T0 + H, 2.5), ("C:USDJPY", T0 + H, 4.0), ("C:JPYEUR", T0 + H, 0.125),
            ("C:EURUSD", T0 + 2 * H, 3.0), ("C:USDJPY", T0 + 2 * H, 4.0),
        ],
    )


def _rotation(df):
    return {
        r["time"]: r
        for r in df.where(
            (F.col("ticker1") == "C:EURUSD") & (F.col("ticker2") == "C:USDJPY") & (F.col("ticker3") == "C:JPYEUR")
        ).collect()
    }


def test_product_and_ratio_spreads(spark, triangle):
    prod = _rotation(aligned.triangle_scan(triangle, 0.01, "product"))
    ratio = _rotation(aligned.triangle_scan(triangle, 0.01, "ratio"))
    assert prod[T0]["spread"] == pytest.approx(0.0)
    assert prod[T0]["arbitrage_result"] == "None"
    assert prod[T0 + H]["spread"] == pytest.approx(0.25)
    assert prod[T0 + H]["arbitrage_result"] == "Opportunity"
    assert prod[T0 + 2 * H]["spread"] is None and prod[T0 + 2 * H]["rate3"] is None
    assert prod[T0 + 2 * H]["arbitrage_result"] == "None"
    assert ratio[T0]["spread"] == pytest.approx(63.0)
    assert ratio[T0]["arbitrage_result"] == "Opportunity"
    assert ratio[T0 + H]["spread"] == pytest.approx(79.0)


def test_threshold_is_strict(spark, triangle):
    prod = _rotation(aligned.triangle_scan(triangle, 0.25, "product"))
    assert prod[T0 + H]["arbitrage_result"] == "None"


def test_rotations_share_the_product_spread(spark, triangle):
    scan = aligned.triangle_scan(triangle).where(F.col("time") == F.lit(T0 + H))
    spreads = {round(r["spread"], 12) for r in scan.collect()}
    assert spreads == {0.25}


def test_mean_rate_cycle_and_sorted_orientation(spark, triangle):
    rates = arbitrage.mean_rates(triangle)
    top = arbitrage.top_arbitrage(rates, 3).collect()
    assert [(r["ticker1"], r["ticker2"], r["ticker3"]) for r in top] == [("EUR", "USD", "JPY")]
    assert top[0]["arbitrage_value"] == pytest.approx(1.25)
    universe = graph.currency_universe(triangle)
    sorted_top = arbitrage.top_arbitrage_sorted(universe, rates, 3).collect()
    assert sorted_top[0]["ticker1"] == "EUR" and sorted_top[0]["ticker2"] == "JPY"
    assert sorted_top[0]["arbitrage_value"] == -math.inf
    flows = {
        (r["direction"]): r["flow"]
        for r in arbitrage.conversion_flow(universe, rates).collect()
    }
    assert flows["forward"] == []
    assert flows["reverse"] == ["EUR -> USD @ 2.50000000", "USD -> JPY @ 4.00000000", "JPY -> EUR @ 0.12500000"]


def test_fair_prices_never_fire(spark):
    rows = []
    for i in range(20):
        eurusd = 1.0 + i / 100
        usdjpy = 100.0 + i
        rows += [
            ("C:EURUSD", T0 + i * H, eurusd),
            ("C:USDJPY", T0 + i * H, usdjpy),
            ("C:JPYEUR", T0 + i * H, 1.0 / (eurusd * usdjpy)),
        ]
    scan = aligned.triangle_scan(bars(spark, rows))
    assert scan.where(F.col("arbitrage_result") == "Opportunity").count() == 0
    assert scan.count() == 60


def test_dedupe_keeps_newest_write_and_mean_counts_repeats(spark):
    df = bars(spark, [("C:EURUSD", T0, 1.0, T0 + H), ("C:EURUSD", T0, 3.0, T0 + H + timedelta(minutes=5))])
    assert [r["closing_price"] for r in dedupe_bars(df).collect()] == [3.0]
    assert [r["closing_price"] for r in first_landing(df).collect()] == [1.0]
    assert arbitrage.mean_close(df).first()["mean_close"] == pytest.approx(2.0)


def test_dedupe_ties_prefer_values_over_nulls(spark):
    df = bars(spark, [("C:EURUSD", T0, None, T0 + H), ("C:EURUSD", T0, 2.0, T0 + H), ("C:EURUSD", T0, 2.0, T0 + H)])
    out = dedupe_bars(df).collect()
    assert len(out) == 1 and out[0]["closing_price"] == 2.0


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_BARS)


def test_poll_across_midnight(spark):
    as_of = datetime(2024, 1, 2, 0, 2)
    times = [datetime(2024, 1, 1, 23, 56), datetime(2024, 1, 1, 23, 57), datetime(2024, 1, 1, 23, 59),
             datetime(2024, 1, 2, 0, 0), datetime(2024, 1, 2, 0, 1)]
    rows = [
        ("C:EURUSD", 1.0, 1.0, 1.0, 1.0, 5.0, 1.0, 3, int((t - datetime(1970, 1, 1)).total_seconds() * 1000),
         t + timedelta(seconds=30))
        for t in times
    ]
    raw = _raw(spark, rows)
    recent = poll_bars(raw, as_of, timedelta(minutes=5))
    same_day = poll_bars(raw, as_of, timedelta(minutes=5), same_day=True)
    assert sorted(r["time"] for r in recent.collect()) == times[1:]
    assert sorted(r["time"] for r in same_day.collect()) == times[3:]


def test_reject_reasons_on_odd_rows(spark):
    ms = int((datetime(2024, 1, 1) - datetime(1970, 1, 1)).total_seconds() * 1000)
    got = datetime(2024, 1, 1, 0, 1)
    # Made-up landings: malformed tickers, bad stamps and bad closes, one reason each.
    rows = [
        ("C:EURUSD", 1.0, 1.0, 1.0, 1.1, 1.0, 1.0, 1, ms, got),
        (" C:EURUSD", 1.0, 1.0, 1.0, 1.1, 1.0, 1.0, 1, ms, got),
        ("c:eurusd", 1.0, 1.0, 1.0, 1.1, 1.0, 1.0, 1, ms, got),
        ("C:EURUSD\u200b", 1.0, 1.0, 1.0, 1.1, 1.0, 1.0, 1, ms, got),
        ("C:USDUSD", 1.0, 1.0, 1.0, 1.1, 1.0, 1.0, 1, ms, got),
        ("C:EUR/USD", 1.0, 1.0, 1.0, 1.1, 1.0, 1.0, 1, ms, got),
        ("C:EURUSD\n", 1.0, 1.0, 1.0, 1.1, 1.0, 1.0, 1, ms, got),
        ("C:EURUSD", 1.0, 1.0, 1.0, 1.1, 1.0, 1.0, 1, ms // 1000, got),
        ("C:EURUSD", 1.0, 1.0, 1.0, 1.1, 1.0, 1.0, 1, 0, got),
        ("C:EURUSD", 1.0, 1.0, 1.0, 1.1, 1.0, 1.0, 1, None, got),
        ("C:EURUSD", 1.0, 1.0, 1.0, 1.1, 1.0, 1.0, 1, ms + 10 * 365 * 86_400_000, got),
        ("C:EURUSD", 1.0, 1.0, 1.0, float("nan"), 1.0, 1.0, 1, ms, got),
        ("C:EURUSD", 1.0, 1.0, 1.0, 0.0, 1.0, 1.0, 1, ms, got),
        ("C:EURUSD", 1.0, 1.0, 1.0, -1.0, 1.0, 1.0, 1, ms, got),
        ("C:EURUSD", 1.0, 1.0, 1.0, None, 1.0, 1.0, 1, ms, got),
        ("c:eurusd", 1.0, 1.0, 1.0, None, 1.0, 1.0, 1, None, got),
    ]
    good, bad = reject_bad_rows(_raw(spark, rows))
    assert good.count() == 1
    reasons = [r["reason"] for r in bad.orderBy(F.monotonically_increasing_id()).collect()]
    assert reasons == ["bad_ticker"] * 6 + ["bad_time"] * 4 + ["bad_close"] * 4 + ["bad_ticker"]


def _ramp(spark, n=30):
    return bars(spark, [("C:EURUSD", T0 + i * H, float(i + 1), T0 + i * H + H, 7.0) for i in range(n)])


def test_window_counts_stats_and_sequences(spark):
    series = features.feature_series(_ramp(spark))
    counts = features.window_row_counts(series).first()
    assert (counts["n_rows"], counts["n_with_leads"], counts["n_complete"]) == (30, 27, 3)
    stats = features.feature_stats(series).first()
    assert stats["feature_mean"][0] == pytest.approx(15.5)
    assert stats["feature_sd"][0] == pytest.approx(8.803408, rel=1e-6)
    examples = features.training_set(_ramp(spark), block_rows=26).orderBy("time").collect()
    assert len(examples) == 3
    first = examples[0]
    mean, sd = 15.5, stats["feature_sd"][0]
    assert [round(v[0] * sd + mean, 9) for v in first["sequence"]] == [float(i) for i in range(1, 26)]
    assert all(v[4] == 0.0 for v in first["sequence"])
    assert first["target"] == [26.0, 27.0, 28.0]
    assert first["target_scaled"] == pytest.approx([-1.0, -1.0, -1.0])
    assert [e["target"][0] for e in examples] == [26.0, 27.0, 28.0]
    examples = features.training_set(_ramp(spark)).select("ticker", "time")
    assert sorted(features.example_keys(_ramp(spark)).collect()) == sorted(examples.collect())
    split_rows = split.train_val_split(examples)
    assert sorted(r["split"] for r in split_rows.collect()) == ["train", "train", "validation"]


def test_target_stats_on_ramp(spark):
    st = features.target_stats(features.feature_series(_ramp(spark))).first()
    assert st["target_mean"] == pytest.approx([27.0, 28.0, 29.0])
    assert st["target_sd"] == pytest.approx([1.0, 1.0, 1.0])
    scaled = sorted(tuple(r["target_scaled"]) for r in features.training_set(_ramp(spark)).collect())
    assert scaled[0] == pytest.approx((-1.0, -1.0, -1.0)) and scaled[2] == pytest.approx((1.0, 1.0, 1.0))


@pytest.mark.parametrize("block_rows", [3, 7, 28, 1000])
def test_blocked_windows_equal_plain_windows(spark, block_rows):
    import random

    rnd = random.Random(block_rows)
    rows = []
    for tk, n in (("C:EURUSD", 61), ("C:USDJPY", 9), ("C:GBPUSD", 1)):
        t = T0
        for i in range(n):
            t += timedelta(hours=rnd.choice([1, 1, 2, 50]))
            rows.append((tk, t, float(rnd.randint(1, 1000))))
    series = features.feature_series(bars(spark, rows))
    n_in = 2 if block_rows == 3 else 5
    n_out = 2
    ctx = S.with_context(features.number_series(series), n_in, n_out, block_rows)
    w = S.block_window(["ticker"])
    got = (
        ctx.select(
            "ticker", "time", "_rn", "_core",
            *[F.lag("closing_price", i).over(w).alias(f"b{i}") for i in range(1, n_in + 1)],
            *[F.lead("closing_price", h).over(w).alias(f"a{h}") for h in range(1, n_out + 1)],
        )
        .where("_core")
        .drop("_core")
    )
    from pyspark.sql import Window

    plain = Window.partitionBy("ticker").orderBy("time")
    want = series.select(
        "ticker", "time", F.row_number().over(plain).cast("bigint").alias("_rn"),
        *[F.lag("closing_price", i).over(plain).alias(f"b{i}") for i in range(1, n_in + 1)],
        *[F.lead("closing_price", h).over(plain).alias(f"a{h}") for h in range(1, n_out + 1)],
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_random_split_is_exact_and_independent_of_partitioning(spark):
    rows = [("C:EURUSD", T0 + i * H, float(i)) for i in range(103)]
    ex = bars(spark, rows).select("ticker", "time")
    a = split.train_val_split(ex, method="random", seed=7)
    b = split.train_val_split(ex.repartition(5), method="random", seed=7)
    assert a.where("split = 'train'").count() == 82
    assert sorted(a.collect()) == sorted(b.collect())
    c = split.train_val_split(ex, method="random", seed=8)
    assert sorted(a.collect()) != sorted(c.collect())


def test_batches_are_full_except_the_last(spark):
    rows = [("C:EURUSD", T0 + i * H, float(i)) for i in range(150)]
    ex = split.train_val_split(bars(spark, rows).select("ticker", "time"))
    b1 = split.assign_batches(ex, epoch=1)
    sizes = {
        (r["split"], r["batch"]): r["count"] for r in b1.groupBy("split", "batch").count().collect()
    }
    assert sizes == {("train", 0): 64, ("train", 1): 56, ("validation", 0): 30}
    order1 = [r["time"] for r in b1.where("split = 'train' and batch = 0").collect()]
    b2 = split.assign_batches(ex, epoch=2)
    order2 = [r["time"] for r in b2.where("split = 'train' and batch = 0").collect()]
    assert set(order1) != set(order2)
    v1 = sorted((r["time"], r["batch"]) for r in b1.where("split = 'validation'").collect())
    v2 = sorted((r["time"], r["batch"]) for r in b2.where("split = 'validation'").collect())
    assert v1 == v2


def test_latest_bars_and_pivot(spark, triangle):
    latest = filters.latest_bars(triangle, 1).collect()
    assert {r["ticker"]: r["time"] for r in latest} == {
        "C:EURUSD": T0 + 2 * H, "C:USDJPY": T0 + 2 * H, "C:JPYEUR": T0 + H,
    }
    piv = filters.pivot_close(triangle, ["C:EURUSD", "C:USDJPY", "C:JPYEUR", "C:EURUSD"])
    assert piv.columns == ["time", "C:EURUSD", "C:USDJPY", "C:JPYEUR"]
    assert piv.count() == 3


def test_feature_scaling_matches_standard_scaler(spark, sf001):
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from cambio.sources.tables import scan_bars, table_path

    current = dedupe_bars(scan_bars(spark, table_path(sf001, "fx_hourly_bars")))
    series = features.feature_series(current)
    ours = features.standardize_features(series, features.feature_stats(series))
    for ticker in ("C:EURUSD", "C:USDJPY"):
        one = series.where(F.col("ticker") == ticker)
        vec = VectorAssembler(inputCols=schemas.FEATURES, outputCol="v").transform(one)
        model = StandardScaler(inputCol="v", outputCol="s", withMean=True, withStd=True).fit(vec)
        theirs = {
            r["time"]: r["s"]
            for r in model.transform(vec).select("time", vector_to_array("s").alias("s")).collect()
        }
        mine = {r["time"]: r["scaled"] for r in ours.where(F.col("ticker") == ticker).collect()}
        assert mine.keys() == theirs.keys() and mine
        for t, v in mine.items():
            assert v == pytest.approx(theirs[t], rel=1e-9, abs=1e-12)


def test_assembled_features_follow_the_feature_order(spark):
    row = (4.0, 2.0, 3.0, 1.0, 5.0, 6.0, 7, T0, T0 + H, "C:EURUSD")
    df = spark.createDataFrame([row], schemas.BARS)
    assert features.assemble_features(df).first()["features"] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
