"""Supervised training data: scaled feature vectors, 24 lags in, 3 leads out.

The series of a ticker is its current bars with all six features present, ordered
by time; offsets count rows, not hours, so a gap such as a weekend is stepped over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio import schemas
from cambio.functions.timefmt import utc_date
from cambio.operators import series as S

N_IN = 24
N_OUT = 3


def feature_series(current: DataFrame) -> DataFrame:
    """Current bars with all six features non-NULL."""
    cond = F.lit(True)
    for c in schemas.FEATURES:
        cond = cond & F.col(c).isNotNull()
    return current.where(cond)


def assemble_features(bars: DataFrame) -> DataFrame:
    """Add ``features``: the six model inputs packed into one vector, in feature order."""
    return bars.withColumn("features", F.array(*[F.col(c) for c in schemas.FEATURES]))


def feature_stats(series: DataFrame) -> DataFrame:
    """Scaler fit per ticker: row count, means and sample deviations of the six features."""
    return series.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(c) for c in schemas.FEATURES]).alias("feature_mean"),
        F.array(*[F.stddev_samp(c) for c in schemas.FEATURES]).alias("feature_sd"),
    )


def zscore(x: Column, mean: Column, sd: Column) -> Column:
    """``(x - mean) / sd``, and 0.0 where the deviation is 0 or NULL."""
    return F.when(sd.isNull() | (sd == F.lit(0.0)), F.lit(0.0)).otherwise((x - mean) / sd)


def standardize_features(series: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``scaled``, the six features z-scored with their ticker's statistics.

    ``stats`` has one row per ticker, so the join's small side is bounded by the
    ticker count; adaptive execution broadcasts it when it is small.
    """
    joined = series.join(stats.select("ticker", "feature_mean", "feature_sd"), "ticker")
    scaled = F.array(
        *[
            zscore(F.col(c), F.col("feature_mean")[i], F.col("feature_sd")[i])
            for i, c in enumerate(schemas.FEATURES)
        ]
    )
    return joined.withColumn("scaled", scaled).drop("feature_mean", "feature_sd")


def number_series(series: DataFrame) -> DataFrame:
    """Add ``_rn``, each bar's position in its ticker's series."""
    return S.number_rows(series, ["ticker"], [F.col("time")], utc_date("time"))


def windowed(
    scaled: DataFrame, n_in: int = N_IN, n_out: int = N_OUT, block_rows: int = S.DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Scaled series with ``lags`` (1..n_in rows back) and ``leads`` (closes 1..n_out ahead)."""
    ctx = S.with_context(number_series(scaled), n_in, n_out, block_rows)
    w = S.block_window(["ticker"])
    return (
        ctx.select(
            "*",
            F.array(*[F.lag("scaled", i).over(w) for i in range(1, n_in + 1)]).alias("lags"),
            F.array(*[F.lead("closing_price", h).over(w) for h in range(1, n_out + 1)]).alias("leads"),
        )
        .where(F.col("_core"))
        .drop("_block", "_core")
    )


def lag_features(scaled: DataFrame, n_in: int = N_IN, block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``lags``: element i is the scaled vector i rows earlier, NULL when there is none."""
    return windowed(scaled, n_in, 0, block_rows).select("ticker", "time", "lags")


def lead_targets(series: DataFrame, n_out: int = N_OUT, block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``price_t1..`` : the closes 1..n_out rows later, NULL past the series end."""
    ctx = S.with_context(number_series(series), 0, n_out, block_rows)
    w = S.block_window(["ticker"])
    return (
        ctx.select(
            "ticker", "time", "_core",
            *[F.lead("closing_price", h).over(w).alias(f"price_t{h}") for h in range(1, n_out + 1)],
        )
        .where(F.col("_core"))
        .drop("_core")
    )


def window_row_counts(series: DataFrame, n_in: int = N_IN, n_out: int = N_OUT) -> DataFrame:
    """Rows per ticker before windowing, with all leads, and with all leads and lags.

    With one row per (ticker, time), the windowed counts follow from the row count.
    """
    n = F.count(F.lit(1))
    return series.groupBy("ticker").agg(
        n.alias("n_rows"),
        F.greatest(n - F.lit(n_out), F.lit(0)).cast("bigint").alias("n_with_leads"),
        F.greatest(n - F.lit(n_in + n_out), F.lit(0)).cast("bigint").alias("n_complete"),
    )


def drop_incomplete_windows(windows: DataFrame) -> DataFrame:
    """Keep rows whose every lag and lead is present; ``n`` rows leave ``max(0, n - 27)``."""
    complete = F.forall("lags", lambda v: v.isNotNull()) & F.forall("leads", lambda v: v.isNotNull())
    return windows.where(complete)


def build_sequences(windows: DataFrame) -> DataFrame:
    """Stack lags and the current vector into ``sequence``, oldest first."""
    return windows.withColumn("sequence", F.concat(F.reverse(F.col("lags")), F.array(F.col("scaled"))))


def complete_windows(windows: DataFrame) -> DataFrame:
    """Rows with every lag and lead present: ``sequence`` (oldest first) and ``target``."""
    return build_sequences(drop_incomplete_windows(windows)).select(
        "ticker", "time", "sequence", F.col("leads").alias("target")
    )


def horizon_stats(rows: DataFrame, n: str, n_in: int = N_IN, n_out: int = N_OUT) -> DataFrame:
    """Per ticker: mean and sample deviation of each horizon's target over its first ``n`` examples.

    ``rows`` are numbered series rows that carry the column ``n``.  Example ``k`` is row
    ``k + n_in``, so its target at horizon ``h`` is the close of row ``k + n_in + h``, and no
    windows need to be built.
    """
    target = lambda h: F.when(
        F.col("_rn").between(F.lit(n_in + 1 + h), F.col(n) + F.lit(n_in + h)), F.col("closing_price")
    )
    return rows.groupBy("ticker").agg(
        F.array(*[F.avg(target(h)) for h in range(1, n_out + 1)]).alias("target_mean"),
        F.array(*[F.stddev_samp(target(h)) for h in range(1, n_out + 1)]).alias("target_sd"),
    )


def target_stats(series: DataFrame) -> DataFrame:
    """Per ticker: example count, and mean and sample deviation of each horizon's target."""
    counts = window_row_counts(series).where("n_complete > 0").select("ticker", F.col("n_complete").alias("n_examples"))
    rows = number_series(series.select("ticker", "time", "closing_price")).join(counts, "ticker")
    return counts.join(horizon_stats(rows, "n_examples"), "ticker")


def standardize_targets(examples: DataFrame, stats: DataFrame, n_out: int = N_OUT) -> DataFrame:
    """Add ``target_scaled``: each horizon z-scored with its own statistics."""
    j = examples.join(stats.select("ticker", "target_mean", "target_sd"), "ticker")
    scaled = F.array(
        *[zscore(F.col("target")[h], F.col("target_mean")[h], F.col("target_sd")[h]) for h in range(n_out)]
    )
    return j.withColumn("target_scaled", scaled).drop("target_mean", "target_sd")


def example_keys(series: DataFrame) -> DataFrame:
    """``ticker, time`` of the training examples, from row positions and without windows.

    An example needs ``N_IN`` bars of its ticker before it and ``N_OUT`` after it.
    """
    keys = series.select("ticker", "time")
    last = keys.groupBy("ticker").agg((F.count(F.lit(1)) - F.lit(N_OUT)).alias("_last"))
    return (
        number_series(keys)
        .join(last, "ticker")
        .where((F.col("_rn") > N_IN) & (F.col("_rn") <= F.col("_last")))
        .select("ticker", "time")
    )


def _lazy(df: DataFrame, name: str) -> DataFrame:
    return df


def training_set(current: DataFrame, block_rows: int = S.DEFAULT_BLOCK_ROWS, stage=_lazy) -> DataFrame:
    """The whole feature pipeline for every ticker.

    Features are scaled with statistics over the full series, lags and leads are
    attached, incomplete windows dropped, and targets scaled per horizon.  The series
    feeds several branches; ``stage(df, name)`` may materialise it
    (``cambio.session.stage``) so that none of them recomputes it.
    """
    ser = stage(feature_series(current), "series")
    scaled = standardize_features(ser, feature_stats(ser))
    examples = complete_windows(windowed(scaled, block_rows=block_rows))
    return standardize_targets(examples, target_stats(ser)).select(
        "ticker", "time", "sequence", "target", "target_scaled"
    )
