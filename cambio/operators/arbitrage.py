"""Triangular arbitrage on mean rates: rank currency cycles by round-trip value."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.functions.cycles import cycle_product, cycle_value, flow_step
from cambio.functions.tickers import has_ticker_form, make_ticker
from cambio.functions.timefmt import instant_col
from cambio.operators import aligned, graph

#: Decimal type for exact sums of prices (6 significant digits, any magnitude).
EXACT = "decimal(38,18)"


def mean_close(bars: DataFrame) -> DataFrame:
    """Row count, non-NULL close count and plain mean close per ticker, over all rows."""
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("closing_price").alias("n_close"),
        F.avg("closing_price").alias("mean_close"),
    )


def mean_rates(
    current: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Mean non-NULL close per ticker-form ticker, optionally over ``start <= time < end``.

    A ticker without any close in range has no rate (no row).  The mean is taken
    in exact decimal arithmetic (``rate_exact``), so it does not depend on the order
    in which partitions are summed; ``rate`` is that mean as a double.
    """
    bars = current.where(has_ticker_form("ticker") & F.col("closing_price").isNotNull())
    if start is not None:
        bars = bars.where(F.col("time") >= instant_col(start))
    if end is not None:
        bars = bars.where(F.col("time") < instant_col(end))
    exact = F.avg(F.col("closing_price").cast(EXACT)).alias("rate_exact")
    return bars.groupBy("ticker").agg(exact).select(
        "ticker", F.col("rate_exact").cast("double").alias("rate"), "rate_exact"
    )


def rated_cycles(rates: DataFrame) -> DataFrame:
    """Every directed cycle whose three legs have a rate, with its value."""
    cyc = graph.directed_cycles(graph.pair_edges(rates))
    r = rates.select("ticker", "rate")
    return (
        cyc.join(r.withColumnRenamed("ticker", "ticker1").withColumnRenamed("rate", "rate1"), "ticker1")
        .join(r.withColumnRenamed("ticker", "ticker2").withColumnRenamed("rate", "rate2"), "ticker2")
        .join(r.withColumnRenamed("ticker", "ticker3").withColumnRenamed("rate", "rate3"), "ticker3")
        .select("a", "b", "c", cycle_product("rate1", "rate2", "rate3").alias("value"))
    )


def top_arbitrage(
    rates: DataFrame, k: int = 3, orientation: str = "both", universe: DataFrame | None = None
) -> DataFrame:
    """The ``k`` directed cycles with the highest product of mean rates.

    ``both``: both directions of every currency set compete, and a cycle with a
    missing leg is not ranked.  ``sorted``: only the direction a < b < c of each set
    of ``universe`` is scored, a missing leg scoring minus infinity.  Ties go to
    the smaller codes.  ``ticker1..3`` hold currency codes.
    """
    if orientation == "sorted":
        if universe is None:
            raise ValueError("the sorted orientation needs the currency universe")
        return top_arbitrage_sorted(universe, rates, k)
    if orientation != "both":
        raise ValueError(f"unknown orientation {orientation!r}")
    return (
        rated_cycles(rates)
        .select(
            F.col("a").alias("ticker1"),
            F.col("b").alias("ticker2"),
            F.col("c").alias("ticker3"),
            F.col("value").alias("arbitrage_value"),
        )
        .orderBy(F.desc("arbitrage_value"), "ticker1", "ticker2", "ticker3")
        .limit(k)
    )


def _leg_rates(triplet_legs: DataFrame, rates: DataFrame) -> DataFrame:
    r = rates.select("ticker", "rate", "rate_exact")
    out = triplet_legs
    for i in (1, 2, 3):
        out = out.join(
            r.select(
                F.col("ticker").alias(f"leg{i}"),
                F.col("rate").alias(f"rate{i}"),
                F.col("rate_exact").alias(f"exact{i}"),
            ),
            f"leg{i}",
            "left",
        )
    return out


def _triplet_rates(universe: DataFrame, rates: DataFrame) -> DataFrame:
    """Both directed cycles of every currency triplet with the mean rate of each leg.

    ``forward`` runs c1 -> c2 -> c3 -> c1 and ``reverse`` c1 -> c3 -> c2 -> c1.
    """
    t = graph.currency_triplets(universe)
    fwd = t.select(
        "c1", "c2", "c3", F.lit("forward").alias("direction"),
        make_ticker("c1", "c2").alias("leg1"),
        make_ticker("c2", "c3").alias("leg2"),
        make_ticker("c3", "c1").alias("leg3"),
    )
    rev = t.select(
        "c1", "c2", "c3", F.lit("reverse").alias("direction"),
        make_ticker("c1", "c3").alias("leg1"),
        make_ticker("c3", "c2").alias("leg2"),
        make_ticker("c2", "c1").alias("leg3"),
    )
    both = _leg_rates(fwd.unionByName(rev), rates)
    return both.withColumn(
        "legs_present",
        F.col("rate1").isNotNull() & F.col("rate2").isNotNull() & F.col("rate3").isNotNull(),
    )


def triplet_mean_rates(universe: DataFrame, rates: DataFrame) -> DataFrame:
    """Both directed cycles of every currency triplet with the mean rate of each leg.

    ``forward`` runs c1 -> c2 -> c3 -> c1 and ``reverse`` c1 -> c3 -> c2 -> c1.
    """
    return _triplet_rates(universe, rates).select(
        "c1", "c2", "c3", "direction", "rate1", "rate2", "rate3", "legs_present"
    )


def cycle_values(triplet_rates: DataFrame) -> DataFrame:
    """Round-trip value per directed cycle; minus infinity where a leg is missing."""
    return triplet_rates.select(
        "c1", "c2", "c3", "direction", cycle_value("rate1", "rate2", "rate3").alias("value")
    )


def conversion_flow(universe: DataFrame, rates: DataFrame) -> DataFrame:
    """The three conversion steps of each directed cycle as text; empty if a leg is missing.

    Rates are printed from the exact decimal means, so a mean that falls on a half
    rounds away from zero whatever order its closes were summed in.
    """
    triplet_rates = _triplet_rates(universe, rates)
    fwd = F.col("direction") == "forward"
    first = (F.col("c1"), F.when(fwd, F.col("c2")).otherwise(F.col("c3")))
    second = (first[1], F.when(fwd, F.col("c3")).otherwise(F.col("c2")))
    third = (second[1], F.col("c1"))
    steps = F.array(
        flow_step(first[0], first[1], "exact1"),
        flow_step(second[0], second[1], "exact2"),
        flow_step(third[0], third[1], "exact3"),
    )
    return triplet_rates.select(
        "c1", "c2", "c3", "direction",
        F.when(F.col("legs_present"), steps)
        .otherwise(F.array().cast("array<string>"))
        .alias("flow"),
    )


def top_arbitrage_sorted(universe: DataFrame, rates: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` scoring only the sorted direction (a, b, c) of each currency set.

    A missing leg scores minus infinity and ranks below every finite value.
    """
    legs = graph.currency_triplets(universe).select(
        "c1", "c2", "c3",
        make_ticker("c1", "c2").alias("leg1"),
        make_ticker("c2", "c3").alias("leg2"),
        make_ticker("c3", "c1").alias("leg3"),
    )
    return (
        _leg_rates(legs, rates)
        .select(
            F.col("c1").alias("ticker1"),
            F.col("c2").alias("ticker2"),
            F.col("c3").alias("ticker3"),
            cycle_value("rate1", "rate2", "rate3").alias("arbitrage_value"),
        )
        .orderBy(F.desc("arbitrage_value"), "ticker1", "ticker2", "ticker3")
        .limit(k)
    )


def make_ticker_table(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Every ordered pair of known currencies, its ticker, and whether the table has it."""
    present = bars.select("ticker").distinct().withColumn("present", F.lit(True))
    return (
        graph.ordered_pairs(universe)
        .join(present, "ticker", "left")
        .select("base", "quote", "ticker", F.coalesce("present", F.lit(False)).alias("present"))
    )


def daily_top_arbitrage(current: DataFrame, days: int = 2, k: int = 3) -> DataFrame:
    """What ``top_arbitrage`` over the last ``days`` days says at the end of every day with a bar.

    Each day's closes are summed up once per ticker, and these sums merge into the means of
    every run whose window they lie in, so all runs together read the bars once.  Returns
    the rankings with ``created_at``, the midnight that ends the day.
    """
    exact = F.col("closing_price").cast(EXACT)
    per_day = (
        current.groupBy("ticker", F.to_date("time").alias("day"))
        .agg(F.sum(exact).alias("total"), F.count("closing_price").alias("n"))
    )
    runs = current.select(F.to_date("time").alias("run")).distinct()
    in_window = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("run")
    rates = (
        per_day.where(has_ticker_form("ticker") & (F.col("n") > 0))
        .select("ticker", "total", "n", in_window)
        .groupBy("ticker", "run")
        .agg((F.sum("total").cast(EXACT) / F.sum("n")).cast("double").alias("closing_price"))
        .join(runs, "run", "left_semi")
        .select("ticker", F.date_add("run", 1).cast("timestamp").alias("time"), "closing_price")
    )
    return aligned.top_cycles(rates, k).select(
        F.col("a").alias("ticker1"),
        F.col("b").alias("ticker2"),
        F.col("c").alias("ticker3"),
        F.col("value").alias("arbitrage_value"),
        F.col("time").alias("created_at"),
    )


def stamp(top: DataFrame, as_of) -> DataFrame:
    """Stamp every row of a ranking with one ``created_at`` (a datetime or a Column)."""
    return top.select(
        "ticker1", "ticker2", "ticker3", "arbitrage_value", instant_col(as_of).alias("created_at")
    )
