"""Per-timestamp triangle tests: the legs of each cycle aligned on exact bar time.

The bars of a time are brought together once, as a map from ticker to close.  Cycles are
then formed inside that row, and whatever groups or ranks them by time needs no further
shuffle.  ``current`` must have one row per (ticker, time).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cambio.functions.cycles import cycle_path, cycle_product, opportunity_label, spread
from cambio.functions.tickers import base_of, is_pair_ticker, make_ticker, quote_of
from cambio.operators import graph
from cambio.operators.series import number_rows
from cambio.session import stage

_ALIGNED = ["time", "ticker1", "ticker2", "ticker3", "rate1", "rate2", "rate3"]


def _aligned_cycles(current: DataFrame, cycles: DataFrame) -> DataFrame:
    """Every cycle at every time, with the closes of its legs; NULL where a leg has none.

    The cycles enter as one constant array, whose size depends on the currencies alone.
    """
    legs = ["a", "b", "c", "ticker1", "ticker2", "ticker3"]
    every = cycles.agg(F.collect_list(F.struct(*legs))).scalar()
    closes = F.map_from_entries(F.collect_list(F.struct("ticker", "closing_price"))).alias("closes")
    at_time = current.groupBy("time").agg(closes).select("time", "closes", F.inline(every))
    has_bar = [F.map_contains_key("closes", F.col(f"ticker{i}")) for i in (1, 2, 3)]
    rates = [F.try_element_at("closes", F.col(f"ticker{i}")).alias(f"rate{i}") for i in (1, 2, 3)]
    return at_time.where(has_bar[0] | has_bar[1] | has_bar[2]).select(*legs, "time", *rates)


def align_cycles(current: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Smallest-code rotation of every cycle at every time one of its legs has a bar.

    ``edges`` (from ``graph.pair_edges``) may come from a cheaper ticker-only scan
    of the same table; by default they are derived from ``current``.
    """
    cycles = graph.directed_cycles(edges if edges is not None else graph.pair_edges(current))
    return _aligned_cycles(current, cycles)


def align_triangle_legs(current: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Three leg closes of every triangle (all rotations) at each exact time.

    A row exists when at least one leg has a current bar; a missing leg, or a bar
    with a NULL close, gives a NULL rate.
    """
    al = align_cycles(current, edges)
    return al.select(
        "time", F.inline(F.array(_rotation(1, 2, 3), _rotation(2, 3, 1), _rotation(3, 1, 2)))
    ).select(*_ALIGNED)


def _rotation(*order: int):
    """Legs and rates of a cycle started at another leg."""
    return F.struct(
        *[F.col(f"ticker{i}").alias(f"ticker{n + 1}") for n, i in enumerate(order)],
        *[F.col(f"rate{i}").alias(f"rate{n + 1}") for n, i in enumerate(order)],
    )


def triangle_spread(aligned_legs: DataFrame, formula: str = "product") -> DataFrame:
    """Add ``spread`` to aligned legs (see ``cambio.functions.cycles.spread``)."""
    return aligned_legs.withColumn("spread", spread("rate1", "rate2", "rate3", formula))


def label_opportunities(spreads: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Add ``arbitrage_result``: ``Opportunity`` above the threshold (strict), else ``None``."""
    return spreads.withColumn("arbitrage_result", opportunity_label("spread", threshold))


def triangle_scan(
    current: DataFrame, threshold: float = 0.01, formula: str = "product", edges: DataFrame | None = None
) -> DataFrame:
    """Aligned legs with the round-trip spread and an ``Opportunity`` / ``None`` label."""
    al = align_triangle_legs(current, edges)
    return label_opportunities(triangle_spread(al, formula), threshold).select(
        *_ALIGNED, "spread", "arbitrage_result"
    )


def filter_opportunities(labelled: DataFrame) -> DataFrame:
    """Only the rows flagged ``Opportunity``."""
    return labelled.where(F.col("arbitrage_result") == "Opportunity")


def complete_cycles(current: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Cycles (smallest-code rotation) whose three legs all have a close at a time."""
    bars = current.where(F.col("closing_price").isNotNull())
    return align_cycles(bars, edges).where(
        F.col("rate1").isNotNull() & F.col("rate2").isNotNull() & F.col("rate3").isNotNull()
    )


def complete_cycle_scan(current: DataFrame, threshold: float = 0.01, edges: DataFrame | None = None) -> DataFrame:
    """Every complete cycle at every time, with the product spread and its label."""
    cc = complete_cycles(current, edges)
    return cc.select(
        "time", "ticker1", "ticker2", "ticker3", "rate1", "rate2", "rate3",
        spread("rate1", "rate2", "rate3").alias("spread"),
    ).withColumn("arbitrage_result", opportunity_label("spread", threshold))


def top_cycles(current: DataFrame, k: int = 3, edges: DataFrame | None = None) -> DataFrame:
    """The ``k`` best complete cycles ``a, b, c`` at each time, with ``value`` and ``rank``."""
    cc = complete_cycles(current, edges).select("time", "a", "b", "c", cycle_product("rate1", "rate2", "rate3").alias("value"))
    w = Window.partitionBy("time").orderBy(F.desc("value"), "a", "b", "c")
    return cc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_cycles_by_time(current: DataFrame, k: int = 3, edges: DataFrame | None = None) -> DataFrame:
    """The ``k`` best complete cycles at each time as four-stop paths."""
    return top_cycles(current, k, edges).select(
        "time", "rank", cycle_path("a", "b", "c").alias("path"), F.col("value").alias("arbitrage_value")
    )


def best_cycle_series(current: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """The highest complete-cycle value at each time."""
    return (
        complete_cycles(current, edges)
        .groupBy("time")
        .agg(F.max(cycle_product("rate1", "rate2", "rate3")).alias("value"))
    )


def cycle_spread_stats(scan: DataFrame) -> DataFrame:
    """Per directed cycle: complete minutes, mean and largest spread, flagged minutes.

    Takes the rows of ``complete_cycle_scan``; a grouped aggregate with map-side
    combining, keyed by the cycle's three legs.
    """
    return scan.groupBy("ticker1", "ticker2", "ticker3").agg(
        F.count(F.lit(1)).alias("n_complete"),
        F.avg("spread").alias("mean_spread"),
        F.max("spread").alias("max_spread"),
        F.count_if(F.col("arbitrage_result") == "Opportunity").alias("n_opportunities"),
    )


def opportunity_runs(scan: DataFrame) -> DataFrame:
    """Runs of consecutive minutes in which a cycle stays flagged, one row per run.

    Takes the rows of ``complete_cycle_scan`` over minute bars.  Within a run, the time and
    the position among the cycle's flagged minutes rise together, so their difference names
    the run.  Positions come from counts per day, and no task sorts a cycle's whole history.
    """
    cycle = ["ticker1", "ticker2", "ticker3"]
    flagged = stage(filter_opportunities(scan).select(*cycle, "time", "spread"), "flagged_minutes")
    numbered = number_rows(flagged, cycle, [F.col("time")], F.to_date("time"))
    run = F.unix_seconds("time") - F.col("_rn") * 60
    return (
        numbered.groupBy(*cycle, run.alias("run"))
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count(F.lit(1)).alias("n_minutes"),
            F.max("spread").alias("peak_spread"),
        )
        .drop("run")
    )


def delayed_returns(scan: DataFrame, delay: timedelta = timedelta(minutes=1)) -> DataFrame:
    """What each cycle would have returned ``delay`` after it was flagged, one row per cycle.

    Takes the rows of ``complete_cycle_scan``, which are read twice.  A signal is filled if
    the cycle is complete at exactly the later time; its return is the spread at that time.
    """
    cycle = ["ticker1", "ticker2", "ticker3"]
    later = scan.select(*cycle, (F.col("time") - F.lit(delay)).alias("time"), F.col("spread").alias("gain"))
    signals = filter_opportunities(scan).select(*cycle, "time", "spread")
    return (
        signals.join(later, [*cycle, "time"], "left")
        .groupBy(*cycle)
        .agg(
            F.count(F.lit(1)).alias("signals"),
            F.count("gain").alias("filled"),
            F.avg(F.when(F.col("gain").isNotNull(), F.col("spread"))).alias("mean_signal"),
            F.avg("gain").alias("mean_return"),
            F.min("gain").alias("worst_return"),
            F.count_if(F.col("gain") > 0).alias("profitable"),
        )
    )


_QUOTES = "array<struct<base:string,quote:string,close:double,implied:double>>"


def mispriced_quotes(current: DataFrame, limit: float = 0.01, least_routes: int = 3) -> DataFrame:
    """Closes further than ``limit`` from what the other pairs of the same time imply.

    The routes of a pair are its inverse and every way through a third currency.  Their median
    is the implied rate, so a single bad quote moves no rate but its own.  Pairs with fewer than
    ``least_routes`` routes are not judged.  A time's bars are moved once, and its routes, whose
    number depends on the currencies alone, are formed and grouped where they are.
    """
    priced = is_pair_ticker("ticker") & (F.col("closing_price") > 0) & (F.col("closing_price") < float("inf"))
    legs = current.where(priced).select(
        "time", base_of().alias("base"), quote_of().alias("quote"), F.col("closing_price").alias("close")
    )
    from_base = legs.repartition("time").groupBy("time", "base").agg(
        F.map_from_entries(F.collect_list(F.struct("quote", "close"))).alias("onward")
    )
    at_time = from_base.groupBy("time").agg(F.map_from_entries(F.collect_list(F.struct("base", "onward"))).alias("rates"))

    def quotes(base, leg):
        """A leg as itself, as the inverse of its opposite, and as the first half of longer routes."""
        none = F.lit(None).cast("double")
        own = F.struct(base.alias("base"), leg["key"].alias("quote"), leg["value"].alias("close"), none.alias("implied"))
        opposite = F.struct(leg["key"].alias("base"), base.alias("quote"), none.alias("close"), (1 / leg["value"]).alias("implied"))
        onward = F.filter(F.map_entries(F.try_element_at("rates", leg["key"])), lambda second: second["key"] != base)
        through = F.transform(onward, lambda second: F.struct(
            base.alias("base"), second["key"].alias("quote"), none.alias("close"), (leg["value"] * second["value"]).alias("implied")
        ))
        return F.concat(F.array(own, opposite), F.coalesce(through, F.array().cast(_QUOTES)))

    every = F.flatten(F.transform(F.map_entries("rates"), lambda row: F.flatten(
        F.transform(F.map_entries(row["value"]), lambda leg: quotes(row["key"], leg))
    )))
    judged = at_time.select("time", F.inline(every)).groupBy("time", "base", "quote").agg(
        F.max("close").alias("closing_price"), F.sort_array(F.collect_list("implied")).alias("routes")
    )
    n = F.size("routes")
    middle = (F.get("routes", F.floor((n - 1) / 2).cast("int")) + F.get("routes", F.floor(n / 2).cast("int"))) / 2
    # An implied rate can be too small for a double; any close is then far above it.
    gap = F.coalesce(F.try_divide("closing_price", "implied_rate"), F.lit(float("inf"))) - 1
    return (
        judged.where(F.col("closing_price").isNotNull() & (n >= least_routes))
        .select(
            make_ticker(F.col("base"), F.col("quote")).alias("ticker"), "time", "closing_price",
            middle.alias("implied_rate"), n.cast("bigint").alias("n_routes"),
        )
        .withColumn("gap", gap)
        .where(F.abs("gap") > limit)
    )
