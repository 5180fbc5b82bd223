"""The currency graph: currencies are vertices, stored tickers are directed edges.

Every table here is derived from the distinct tickers of a bar table, so its size is
bounded by the ticker universe, not by the number of bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.functions.tickers import base_of, has_ticker_form, is_pair_ticker, make_ticker, quote_of


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Distinct ticker texts (exact text, malformed ones included) with their row counts."""
    return df.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"))


def pair_edges(bars: DataFrame) -> DataFrame:
    """Distinct usable tickers as edges ``(ticker, base, quote)``."""
    return (
        bars.select("ticker")
        .where(is_pair_ticker("ticker"))
        .distinct()
        .select("ticker", base_of("ticker").alias("base"), quote_of("ticker").alias("quote"))
    )


def currency_universe(bars: DataFrame) -> DataFrame:
    """Every code that is the base or the quote of a ticker-form ticker."""
    tickers = bars.select("ticker").where(has_ticker_form("ticker")).distinct()
    return tickers.select(
        F.explode(F.array(base_of("ticker"), quote_of("ticker"))).alias("currency")
    ).distinct()


def enumerate_triangles(edges: DataFrame) -> DataFrame:
    """Every ordered (a, b, c) with edges ab, bc and ca; each rotation is its own row."""
    x, y, z = edges.alias("x"), edges.alias("y"), edges.alias("z")
    return (
        x.join(y, F.col("x.quote") == F.col("y.base"))
        .join(z, (F.col("y.quote") == F.col("z.base")) & (F.col("z.quote") == F.col("x.base")))
        .select(
            F.col("x.ticker").alias("ticker1"),
            F.col("y.ticker").alias("ticker2"),
            F.col("z.ticker").alias("ticker3"),
        )
    )


def directed_cycles(edges: DataFrame) -> DataFrame:
    """Each directed 3-cycle once, as the rotation that starts at its smallest code.

    Columns ``a, b, c`` (codes) and ``ticker1..3`` (legs ab, bc, ca).
    """
    x, y, z = edges.alias("x"), edges.alias("y"), edges.alias("z")
    return (
        x.join(
            y,
            (F.col("x.quote") == F.col("y.base")) & (F.col("x.base") < F.col("x.quote")),
        )
        .join(
            z,
            (F.col("y.quote") == F.col("z.base"))
            & (F.col("z.quote") == F.col("x.base"))
            & (F.col("x.base") < F.col("y.quote")),
        )
        .select(
            F.col("x.base").alias("a"),
            F.col("x.quote").alias("b"),
            F.col("y.quote").alias("c"),
            F.col("x.ticker").alias("ticker1"),
            F.col("y.ticker").alias("ticker2"),
            F.col("z.ticker").alias("ticker3"),
        )
    )


def currency_triplets(universe: DataFrame) -> DataFrame:
    """Every set of three currencies once, written ``c1 < c2 < c3``.

    The result is n(n-1)(n-2)/6 rows by definition; the universe is a handful of
    codes, so the ordered self-join runs as a nested loop over it.
    """
    u1 = universe.select(F.col("currency").alias("c1"))
    u2 = universe.select(F.col("currency").alias("c2"))
    u3 = universe.select(F.col("currency").alias("c3"))
    return (
        u1.join(u2, F.col("c1") < F.col("c2"))
        .join(u3, F.col("c2") < F.col("c3"))
        .select("c1", "c2", "c3")
    )


def ordered_pairs(universe: DataFrame) -> DataFrame:
    """Every ordered pair of distinct currencies with its ticker text."""
    b = universe.select(F.col("currency").alias("base"))
    q = universe.select(F.col("currency").alias("quote"))
    return b.join(q, F.col("base") != F.col("quote")).select(
        "base", "quote", make_ticker("base", "quote").alias("ticker")
    )
