"""Reference SQL (DuckDB dialect) stating what the arbitrage jobs return."""

from cambio.plans.bars_sql import CURRENT_BARS_CTE

#: Distinct usable tickers as (ticker, base, quote).
EDGES_CTE = """
edges AS (
  SELECT DISTINCT ticker, substr(ticker, 3, 3) AS base, substr(ticker, 6, 3) AS quote
  FROM fx_hourly_bars
  WHERE regexp_full_match(ticker, 'C:[A-Z]{6}') AND substr(ticker, 3, 3) <> substr(ticker, 6, 3)
)"""

UNIVERSE_CTE = """
universe AS (
  SELECT DISTINCT unnest([substr(ticker, 3, 3), substr(ticker, 6, 3)]) AS currency
  FROM (SELECT DISTINCT ticker FROM fx_hourly_bars WHERE regexp_full_match(ticker, 'C:[A-Z]{6}'))
)"""

RATES_CTE = """
rates AS (
  SELECT ticker, avg(closing_price) AS rate FROM current
  WHERE regexp_full_match(ticker, 'C:[A-Z]{6}') AND closing_price IS NOT NULL
  GROUP BY ticker
)"""

TRIPLETS_CTE = """
triplets AS (
  SELECT a.currency AS c1, b.currency AS c2, c.currency AS c3
  FROM universe a JOIN universe b ON a.currency < b.currency JOIN universe c ON b.currency < c.currency
)"""

TRIPLET_RATES_CTE = """
cycles AS (
  SELECT c1, c2, c3, 'forward' AS direction,
         'C:' || c1 || c2 AS l1, 'C:' || c2 || c3 AS l2, 'C:' || c3 || c1 AS l3 FROM triplets
  UNION ALL
  SELECT c1, c2, c3, 'reverse',
         'C:' || c1 || c3, 'C:' || c3 || c2, 'C:' || c2 || c1 FROM triplets
), triplet_rates AS (
  SELECT y.c1, y.c2, y.c3, y.direction, r1.rate AS rate1, r2.rate AS rate2, r3.rate AS rate3,
         (r1.rate IS NOT NULL AND r2.rate IS NOT NULL AND r3.rate IS NOT NULL) AS legs_present
  FROM cycles y
  LEFT JOIN rates r1 ON r1.ticker = y.l1
  LEFT JOIN rates r2 ON r2.ticker = y.l2
  LEFT JOIN rates r3 ON r3.ticker = y.l3
)"""

_ALL = f"WITH {CURRENT_BARS_CTE}, {UNIVERSE_CTE}, {RATES_CTE}, {TRIPLETS_CTE}, {TRIPLET_RATES_CTE}"

ENUMERATE_TRIANGLES_SQL = f"""
WITH {EDGES_CTE}
SELECT x.ticker AS ticker1, y.ticker AS ticker2, z.ticker AS ticker3
FROM edges x JOIN edges y ON x.quote = y.base
JOIN edges z ON y.quote = z.base AND z.quote = x.base"""

CURRENCY_UNIVERSE_SQL = f"WITH {UNIVERSE_CTE} SELECT currency FROM universe"

CURRENCY_TRIPLETS_SQL = f"WITH {UNIVERSE_CTE}, {TRIPLETS_CTE} SELECT * FROM triplets"

TRIPLET_MEAN_RATES_SQL = f"{_ALL} SELECT * FROM triplet_rates"

CYCLE_VALUE_SQL = f"""{_ALL}
SELECT c1, c2, c3, direction,
       CASE WHEN legs_present THEN rate1 * rate2 * rate3 ELSE CAST('-inf' AS DOUBLE) END AS value
FROM triplet_rates"""

#: Mean rate text from exact sums: prices are read as their shortest decimal text,
#: summed exactly, and the mean rounded half away from zero to 8 digits in integers.
_RATE_TEXT_CTE = """
exact AS (
  SELECT ticker, count(*) AS n,
         CAST(replace(CAST(sum(CAST(CAST(closing_price AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR),
                      '.', '') AS HUGEINT) AS s
  FROM current
  WHERE regexp_full_match(ticker, 'C:[A-Z]{6}') AND closing_price IS NOT NULL
  GROUP BY ticker
), rate_text AS (
  SELECT ticker, (2 * s + n * CAST(10000000000 AS HUGEINT)) // (2 * n * CAST(10000000000 AS HUGEINT)) AS r
  FROM exact
), texts AS (
  SELECT ticker, CAST(r // 100000000 AS VARCHAR) || '.' || lpad(CAST(r % 100000000 AS VARCHAR), 8, '0') AS txt
  FROM rate_text
)"""

CONVERSION_FLOW_SQL = f"""{_ALL}, {_RATE_TEXT_CTE}, steps AS (
  SELECT *, CASE WHEN direction = 'forward' THEN c2 ELSE c3 END AS s1,
            CASE WHEN direction = 'forward' THEN c3 ELSE c2 END AS s2
  FROM triplet_rates
)
SELECT c1, c2, c3, direction,
  CASE WHEN legs_present THEN [
    c1 || ' -> ' || s1 || ' @ ' || (SELECT txt FROM texts WHERE ticker = 'C:' || c1 || s1),
    s1 || ' -> ' || s2 || ' @ ' || (SELECT txt FROM texts WHERE ticker = 'C:' || s1 || s2),
    s2 || ' -> ' || c1 || ' @ ' || (SELECT txt FROM texts WHERE ticker = 'C:' || s2 || c1)]
  ELSE CAST([] AS VARCHAR[]) END AS flow
FROM steps"""

TOP_ARBITRAGE_SORTED_AS_WRITTEN_SQL = f"""{_ALL}
SELECT c1 AS ticker1, c2 AS ticker2, c3 AS ticker3,
       CASE WHEN legs_present THEN rate1 * rate2 * rate3 ELSE CAST('-inf' AS DOUBLE) END AS arbitrage_value
FROM triplet_rates WHERE direction = 'forward'
ORDER BY arbitrage_value DESC, ticker1, ticker2, ticker3 LIMIT 3"""

ARBITRAGE_SNAPSHOT_SQL = f"""{_ALL}
SELECT c1 AS ticker1, CASE WHEN direction = 'forward' THEN c2 ELSE c3 END AS ticker2,
       CASE WHEN direction = 'forward' THEN c3 ELSE c2 END AS ticker3,
       rate1 * rate2 * rate3 AS arbitrage_value,
       (SELECT max(created_at) FROM fx_hourly_bars) AS created_at
FROM triplet_rates WHERE legs_present
ORDER BY arbitrage_value DESC, ticker1, ticker2, ticker3 LIMIT 3"""

TOP_ARBITRAGE_LAST_TWO_DAYS_SQL = f"""
WITH {CURRENT_BARS_CTE}, {UNIVERSE_CTE},
b AS (SELECT max(time) + INTERVAL 1 HOUR AS hi FROM fx_hourly_bars),
rates AS (
  SELECT ticker, avg(closing_price) AS rate FROM current, b
  WHERE regexp_full_match(ticker, 'C:[A-Z]{{6}}') AND closing_price IS NOT NULL
    AND time >= b.hi - INTERVAL 2 DAY AND time < b.hi
  GROUP BY ticker
), {TRIPLETS_CTE}, {TRIPLET_RATES_CTE}
SELECT c1 AS ticker1, CASE WHEN direction = 'forward' THEN c2 ELSE c3 END AS ticker2,
       CASE WHEN direction = 'forward' THEN c3 ELSE c2 END AS ticker3,
       rate1 * rate2 * rate3 AS arbitrage_value, (SELECT hi FROM b) AS created_at
FROM triplet_rates WHERE legs_present
ORDER BY arbitrage_value DESC, ticker1, ticker2, ticker3 LIMIT 3"""

MAKE_TICKER_SQL = f"""
WITH {UNIVERSE_CTE}
SELECT b.currency AS base, q.currency AS quote, 'C:' || b.currency || q.currency AS ticker,
       ('C:' || b.currency || q.currency) IN (SELECT ticker FROM fx_hourly_bars) AS present
FROM universe b JOIN universe q ON b.currency <> q.currency"""

_ALIGNED = f"""
WITH {CURRENT_BARS_CTE}, {EDGES_CTE}, tri AS (
  SELECT x.ticker AS ticker1, y.ticker AS ticker2, z.ticker AS ticker3
  FROM edges x JOIN edges y ON x.quote = y.base
  JOIN edges z ON y.quote = z.base AND z.quote = x.base
), times AS (
  SELECT DISTINCT t.ticker1, t.ticker2, t.ticker3, c.time
  FROM tri t JOIN current c ON c.ticker IN (t.ticker1, t.ticker2, t.ticker3)
), aligned AS (
  SELECT t.time, t.ticker1, t.ticker2, t.ticker3,
         c1.closing_price AS rate1, c2.closing_price AS rate2, c3.closing_price AS rate3
  FROM times t
  LEFT JOIN current c1 ON c1.ticker = t.ticker1 AND c1.time = t.time
  LEFT JOIN current c2 ON c2.ticker = t.ticker2 AND c2.time = t.time
  LEFT JOIN current c3 ON c3.ticker = t.ticker3 AND c3.time = t.time
)"""

ALIGN_TRIANGLE_LEGS_SQL = f"{_ALIGNED} SELECT * FROM aligned"

TRIANGLE_OPPORTUNITY_SCAN_SQL = f"""{_ALIGNED}
SELECT *, rate1 * rate2 * rate3 - 1 AS spread,
       CASE WHEN rate1 * rate2 * rate3 - 1 > 0.01 THEN 'Opportunity' ELSE 'None' END AS arbitrage_result
FROM aligned"""

TRIANGLE_SPREAD_RATIO_AS_WRITTEN_SQL = f"""{_ALIGNED}
SELECT *, rate1 * rate2 / rate3 - 1 AS spread,
       CASE WHEN rate1 * rate2 / rate3 - 1 > 0.01 THEN 'Opportunity' ELSE 'None' END AS arbitrage_result
FROM aligned"""

FILTER_OPPORTUNITIES_SQL = f"""{_ALIGNED}
SELECT *, rate1 * rate2 * rate3 - 1 AS spread, 'Opportunity' AS arbitrage_result
FROM aligned WHERE rate1 * rate2 * rate3 - 1 > 0.01"""

_COMPLETE = f"""
WITH {CURRENT_BARS_CTE}, {EDGES_CTE}, cyc AS (
  SELECT x.base AS a, x.quote AS b, y.quote AS c, x.ticker AS t1, y.ticker AS t2, z.ticker AS t3
  FROM edges x JOIN edges y ON x.quote = y.base
  JOIN edges z ON y.quote = z.base AND z.quote = x.base
  WHERE x.base < x.quote AND x.base < y.quote
), complete AS (
  SELECT c1.time, y.a || '->' || y.b || '->' || y.c || '->' || y.a AS path,
         c1.closing_price * c2.closing_price * c3.closing_price AS value
  FROM cyc y
  JOIN current c1 ON c1.ticker = y.t1
  JOIN current c2 ON c2.ticker = y.t2 AND c2.time = c1.time
  JOIN current c3 ON c3.ticker = y.t3 AND c3.time = c1.time
  WHERE c1.closing_price IS NOT NULL AND c2.closing_price IS NOT NULL
    AND c3.closing_price IS NOT NULL
)"""

TOP_ARBITRAGE_BY_TIME_SQL = f"""{_COMPLETE}
SELECT time, CAST(row_number() OVER (PARTITION BY time ORDER BY value DESC, path) AS INTEGER) AS rank,
       path, value AS arbitrage_value
FROM complete QUALIFY rank <= 3"""

ARBITRAGE_SERIES_SQL = f"{_COMPLETE} SELECT time, max(value) AS value FROM complete GROUP BY time"

_MINUTE_COMPLETE = _COMPLETE.replace("fx_hourly_bars", "fx_minute_bars").replace(
    "closing_price IS NOT NULL", "closing_price > 0"
).replace(
    "SELECT c1.time,", "SELECT c1.time, y.t1 AS ticker1, y.t2 AS ticker2, y.t3 AS ticker3,"
)

ARBITRAGE_PERSISTENCE_SQL = f"""{_MINUTE_COMPLETE}, flagged AS (
  SELECT ticker1, ticker2, ticker3, time, value - 1 AS spread,
         time - to_minutes(row_number() OVER (PARTITION BY ticker1, ticker2, ticker3 ORDER BY time)) AS run
  FROM complete WHERE value - 1 > 0.01 AND NOT isnan(value)
)
SELECT ticker1, ticker2, ticker3, min(time) AS start_time, max(time) AS end_time,
       count(*) AS n_minutes, max(spread) AS peak_spread
FROM flagged GROUP BY ticker1, ticker2, ticker3, run"""

ARBITRAGE_BACKTEST_SQL = f"""{_MINUTE_COMPLETE}, spreads AS (
  SELECT ticker1, ticker2, ticker3, time, value - 1 AS spread FROM complete WHERE NOT isnan(value)
)
SELECT s.ticker1, s.ticker2, s.ticker3, count(*) AS signals, count(l.spread) AS filled,
       avg(s.spread) FILTER (l.spread IS NOT NULL) AS mean_signal, avg(l.spread) AS mean_return,
       min(l.spread) AS worst_return, count(*) FILTER (l.spread > 0) AS profitable
FROM spreads s LEFT JOIN spreads l
  ON l.ticker1 = s.ticker1 AND l.ticker2 = s.ticker2 AND l.ticker3 = s.ticker3
  AND l.time = s.time + INTERVAL 1 MINUTE
WHERE s.spread > 0.01 GROUP BY s.ticker1, s.ticker2, s.ticker3"""


#: One run per date with a bar, over the two days that end with it.
ARBITRAGE_HISTORY_SQL = """
WITH current AS (
  SELECT * FROM fx_hourly_history
  QUALIFY row_number() OVER (
    PARTITION BY ticker, time
    ORDER BY created_at DESC, closing_price DESC NULLS LAST, volume DESC NULLS LAST,
             avg_volume_weight DESC NULLS LAST, opening_price DESC NULLS LAST,
             highest_price DESC NULLS LAST, lowest_price DESC NULLS LAST,
             transactions DESC NULLS LAST) = 1
), runs AS (
  SELECT DISTINCT date_trunc('day', time) + INTERVAL 1 DAY AS as_of FROM current
), rates AS (
  SELECT as_of, ticker, substr(ticker, 3, 3) AS base, substr(ticker, 6, 3) AS quote, avg(closing_price) AS rate
  FROM runs JOIN current ON time >= as_of - INTERVAL 2 DAY AND time < as_of
  WHERE closing_price IS NOT NULL
  GROUP BY as_of, ticker
)
SELECT x.base AS ticker1, x.quote AS ticker2, y.quote AS ticker3,
       x.rate * y.rate * z.rate AS arbitrage_value, x.as_of AS created_at
FROM rates x
JOIN rates y ON y.as_of = x.as_of AND y.base = x.quote AND x.base < x.quote AND x.base < y.quote
JOIN rates z ON z.as_of = x.as_of AND z.base = y.quote AND z.quote = x.base
QUALIFY row_number() OVER (
  PARTITION BY x.as_of ORDER BY x.rate * y.rate * z.rate DESC, ticker1, ticker2, ticker3) <= 3"""


#: Minute closes against the median of their inverse and of all routes through a third currency.
MISPRICED_QUOTES_SQL = """
WITH legs AS (
  SELECT ticker, time, closing_price, substr(ticker, 3, 3) AS base, substr(ticker, 6, 3) AS quote
  FROM (
    SELECT * FROM fx_minute_bars
    QUALIFY row_number() OVER (
      PARTITION BY ticker, time
      ORDER BY created_at DESC, closing_price DESC NULLS LAST, volume DESC NULLS LAST,
               avg_volume_weight DESC NULLS LAST, opening_price DESC NULLS LAST,
               highest_price DESC NULLS LAST, lowest_price DESC NULLS LAST,
               transactions DESC NULLS LAST) = 1
  )
  WHERE regexp_full_match(ticker, 'C:[A-Z]{6}') AND substr(ticker, 3, 3) <> substr(ticker, 6, 3)
    AND closing_price > 0 AND isfinite(closing_price)
), routes AS (
  SELECT time, quote AS base, base AS quote, 1 / closing_price AS rate FROM legs
  UNION ALL
  SELECT x.time, x.base, y.quote, x.closing_price * y.closing_price
  FROM legs x JOIN legs y ON y.time = x.time AND y.base = x.quote AND y.quote <> x.base
), implied AS (
  SELECT time, base, quote, median(rate) AS implied_rate, count(*) AS n_routes FROM routes GROUP BY ALL
)
SELECT ticker, time, closing_price, implied_rate, n_routes, closing_price / implied_rate - 1 AS gap
FROM legs JOIN implied USING (time, base, quote)
WHERE n_routes >= 3 AND abs(closing_price / implied_rate - 1) > 0.01"""
