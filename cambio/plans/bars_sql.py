"""Reference SQL (DuckDB dialect) stating what the bar-table jobs return.

Each constant reads the tables as views named after them and is compared with the
Spark job in the test suite.
"""

#: Current bars: newest-written row per (ticker, time), ties on larger values.
CURRENT_BARS_CTE = """
current AS (
  SELECT opening_price, highest_price, lowest_price, closing_price, volume,
         avg_volume_weight, transactions, time, created_at, ticker
  FROM fx_hourly_bars
  QUALIFY row_number() OVER (
    PARTITION BY ticker, time
    ORDER BY created_at DESC, closing_price DESC NULLS LAST, volume DESC NULLS LAST,
             avg_volume_weight DESC NULLS LAST, opening_price DESC NULLS LAST,
             highest_price DESC NULLS LAST, lowest_price DESC NULLS LAST,
             transactions DESC NULLS LAST) = 1
)"""

DEDUPE_BARS_SQL = f"WITH {CURRENT_BARS_CTE} SELECT * FROM current"

SCAN_BARS_SQL = "SELECT * FROM fx_hourly_bars"

FILTER_TICKER_SQL = "SELECT * FROM fx_hourly_bars WHERE ticker = 'C:EURUSD'"

FILTER_TICKERS_SQL = (
    "SELECT * FROM fx_hourly_bars WHERE ticker IN ('C:EURUSD', 'C:USDJPY', 'C:JPYEUR')"
)

SELECT_FEATURES_SQL = """
SELECT ticker, time, closing_price, highest_price, lowest_price, opening_price, volume,
       avg_volume_weight
FROM fx_hourly_bars"""

PREVIEW_ROWS_SQL = """
SELECT * FROM fx_hourly_bars
ORDER BY time, ticker, created_at, closing_price NULLS LAST, volume NULLS LAST,
         avg_volume_weight NULLS LAST, opening_price NULLS LAST, highest_price NULLS LAST,
         lowest_price NULLS LAST, transactions NULLS LAST
LIMIT 20"""

LATEST_BARS_SQL = f"""
WITH {CURRENT_BARS_CTE}
SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY time DESC) AS INTEGER) AS rank
FROM current QUALIFY rank <= 1"""

TIME_EXTENT_SQL = "SELECT min(time) AS min_time, max(time) AS max_time FROM fx_hourly_bars"

PRICE_SERIES_SQL = f"""
WITH {CURRENT_BARS_CTE}
SELECT ticker, time, closing_price AS price FROM current WHERE closing_price IS NOT NULL"""

DAILY_CLOSE_SQL = f"""
WITH {CURRENT_BARS_CTE}, d AS (
  SELECT ticker, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, time, closing_price
  FROM current WHERE closing_price IS NOT NULL
)
SELECT ticker, day, arg_max(closing_price, time) AS close, max(time) AS last_time
FROM d GROUP BY ticker, day"""

FILTER_TIME_RANGE_SQL = f"""
WITH {CURRENT_BARS_CTE}, b AS (SELECT max(time) + INTERVAL 1 HOUR AS hi FROM fx_hourly_bars)
SELECT c.* FROM current c, b WHERE c.time >= b.hi - INTERVAL 2 DAY AND c.time < b.hi"""

MEAN_CLOSE_SQL = """
SELECT ticker, count(*) AS n_rows, count(closing_price) AS n_close,
       avg(closing_price) AS mean_close
FROM fx_hourly_bars GROUP BY ticker"""

PIVOT_CLOSE_SQL = f"""
WITH {CURRENT_BARS_CTE}
SELECT time,
       max(CASE WHEN ticker = 'C:EURUSD' THEN closing_price END) AS "C:EURUSD",
       max(CASE WHEN ticker = 'C:USDJPY' THEN closing_price END) AS "C:USDJPY",
       max(CASE WHEN ticker = 'C:JPYEUR' THEN closing_price END) AS "C:JPYEUR"
FROM current WHERE ticker IN ('C:EURUSD', 'C:USDJPY', 'C:JPYEUR') GROUP BY time"""
