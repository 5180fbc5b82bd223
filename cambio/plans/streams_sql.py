"""Reference SQL (DuckDB dialect) stating what the streaming jobs produce in the end."""

from cambio.plans.ingest_sql import _NORMALIZED, _REASON


def _first_landing(table: str, limit_minutes: int) -> str:
    return f"""
accepted AS (
  SELECT * FROM {table}
  WHERE ({_REASON}) IS NULL
    AND epoch_us(received_at) - timestamp * 1000 <= CAST({limit_minutes} AS BIGINT) * 60000000
), bars AS (
  SELECT * FROM ({_NORMALIZED} FROM accepted)
  QUALIFY row_number() OVER (
    PARTITION BY ticker, time
    ORDER BY created_at, closing_price DESC NULLS LAST, volume DESC NULLS LAST,
             avg_volume_weight DESC NULLS LAST, opening_price DESC NULLS LAST,
             highest_price DESC NULLS LAST, lowest_price DESC NULLS LAST,
             transactions DESC NULLS LAST) = 1
)"""


STREAM_INGEST_MINUTE_SQL = f"WITH {_first_landing('fx_minute_raw', 6)} SELECT * FROM bars"

STREAM_INGEST_HOURLY_SQL = f"WITH {_first_landing('fx_hourly_raw', 120)} SELECT * FROM bars"

_CYCLES = f"""WITH {_first_landing('fx_minute_raw', 6)},
edges AS (
  SELECT DISTINCT ticker, substr(ticker, 3, 3) AS base, substr(ticker, 6, 3) AS quote FROM bars
), cyc AS (
  SELECT x.base AS a, x.quote AS b, y.quote AS c, x.ticker AS t1, y.ticker AS t2, z.ticker AS t3
  FROM edges x JOIN edges y ON x.quote = y.base
  JOIN edges z ON y.quote = z.base AND z.quote = x.base
  WHERE x.base < x.quote AND x.base < y.quote
), complete AS (
  SELECT c1.time, y.t1 AS ticker1, y.t2 AS ticker2, y.t3 AS ticker3,
         c1.closing_price AS rate1, c2.closing_price AS rate2, c3.closing_price AS rate3,
         y.a || '->' || y.b || '->' || y.c || '->' || y.a AS path
  FROM cyc y
  JOIN bars c1 ON c1.ticker = y.t1
  JOIN bars c2 ON c2.ticker = y.t2 AND c2.time = c1.time
  JOIN bars c3 ON c3.ticker = y.t3 AND c3.time = c1.time
)"""

STREAM_OPPORTUNITIES_SQL = f"""{_CYCLES}
SELECT time, ticker1, ticker2, ticker3, rate1, rate2, rate3, rate1 * rate2 * rate3 - 1 AS spread
FROM complete WHERE rate1 * rate2 * rate3 - 1 > 0.01"""

#: Minutes that end at least 5 minutes before the newest bar are final.
STREAM_TOP_ARBITRAGE_SQL = f"""{_CYCLES}
SELECT time, CAST(row_number() OVER (PARTITION BY time ORDER BY rate1 * rate2 * rate3 DESC, path) AS INTEGER) AS rank,
       path, rate1 * rate2 * rate3 AS arbitrage_value
FROM complete
WHERE time + INTERVAL 1 MINUTE <= (SELECT max(time) FROM bars) - INTERVAL 5 MINUTE
QUALIFY rank <= 3"""
