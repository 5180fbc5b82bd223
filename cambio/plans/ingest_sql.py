"""Reference SQL (DuckDB dialect) stating what the ingest jobs return.

Polls default to the instant just after the newest accepted bar closes.
"""

_REASON = """
CASE
  WHEN NOT coalesce(regexp_full_match(ticker, 'C:[A-Z]{6}')
                    AND substr(ticker, 3, 3) <> substr(ticker, 6, 3), false) THEN 'bad_ticker'
  WHEN timestamp IS NULL OR timestamp < 946684800000 OR timestamp * 1000 > epoch_us(received_at)
    THEN 'bad_time'
  WHEN close IS NULL OR isnan(close) OR close <= 0 THEN 'bad_close'
END"""

_NORMALIZED = """
  SELECT open AS opening_price, high AS highest_price, low AS lowest_price,
         close AS closing_price, volume, vwap AS avg_volume_weight, transactions,
         make_timestamptz(timestamp * 1000) AS time, received_at AS created_at, ticker"""

_LATEST_ORDER = """
  ORDER BY created_at DESC, closing_price DESC NULLS LAST, volume DESC NULLS LAST,
           avg_volume_weight DESC NULLS LAST, opening_price DESC NULLS LAST,
           highest_price DESC NULLS LAST, lowest_price DESC NULLS LAST,
           transactions DESC NULLS LAST"""


def _accepted(table: str) -> str:
    return f"accepted AS (SELECT * FROM {table} WHERE ({_REASON}) IS NULL)"


def _latest(source: str) -> str:
    return f"""SELECT * FROM {source}
QUALIFY row_number() OVER (PARTITION BY ticker, time {_LATEST_ORDER}) = 1"""


DISTINCT_TICKERS_SQL = "SELECT ticker, count(*) AS n_rows FROM fx_minute_raw GROUP BY ticker"

SPLIT_TICKER_SQL = """
SELECT ticker,
  CASE WHEN starts_with(ticker, 'C:') AND length(ticker) >= 6 THEN substr(ticker, 3, 3) END AS base,
  CASE WHEN starts_with(ticker, 'C:') AND length(ticker) >= 6 THEN substr(ticker, 6) END AS quote,
  coalesce(starts_with(ticker, 'C:') AND length(ticker) >= 6
           AND regexp_full_match(substr(ticker, 3, 3), '[A-Z]{3}')
           AND regexp_full_match(substr(ticker, 6), '[A-Z]{3}'), false) AS well_formed
FROM (SELECT DISTINCT ticker FROM fx_minute_raw)"""

EPOCH_TO_TIME_SQL = """
SELECT timestamp, make_timestamptz(timestamp * 1000) AS time,
  strftime(make_timestamp(timestamp * 1000), '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN ((timestamp % 1000) + 1000) % 1000 <> 0
            THEN '.' || lpad(CAST(((timestamp % 1000) + 1000) % 1000 AS VARCHAR), 3, '0')
            ELSE '' END
    || '+00:00' AS time_text,
  CAST(make_timestamp(timestamp * 1000) AS DATE) AS day
FROM (SELECT DISTINCT timestamp FROM fx_minute_raw WHERE timestamp IS NOT NULL)"""

NORMALIZE_BARS_SQL = f"{_NORMALIZED} FROM fx_minute_raw"

REJECT_BAD_ROWS_SQL = f"SELECT * FROM (SELECT *, {_REASON} AS reason FROM fx_minute_raw) WHERE reason IS NOT NULL"


def _poll(table: str, grain: str, lookback: str, same_day: bool) -> str:
    day = (
        " AND CAST(time AT TIME ZONE 'UTC' AS DATE) = CAST((SELECT t FROM poll_at) AT TIME ZONE 'UTC' AS DATE)"
        if same_day
        else ""
    )
    return f"""
WITH {_accepted(table)},
poll_at AS (SELECT make_timestamptz(max(timestamp) * 1000) + INTERVAL {grain} AS t FROM accepted),
bars AS ({_NORMALIZED} FROM accepted WHERE received_at <= (SELECT t FROM poll_at)),
recent AS (SELECT * FROM bars WHERE time >= (SELECT t FROM poll_at) - INTERVAL {lookback}{day})
{_latest("recent")}"""


INGEST_MINUTE_POLL_SQL = _poll("fx_minute_raw", "1 MINUTE", "5 MINUTE", False)
FILTER_RECENT_SAME_DAY_AS_WRITTEN_SQL = _poll("fx_minute_raw", "1 MINUTE", "5 MINUTE", True)
INGEST_HOURLY_POLL_SQL = _poll("fx_hourly_raw", "1 HOUR", "1 HOUR", False)

BACKFILL_HOURLY_SQL = f"""
WITH {_accepted("fx_hourly_raw")},
bars AS ({_NORMALIZED} FROM accepted
  WHERE ticker IN ('C:EURGBP', 'C:EURJPY', 'C:EURUSD', 'C:GBPEUR', 'C:GBPJPY', 'C:GBPUSD',
                   'C:JPYEUR', 'C:JPYGBP', 'C:JPYUSD', 'C:USDEUR', 'C:USDGBP', 'C:USDJPY')),
ranged AS (SELECT * FROM bars WHERE CAST(time AT TIME ZONE 'UTC' AS DATE)
           BETWEEN DATE '2023-03-01' AND DATE '2024-05-06')
{_latest("ranged")}"""

UPSERT_HOURLY_BARS_SQL = f"""
WITH {_accepted("fx_hourly_raw")},
candidates AS (SELECT * FROM fx_hourly_bars UNION ALL BY NAME ({_NORMALIZED} FROM accepted))
{_latest("candidates")}"""

MINUTE_BARS_CTE = f"""{_accepted("fx_minute_raw")},
minute_bars AS ({_latest(f"({_NORMALIZED} FROM accepted)")})"""

RESAMPLE_BARS_SQL = f"""
WITH {MINUTE_BARS_CTE}, m AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, time AT TIME ZONE 'UTC') AS bucket,
         avg_volume_weight IS NOT NULL AND volume IS NOT NULL AS both_present
  FROM minute_bars
)
SELECT ticker, CAST(bucket AS TIMESTAMPTZ) AS time,
  arg_min_null(opening_price, time) AS opening_price, max(highest_price) AS highest_price,
  min(lowest_price) AS lowest_price, arg_max_null(closing_price, time) AS closing_price,
  sum(volume) AS volume,
  CASE WHEN sum(CASE WHEN both_present THEN volume END) = 0 THEN NULL
       ELSE sum(CASE WHEN both_present THEN avg_volume_weight * volume END)
            / sum(CASE WHEN both_present THEN volume END) END AS avg_volume_weight,
  CAST(sum(transactions) AS BIGINT) AS transactions, count(*) AS n_minutes
FROM m GROUP BY ticker, bucket"""

MINUTE_TRIANGLE_SCAN_SQL = f"""
WITH {MINUTE_BARS_CTE}, edges AS (
  SELECT DISTINCT ticker, substr(ticker, 3, 3) AS base, substr(ticker, 6, 3) AS quote FROM minute_bars
), cyc AS (
  SELECT x.ticker AS t1, y.ticker AS t2, z.ticker AS t3
  FROM edges x JOIN edges y ON x.quote = y.base
  JOIN edges z ON y.quote = z.base AND z.quote = x.base
  WHERE x.base < x.quote AND x.base < y.quote
)
SELECT c1.time, y.t1 AS ticker1, y.t2 AS ticker2, y.t3 AS ticker3,
       c1.closing_price AS rate1, c2.closing_price AS rate2, c3.closing_price AS rate3,
       c1.closing_price * c2.closing_price * c3.closing_price - 1 AS spread,
       CASE WHEN c1.closing_price * c2.closing_price * c3.closing_price - 1 > 0.01
            THEN 'Opportunity' ELSE 'None' END AS arbitrage_result
FROM cyc y
JOIN minute_bars c1 ON c1.ticker = y.t1
JOIN minute_bars c2 ON c2.ticker = y.t2 AND c2.time = c1.time
JOIN minute_bars c3 ON c3.ticker = y.t3 AND c3.time = c1.time"""

HOURLY_MINUTE_CONSISTENCY_SQL = f"""
WITH resampled AS ({RESAMPLE_BARS_SQL}),
current AS (
  SELECT * FROM fx_hourly_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, time {_LATEST_ORDER}) = 1
)
SELECT c.ticker, c.time, c.closing_price AS stored_close, r.closing_price AS minute_close,
       r.n_minutes, r.closing_price / c.closing_price - 1 AS rel_gap
FROM current c JOIN resampled r ON r.ticker = c.ticker AND r.time = c.time
WHERE c.closing_price IS NOT NULL"""

CYCLE_SPREAD_STATS_SQL = f"""
WITH scan AS ({MINUTE_TRIANGLE_SCAN_SQL})
SELECT ticker1, ticker2, ticker3, count(*) AS n_complete, avg(spread) AS mean_spread,
       max(spread) AS max_spread, count_if(arbitrage_result = 'Opportunity') AS n_opportunities
FROM scan GROUP BY ticker1, ticker2, ticker3"""


def _coverage(feed: str, table: str, grain: str, lookback: str) -> str:
    """Runs every poll that could see a landing, and keeps what the last one returned."""
    return f"""
SELECT '{feed}' AS feed, n.ticker, count(*) AS bars, count(s.ticker) AS stored,
       count(*) - count(s.ticker) AS lost,
       count_if(s.ticker IS NOT NULL AND (
         n.closing_price IS DISTINCT FROM s.closing_price OR n.volume IS DISTINCT FROM s.volume
         OR n.avg_volume_weight IS DISTINCT FROM s.avg_volume_weight
         OR n.opening_price IS DISTINCT FROM s.opening_price OR n.highest_price IS DISTINCT FROM s.highest_price
         OR n.lowest_price IS DISTINCT FROM s.lowest_price OR n.transactions IS DISTINCT FROM s.transactions)) AS outdated
FROM ({_latest(f"({_NORMALIZED} FROM {table} WHERE ({_REASON}) IS NULL)")}) n
LEFT JOIN (
  SELECT * FROM (
    SELECT *, unnest(generate_series(date_trunc('{grain}', time), time + INTERVAL {lookback}, INTERVAL 1 {grain})) AS poll
    FROM ({_NORMALIZED} FROM {table} WHERE ({_REASON}) IS NULL)
  ) WHERE poll >= created_at
  QUALIFY row_number() OVER (PARTITION BY ticker, time {_LATEST_ORDER.replace("ORDER BY", "ORDER BY poll DESC,")}) = 1
) s ON s.ticker = n.ticker AND s.time = n.time
GROUP BY n.ticker"""


POLL_COVERAGE_SQL = f"""{_coverage("minute", "fx_minute_raw", "MINUTE", "5 MINUTE")}
UNION ALL {_coverage("hourly", "fx_hourly_raw", "HOUR", "1 HOUR")}"""
