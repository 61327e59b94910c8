"""DuckDB statements that state what the market jobs return.

Each constant is one job's result written as SQL over the landed tables
(registered as views under their table names).  The tests run them in DuckDB
and compare with the Spark jobs row for row.
"""

# Landed daily bars reduced to one row per (symbol, bar_date): latest load,
# then greatest source file, then greatest values with nulls lowest.
LATEST_BARS_CTE = """
WITH landed AS (
  SELECT symbol, bar_date, loaded_at, source_file, volume,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close
  FROM daily_bars
), latest AS (
  SELECT symbol, bar_date, open, high, low, close, adj_close, volume, loaded_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, bar_date
      ORDER BY loaded_at DESC, source_file DESC, open DESC NULLS LAST, high DESC NULLS LAST,
               low DESC NULLS LAST, close DESC NULLS LAST, adj_close DESC NULLS LAST,
               volume DESC NULLS LAST) AS rn
    FROM landed) WHERE rn = 1
)
"""

TICK_DIRECTION_FEATURES_SQL = """
WITH one_per_ts AS (
  SELECT symbol, ts, arg_max(price, seq) AS price, arg_max(size, seq) AS size
  FROM trade_ticks GROUP BY symbol, ts
), daily AS (
  SELECT symbol,
         CAST(DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS DATE) AS day,
         arg_min(price, ts) AS open, arg_max(price, ts) AS close,
         max(price) AS high, min(price) AS low, CAST(sum(size) AS DOUBLE) AS volume
  FROM one_per_ts GROUP BY 1, 2
), feats AS (
  SELECT symbol, day,
         open / nullif(lag(open) OVER w, 0) - 1 AS open_pct,
         close / nullif(lag(close) OVER w, 0) - 1 AS close_pct,
         high / nullif(lag(high) OVER w, 0) - 1 AS high_pct,
         low / nullif(lag(low) OVER w, 0) - 1 AS low_pct,
         volume / nullif(lag(volume) OVER w, 0) - 1 AS volume_pct,
         CASE WHEN lead((close - open) / nullif(open, 0)) OVER w > 0 THEN 1.0 ELSE 0.0 END AS target
  FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY day)
)
SELECT symbol, day, open_pct, close_pct, high_pct, low_pct, volume_pct, CAST(target AS DOUBLE) AS target
FROM feats
WHERE open_pct IS NOT NULL AND close_pct IS NOT NULL AND high_pct IS NOT NULL
  AND low_pct IS NOT NULL AND volume_pct IS NOT NULL
"""

DIRECTION_FEATURES_SQL = LATEST_BARS_CTE + """
, filled AS (
  SELECT symbol, bar_date, (close - open) / nullif(open, 0) AS ret,
         last_value(open IGNORE NULLS) OVER run AS f_open,
         last_value(close IGNORE NULLS) OVER run AS f_close,
         last_value(high IGNORE NULLS) OVER run AS f_high,
         last_value(low IGNORE NULLS) OVER run AS f_low,
         CAST(last_value(volume IGNORE NULLS) OVER run AS DOUBLE) AS f_volume
  FROM latest
  WINDOW run AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), feats AS (
  SELECT symbol, bar_date,
         f_open / nullif(lag(f_open) OVER w, 0) - 1 AS open_pct,
         f_close / nullif(lag(f_close) OVER w, 0) - 1 AS close_pct,
         f_high / nullif(lag(f_high) OVER w, 0) - 1 AS high_pct,
         f_low / nullif(lag(f_low) OVER w, 0) - 1 AS low_pct,
         f_volume / nullif(lag(f_volume) OVER w, 0) - 1 AS volume_pct,
         CASE WHEN lead(ret) OVER w > 0 THEN 1.0 ELSE 0.0 END AS target
  FROM filled WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
SELECT symbol, bar_date, open_pct, close_pct, high_pct, low_pct, volume_pct,
       CAST(target AS DOUBLE) AS target
FROM feats
WHERE open_pct IS NOT NULL AND close_pct IS NOT NULL AND high_pct IS NOT NULL
  AND low_pct IS NOT NULL AND volume_pct IS NOT NULL
"""

LOAD_DAILY_BARS_SQL = LATEST_BARS_CTE + """
SELECT symbol, bar_date, open, high, low, close, adj_close, volume, loaded_at FROM latest
"""

SELECT_SYMBOLS_SQL = """
WITH pieces AS (
  SELECT DISTINCT list_id, upper(piece) AS symbol
  FROM (SELECT list_id, unnest(regexp_split_to_array(replace(symbols, ',', ' '), '\\s+')) AS piece
        FROM watchlists WHERE symbols IS NOT NULL)
  WHERE piece <> ''
)
SELECT p.list_id, p.symbol, EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = p.symbol) AS known
FROM pieces p
"""

SELECT_PERIOD_SQL = LATEST_BARS_CTE + """
SELECT symbol, bar_date, open, high, low, close, adj_close, volume FROM latest
WHERE bar_date >= DATE '2022-07-01' AND bar_date < DATE '2023-07-01'
"""

ADJUST_DAILY_BARS_SQL = LATEST_BARS_CTE + """
SELECT symbol, bar_date,
       open / nullif(close / nullif(adj_close, 0), 0) AS open,
       high / nullif(close / nullif(adj_close, 0), 0) AS high,
       low / nullif(close / nullif(adj_close, 0), 0) AS low,
       adj_close AS close, volume
FROM latest
"""

REALIGN_CALENDARS_SQL = LATEST_BARS_CTE + """
, ref AS (
  SELECT symbol FROM latest GROUP BY symbol ORDER BY count(*) DESC, symbol ASC LIMIT 1
), cal AS (
  SELECT bar_date FROM latest WHERE symbol = (SELECT symbol FROM ref)
), syms AS (SELECT DISTINCT symbol FROM latest)
SELECT s.symbol, c.bar_date, l.open, l.high, l.low, l.close, l.adj_close, l.volume
FROM syms s CROSS JOIN cal c
LEFT JOIN latest l ON l.symbol = s.symbol AND l.bar_date = c.bar_date
"""

FIRST_BARS_SQL = LATEST_BARS_CTE + """
SELECT symbol, CAST(rank AS INTEGER) AS rank, bar_date, open, high, low, close, adj_close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS rank FROM latest)
WHERE rank <= 5
"""

RESAMPLE_TICKS_SQL = """
WITH one_per_ts AS (
  SELECT symbol, ts, arg_max(price, seq) AS price, arg_max(size, seq) AS size
  FROM trade_ticks GROUP BY symbol, ts
)
SELECT symbol, to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket_start,
       arg_min(price, ts) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, ts) AS close, CAST(sum(size) AS BIGINT) AS volume,
       CAST(count(*) AS BIGINT) AS trades
FROM one_per_ts GROUP BY 1, 2
"""

LATEST_TICKS_SQL = """
SELECT symbol, ts, tick_id, seq, price, size, venue, conditions, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY seq DESC, tick_id DESC) AS rn
  FROM trade_ticks) WHERE rn = 1
"""

EXPORT_SYMBOL_CSV_SQL = LATEST_BARS_CTE + """
SELECT symbol, CAST(count(*) AS BIGINT) AS n_rows, min(bar_date) AS first_date,
       max(bar_date) AS last_date
FROM latest GROUP BY symbol
"""

MINUTE_BARS_SQL = RESAMPLE_TICKS_SQL.replace("/ 300) * 300", "/ 60) * 60")

DAILY_BARS_WITH_ALLOWANCE_SQL = """
WITH counted AS (
  SELECT * FROM trade_ticks
  WHERE epoch(received_at) < (floor(epoch(ts) / 86400) + 1) * 86400 + 86400
), one_per_ts AS (
  SELECT symbol, ts, arg_max(price, seq) AS price, arg_max(size, seq) AS size
  FROM counted GROUP BY symbol, ts
)
SELECT symbol, CAST(DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS DATE) AS day,
       arg_min(price, ts) AS open, max(price) AS high, min(price) AS low, arg_max(price, ts) AS close,
       CAST(sum(size) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS trades
FROM one_per_ts GROUP BY 1, 2
"""

RETURNS_CTE = LATEST_BARS_CTE + """
, returns AS (
  SELECT symbol, bar_date, (close - open) / nullif(open, 0) AS ret FROM latest
  WHERE (close - open) / nullif(open, 0) IS NOT NULL
)
"""

SYMBOL_RETURNS_PANEL_SQL = RETURNS_CTE + """
SELECT bar_date, map(list(symbol ORDER BY symbol), list(ret ORDER BY symbol)) AS returns
FROM returns GROUP BY bar_date
"""

RETURN_CORRELATIONS_SQL = RETURNS_CTE + """
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
       CASE WHEN stddev_pop(a.ret) * stddev_pop(b.ret) > 0 THEN corr(a.ret, b.ret) END AS correlation
FROM returns a JOIN returns b ON a.bar_date = b.bar_date AND a.symbol < b.symbol
GROUP BY 1, 2
"""

TICK_SESSION_BARS_SQL = """
WITH one_per_ts AS (
  SELECT symbol, ts, arg_max(price, seq) AS price, arg_max(size, seq) AS size
  FROM trade_ticks GROUP BY symbol, ts HAVING NOT coalesce(bool_or(conditions = 'T'), false)
), dated AS (
  SELECT symbol, ts, price, size, CAST(timezone(exchange_tz, to_timestamp(epoch(ts))) AS DATE) AS session_day
  FROM one_per_ts JOIN (SELECT symbol, max(exchange_tz) AS exchange_tz FROM instruments GROUP BY symbol) USING (symbol)
)
SELECT symbol, session_day, arg_min(price, ts) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, ts) AS close, CAST(sum(size) AS BIGINT) AS volume, count(*) AS trades
FROM dated WHERE session_day IS NOT NULL GROUP BY symbol, session_day
"""

# A day closes one day after its end; the feed's time is its latest arrival.
OPEN_DAYS_SQL = """
WITH days AS (SELECT DISTINCT CAST(floor(epoch(ts) / 86400) AS BIGINT) AS d FROM trade_ticks WHERE ts IS NOT NULL)
SELECT CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS day, to_timestamp((d + 2) * 86400) AS closes_at
FROM days WHERE (d + 2) * 86400 > (SELECT max(epoch(received_at)) FROM trade_ticks)
"""
