"""DuckDB statements that state what the payload jobs return."""

GOOD_CHARTS_CTE = """
WITH good AS (
  SELECT payload_id, symbol, bar_interval, requested_at, CAST(body AS JSON) AS j FROM price_payloads
  WHERE kind = 'chart' AND body IS NOT NULL AND json_valid(body)
    AND json_type(CAST(body AS JSON), '$.chart.result') = 'ARRAY'
    AND json_array_length(CAST(body AS JSON), '$.chart.result') > 0
), res AS (
  SELECT payload_id, symbol, bar_interval, requested_at, j -> '$.chart.result[0]' AS r FROM good
), bars AS (
  SELECT payload_id, symbol, bar_interval, requested_at, i AS pos,
         CAST(r ->> ('$.timestamp[' || i || ']') AS BIGINT) AS epoch,
         r ->> '$.meta.exchangeTimezoneName' AS tz,
         CAST(r ->> '$.meta.priceHint' AS INTEGER) AS price_hint,
         CAST(r ->> ('$.indicators.quote[0].open[' || i || ']') AS DOUBLE) AS open,
         CAST(r ->> ('$.indicators.quote[0].high[' || i || ']') AS DOUBLE) AS high,
         CAST(r ->> ('$.indicators.quote[0].low[' || i || ']') AS DOUBLE) AS low,
         CAST(r ->> ('$.indicators.quote[0].close[' || i || ']') AS DOUBLE) AS close,
         CASE WHEN json_type(r, '$.indicators.adjclose[0].adjclose') = 'ARRAY'
              THEN CAST(r ->> ('$.indicators.adjclose[0].adjclose[' || i || ']') AS DOUBLE)
              ELSE CAST(r ->> ('$.indicators.quote[0].close[' || i || ']') AS DOUBLE) END AS adj_close,
         CAST(CAST(r ->> ('$.indicators.quote[0].volume[' || i || ']') AS DOUBLE) AS BIGINT) AS volume
  FROM res, LATERAL (SELECT unnest(range(CAST(json_array_length(r, '$.timestamp') AS BIGINT))) AS i)
)
"""

PARSE_CHART_QUOTES_SQL = GOOD_CHARTS_CTE + """
SELECT payload_id, symbol, bar_interval, CAST(pos AS INTEGER) AS pos, to_timestamp(epoch) AS ts,
       open, high, low, close, adj_close, volume
FROM bars
"""

PARSE_CSV_PAYLOADS_SQL = """
WITH good AS (
  SELECT payload_id, symbol,
         list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, chr(13) || '$', '')) AS lines
  FROM price_payloads WHERE kind = 'csv' AND status = 200 AND body IS NOT NULL
), bar_lines AS (
  SELECT payload_id, symbol, list_filter(lines[2:], lambda l: l <> '') AS ls FROM good
  WHERE lines[1] = 'Date,Open,High,Low,Close,Adj Close,Volume'
), rows AS (
  SELECT payload_id, symbol, i, string_split(ls[i], ',') AS f
  FROM bar_lines, LATERAL (SELECT unnest(range(1, len(ls) + 1)) AS i)
)
SELECT payload_id, symbol, CAST(i AS INTEGER) AS line_no,
       TRY_CAST(nullif(nullif(f[1], ''), 'null') AS DATE) AS bar_date,
       TRY_CAST(nullif(nullif(f[2], ''), 'null') AS DOUBLE) AS open,
       TRY_CAST(nullif(nullif(f[3], ''), 'null') AS DOUBLE) AS high,
       TRY_CAST(nullif(nullif(f[4], ''), 'null') AS DOUBLE) AS low,
       TRY_CAST(nullif(nullif(f[5], ''), 'null') AS DOUBLE) AS close,
       TRY_CAST(nullif(nullif(f[6], ''), 'null') AS DOUBLE) AS adj_close,
       TRY_CAST(nullif(nullif(f[7], ''), 'null') AS BIGINT) AS volume
FROM rows
"""

PAYLOAD_ERRORS_SQL = """
WITH p AS (
  SELECT payload_id, symbol, kind, body, body IS NOT NULL AND json_valid(body) AS ok FROM price_payloads
), c AS (
  SELECT *,
    CASE WHEN ok THEN json_type(CAST(body AS JSON), '$.chart.error') NOT IN ('NULL') END AS has_chart_err,
    CASE WHEN ok THEN json_type(CAST(body AS JSON), '$.finance.error') NOT IN ('NULL') END AS has_fin_err,
    CASE WHEN ok THEN CAST(body AS JSON) ->> '$.chart.error.description' END AS chart_desc,
    CASE WHEN ok THEN CAST(body AS JSON) ->> '$.finance.error.description' END AS fin_desc,
    CASE WHEN ok THEN coalesce(json_type(CAST(body AS JSON), '$.chart.result') <> 'ARRAY'
                               OR json_array_length(CAST(body AS JSON), '$.chart.result') = 0, true) END AS no_result
  FROM p
), k AS (
  SELECT payload_id, symbol, kind, chart_desc, fin_desc,
    CASE WHEN contains(body, 'Will be right back') THEN 'outage'
         WHEN ok AND (coalesce(has_chart_err, false) OR coalesce(has_fin_err, false)) THEN 'provider_error'
         WHEN ok AND no_result THEN 'empty'
         WHEN body IS NULL OR (kind = 'chart' AND NOT ok)
              OR (kind = 'csv' AND NOT ok AND NOT starts_with(body, 'Date,Open,High,Low,Close,Adj Close,Volume'))
           THEN 'unparsable' END AS error_class
  FROM c
)
SELECT payload_id, symbol, kind, error_class,
       CASE error_class WHEN 'outage' THEN 'service down'
                        WHEN 'provider_error' THEN coalesce(chart_desc, fin_desc)
                        ELSE 'No data found for this date range, symbol may be delisted' END AS message
FROM k WHERE error_class IS NOT NULL
"""

DOWNLOAD_BARS_SQL = GOOD_CHARTS_CTE + """
, latest AS (
  SELECT symbol, arg_max(payload_id, (requested_at, payload_id)) AS payload_id
  FROM bars WHERE bar_interval = '1d' GROUP BY symbol
), kept AS (
  SELECT b.*, CAST(timezone(b.tz, to_timestamp(b.epoch)) AS DATE) AS bar_date
  FROM bars b JOIN latest USING (payload_id, symbol)
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND adj_close IS NOT NULL
)
SELECT symbol, bar_date, arg_max(open, pos) AS open, arg_max(high, pos) AS high, arg_max(low, pos) AS low,
       arg_max(close, pos) AS close, arg_max(adj_close, pos) AS adj_close,
       arg_max(coalesce(volume, 0), pos) AS volume
FROM kept GROUP BY symbol, bar_date
"""

_OPTIONS_CTE = """
WITH res AS (
  SELECT payload_id, symbol, expiration, CAST(body AS JSON) -> '$.optionChain.result[0]' AS r
  FROM option_payloads WHERE body IS NOT NULL AND json_valid(body)
), good AS (SELECT * FROM res WHERE (r IS NOT NULL) AND json_type(r) <> 'NULL')
"""

OPTION_EXPIRATIONS_SQL = _OPTIONS_CTE + """
SELECT DISTINCT payload_id, symbol, CAST(to_timestamp(e) AS DATE) AS expiration_date, e AS expiration_epoch
FROM (SELECT payload_id, symbol, unnest(CAST(r -> '$.expirationDates' AS BIGINT[])) AS e FROM good)
WHERE e IS NOT NULL
"""

OPTION_CHAIN_SQL = _OPTIONS_CTE + """
, offered AS (
  SELECT payload_id, symbol, r -> '$.options[0]' AS o FROM good
  WHERE (r -> '$.options[0]') IS NOT NULL AND json_type(r -> '$.options[0]') <> 'NULL'
    AND (expiration IS NULL OR list_contains(CAST(r -> '$.expirationDates' AS BIGINT[]), expiration))
), contracts AS (
  SELECT payload_id, symbol, 'call' AS side, unnest(CAST(o -> '$.calls' AS JSON[])) AS c,
         CAST(o ->> '$.expirationDate' AS BIGINT) AS exp FROM offered
  UNION ALL
  SELECT payload_id, symbol, 'put' AS side, unnest(CAST(o -> '$.puts' AS JSON[])) AS c,
         CAST(o ->> '$.expirationDate' AS BIGINT) AS exp FROM offered
)
SELECT payload_id, symbol, side, c ->> '$.contractSymbol' AS contract_symbol,
       to_timestamp(CAST(c ->> '$.lastTradeDate' AS BIGINT)) AS last_trade_date,
       CAST(c ->> '$.strike' AS DOUBLE) AS strike, CAST(c ->> '$.lastPrice' AS DOUBLE) AS last_price,
       CAST(c ->> '$.bid' AS DOUBLE) AS bid, CAST(c ->> '$.ask' AS DOUBLE) AS ask,
       CAST(c ->> '$.change' AS DOUBLE) AS change, CAST(c ->> '$.percentChange' AS DOUBLE) AS percent_change,
       CAST(CAST(c ->> '$.volume' AS DOUBLE) AS BIGINT) AS volume,
       CAST(CAST(c ->> '$.openInterest' AS DOUBLE) AS BIGINT) AS open_interest,
       CAST(c ->> '$.impliedVolatility' AS DOUBLE) AS implied_volatility,
       CAST(c ->> '$.inTheMoney' AS BOOLEAN) AS in_the_money,
       c ->> '$.contractSize' AS contract_size, c ->> '$.currency' AS currency,
       CAST(to_timestamp(coalesce(CAST(c ->> '$.expiration' AS BIGINT), exp)) AS DATE) AS expiration_date
FROM contracts
"""

_ACTIONS_CTE = """
, acts AS (
  SELECT payload_id, symbol, bar_interval, r ->> '$.meta.exchangeTimezoneName' AS tz,
         CAST(d.value ->> '$.date' AS BIGINT) AS epoch, CAST(d.value ->> '$.amount' AS DOUBLE) AS dividends,
         NULL::DOUBLE AS split, false AS is_split
  FROM res, LATERAL (SELECT unnest(map_values(CAST(coalesce(r -> '$.events.dividends', '{}') AS MAP(VARCHAR, JSON)))) AS value) d
  UNION ALL
  SELECT payload_id, symbol, bar_interval, r ->> '$.meta.exchangeTimezoneName' AS tz,
         CAST(s.value ->> '$.date' AS BIGINT) AS epoch, NULL::DOUBLE,
         CAST(s.value ->> '$.numerator' AS DOUBLE) / nullif(CAST(s.value ->> '$.denominator' AS DOUBLE), 0), true
  FROM res, LATERAL (SELECT unnest(map_values(CAST(coalesce(r -> '$.events.splits', '{}') AS MAP(VARCHAR, JSON)))) AS value) s
), merged AS (
  SELECT payload_id, symbol, bar_interval, tz, epoch, coalesce(sum(dividends), 0.0) AS dividends,
         CASE WHEN bool_or(is_split) THEN max(split) ELSE 0.0 END AS stock_splits
  FROM acts GROUP BY ALL
)
"""

CORPORATE_ACTIONS_SQL = GOOD_CHARTS_CTE + _ACTIONS_CTE + """
SELECT payload_id, symbol,
       CASE WHEN bar_interval IN ('1d', '5d', '1wk', '1mo', '3mo')
            THEN date_trunc('day', timezone(tz, to_timestamp(epoch)))
            ELSE timezone(tz, to_timestamp(epoch)) END AS ts,
       dividends, stock_splits
FROM merged WHERE dividends <> 0 OR stock_splits IS NULL OR stock_splits <> 0
"""


def _history_sql(auto: bool) -> str:
    if auto:
        o = "open / nullif(close / nullif(adj_close, 0), 0)"
        h = "high / nullif(close / nullif(adj_close, 0), 0)"
        lo = "low / nullif(close / nullif(adj_close, 0), 0)"
        c = "adj_close"
    else:
        o = "open * (adj_close / nullif(close, 0))"
        h = "high * (adj_close / nullif(close, 0))"
        lo = "low * (adj_close / nullif(close, 0))"
        c = "close"

    def rnd(x):
        return f"CASE WHEN price_hint IS NULL THEN {x} ELSE round_even({x} * pow(10, price_hint), 0) / pow(10, price_hint) END"

    return GOOD_CHARTS_CTE + _ACTIONS_CTE + f"""
, regrouped AS (
  SELECT payload_id, symbol, bar_interval, tz, price_hint, pos, epoch, open, high, low, close, adj_close, volume
  FROM bars WHERE bar_interval <> '30m'
  UNION ALL
  SELECT payload_id, symbol, bar_interval, tz, price_hint, min(pos), CAST(floor(epoch / 1800) * 1800 AS BIGINT),
         arg_min(open, pos) FILTER (WHERE open IS NOT NULL), max(high), min(low),
         arg_max(close, pos) FILTER (WHERE close IS NOT NULL),
         arg_max(adj_close, pos) FILTER (WHERE adj_close IS NOT NULL), sum(volume)
  FROM bars WHERE bar_interval = '30m'
  GROUP BY payload_id, symbol, bar_interval, tz, price_hint, CAST(floor(epoch / 1800) * 1800 AS BIGINT)
), adjusted AS (
  SELECT payload_id, symbol, bar_interval, tz, epoch,
         {rnd(o)} AS open, {rnd(h)} AS high, {rnd(lo)} AS low, {rnd(c)} AS close,
         CAST(coalesce(volume, 0) AS BIGINT) AS volume
  FROM regrouped
), clean AS (
  SELECT * FROM adjusted
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
), joined AS (
  SELECT coalesce(b.payload_id, a.payload_id) AS payload_id, coalesce(b.symbol, a.symbol) AS symbol,
         coalesce(b.bar_interval, a.bar_interval) AS bar_interval, coalesce(b.tz, a.tz) AS tz,
         coalesce(b.epoch, a.epoch) AS epoch, b.open, b.high, b.low, b.close, b.volume,
         CASE WHEN a.payload_id IS NULL THEN 0.0 ELSE a.dividends END AS dividends,
         CASE WHEN a.payload_id IS NULL THEN 0.0 ELSE a.stock_splits END AS stock_splits
  FROM clean b FULL OUTER JOIN merged a ON a.payload_id = b.payload_id AND a.epoch = b.epoch
)
SELECT payload_id, symbol,
       CASE WHEN bar_interval IN ('1d', '5d', '1wk', '1mo', '3mo')
            THEN date_trunc('day', timezone(tz, to_timestamp(epoch)))
            ELSE timezone(tz, to_timestamp(epoch)) END AS ts,
       open, high, low, close, volume, dividends, stock_splits
FROM joined
"""


PRICE_HISTORY_SQL = _history_sql(True)
BACK_ADJUSTED_HISTORY_SQL = _history_sql(False)

STREAM_PAYLOAD_INGEST_SQL = GOOD_CHARTS_CTE + """
, chart_rows AS (
  SELECT symbol, bar_interval, to_timestamp(epoch) AS ts, open, high, low, close, adj_close, volume,
         payload_id, requested_at, pos
  FROM bars
), csv_good AS (
  SELECT payload_id, symbol, requested_at,
         list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, chr(13) || '$', '')) AS lines
  FROM price_payloads WHERE kind = 'csv' AND status = 200 AND body IS NOT NULL
), csv_lines AS (
  SELECT payload_id, symbol, requested_at, list_filter(lines[2:], lambda l: l <> '') AS ls FROM csv_good
  WHERE lines[1] = 'Date,Open,High,Low,Close,Adj Close,Volume'
), csv_fields AS (
  SELECT payload_id, symbol, requested_at, i AS pos, string_split(ls[i], ',') AS f
  FROM csv_lines, LATERAL (SELECT unnest(range(1, len(ls) + 1)) AS i)
), csv_rows AS (
  SELECT symbol, '1d' AS bar_interval,
         CAST(TRY_CAST(nullif(nullif(f[1], ''), 'null') AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC' AS ts,
         TRY_CAST(nullif(nullif(f[2], ''), 'null') AS DOUBLE) AS open,
         TRY_CAST(nullif(nullif(f[3], ''), 'null') AS DOUBLE) AS high,
         TRY_CAST(nullif(nullif(f[4], ''), 'null') AS DOUBLE) AS low,
         TRY_CAST(nullif(nullif(f[5], ''), 'null') AS DOUBLE) AS close,
         TRY_CAST(nullif(nullif(f[6], ''), 'null') AS DOUBLE) AS adj_close,
         TRY_CAST(nullif(nullif(f[7], ''), 'null') AS BIGINT) AS volume,
         payload_id, requested_at, pos
  FROM csv_fields WHERE TRY_CAST(nullif(nullif(f[1], ''), 'null') AS DATE) IS NOT NULL
), all_rows AS (SELECT * FROM chart_rows UNION ALL SELECT * FROM csv_rows)
SELECT symbol, bar_interval, ts, open, high, low, close, adj_close, volume, payload_id FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_interval, ts
                               ORDER BY requested_at DESC, payload_id DESC, pos DESC) AS rn
  FROM all_rows) WHERE rn = 1
"""
