"""SQL statement fragments shared by several jobs' statements of their results.

Pure text with no imports, so every plan module can build on them.
"""

BARS_15MIN = """
WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, datetime
        ORDER BY audit_time DESC, close DESC, volume DESC NULLS LAST, high DESC, low DESC,
                 open DESC, trades DESC NULLS LAST) AS rn
    FROM silver_bars WHERE frequency = '15min') WHERE rn = 1)
"""

TRIX_CHAIN = "WITH RECURSIVE " + BARS_15MIN.strip()[len("WITH "):] + """
, b AS (SELECT symbol, datetime, close,
               row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS i FROM bars),
r AS (
  SELECT symbol, datetime, close, i, close AS e1, CAST(NULL AS DOUBLE) AS e2,
         CAST(NULL AS DOUBLE) AS e3
  FROM b WHERE i = 1
  UNION ALL
  SELECT symbol, datetime, close, i, e1,
         CASE WHEN i = 14 THEN e1 WHEN i > 14 THEN (2.0 / 15) * e1 + (1 - 2.0 / 15) * pe2 END,
         CASE WHEN i = 27 THEN (2.0 / 15) * e1 + (1 - 2.0 / 15) * pe2
              WHEN i > 27 THEN (2.0 / 15) * ((2.0 / 15) * e1 + (1 - 2.0 / 15) * pe2)
                               + (1 - 2.0 / 15) * pe3 END
  FROM (
    SELECT b.symbol, b.datetime, b.close, b.i,
           (2.0 / 15) * b.close + (1 - 2.0 / 15) * r.e1 AS e1, r.e2 AS pe2, r.e3 AS pe3
    FROM r JOIN b ON b.symbol = r.symbol AND b.i = r.i + 1)),
t AS (
  SELECT symbol, datetime, close, i,
         CASE WHEN i >= 40 THEN e3 END AS ema3 FROM r),
tx AS (
  SELECT symbol, datetime, close, i,
         100 * (ema3 / nullif(lag(ema3) OVER (PARTITION BY symbol ORDER BY datetime), 0) - 1)
           AS trix
  FROM t),
trix AS (
  SELECT symbol, datetime, close, i, trix,
         CASE WHEN count(trix) OVER w = 14 THEN avg(trix) OVER w END AS signal
  FROM tx WINDOW w AS (PARTITION BY symbol ORDER BY datetime
                       ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
"""

CROSS = TRIX_CHAIN + """
, cr AS (
  SELECT *,
    CASE WHEN lag(trix) OVER w < lag(signal) OVER w AND trix > signal THEN 'up'
         WHEN lag(trix) OVER w > lag(signal) OVER w AND trix < signal THEN 'down' END AS "cross",
    CASE WHEN close > lag(close) OVER w AND close > lead(close) OVER w THEN 'Peak'
         WHEN close < lag(close) OVER w AND close < lead(close) OVER w THEN 'Trough' END AS point
  FROM trix WINDOW w AS (PARTITION BY symbol ORDER BY datetime))
"""

TRIX_WAVE = CROSS + """
, ev AS (
  SELECT *, CASE WHEN "cross" = 'up' AND point = 'Trough' THEN 1
                 WHEN "cross" = 'down' AND point = 'Peak' THEN 0 END AS event
  FROM cr),
wave AS (
  SELECT symbol, datetime, close, i,
         CAST(coalesce(last_value(event IGNORE NULLS) OVER (
             PARTITION BY symbol ORDER BY datetime
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS signal
  FROM ev)
"""

RESAMPLE_LAST = """
WITH s AS (
  SELECT *, to_timestamp(epoch(datetime) - epoch(datetime) % 900) AS bucket
  FROM silver_bars WHERE frequency = '15min'),
r AS (
  SELECT symbol, max(datetime) AS datetime,
    arg_max(open, (datetime, audit_time, close)) FILTER (WHERE open IS NOT NULL AND NOT isnan(open)) AS open,
    arg_max(high, (datetime, audit_time, close)) FILTER (WHERE high IS NOT NULL AND NOT isnan(high)) AS high,
    arg_max(low, (datetime, audit_time, close)) FILTER (WHERE low IS NOT NULL AND NOT isnan(low)) AS low,
    arg_max(close, (datetime, audit_time, close)) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS close,
    arg_max(volume, (datetime, audit_time, close)) FILTER (WHERE volume IS NOT NULL AND NOT isnan(volume)) AS volume,
    arg_max(trades, (datetime, audit_time, close)) FILTER (WHERE trades IS NOT NULL) AS trades
  FROM s GROUP BY symbol, bucket)
SELECT * FROM r
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL AND trades IS NOT NULL
"""
