"""Analytics jobs over typed trades, raw records and the stored baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import audits, gold, lag, outages, outliers, reports
from tradelake.operators.dedup import first_arrivals
from tradelake.session import use_utc
from tradelake.sources.tables import read_table


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "trades")


def sliding_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: mean price, volume and trade count over 5-minute windows sliding by 30 s."""
    return gold.sliding_window_metrics(_trades(spark, data_dir), 300, 30)


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and minute of event time: open, high, low, close, trade count and volume."""
    return gold.ohlc_bars(_trades(spark, data_dir), "1 minute")


def window_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and 30-second window: trade count, volume, VWAP and price range."""
    return gold.window_vwap(_trades(spark, data_dir))


def send_lag_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute of record time: rows, rows per second, send delay and a falling-behind flag."""
    return lag.lag_metrics(_trades(spark, data_dir), "trade_timestamp", "ingest_timestamp", "minute", 30.0)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, gaps, records read twice and record-time span."""
    use_utc(spark)
    return audits.topic_offset_audit(read_table(spark, data_dir, "trade_messages"))


def feed_outages(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Periods without any arrival, and how many trades made during each came after it."""
    use_utc(spark)
    return outages.feed_outages(read_table(spark, data_dir, "trades"), minutes)


def late_arrivals_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day and symbol: trades arriving later than the 30-second watermark delay."""
    return lag.late_arrivals_daily(_trades(spark, data_dir), 30.0)


def future_dated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades stamped more than a minute after they reached the broker."""
    return lag.future_dated(_trades(spark, data_dir))


def gold_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and symbol: volume in typed trades against volume in the Gold table."""
    trades = _trades(spark, data_dir)
    return reports.gold_silver_reconciliation(trades, read_table(spark, data_dir, "window_metrics"))


def daily_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """True daily per-symbol statistics from typed trades."""
    return reports.daily_trade_summary(_trades(spark, data_dir))


def approx_distinct_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day and symbol: rows and an approximate count of distinct trade ids."""
    return audits.approx_distinct_trade_ids(_trades(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day and symbol: approximate median and 99th-percentile price."""
    return audits.approx_price_quantiles(_trades(spark, data_dir))


def trades_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades with redelivered copies removed: the first arrival of each trade id."""
    return first_arrivals(_trades(spark, data_dir))


def duplicate_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ids delivered more than once, and whether the copies agree."""
    return audits.duplicate_trade_ids(_trades(spark, data_dir))


def symbol_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols differing from their canonical spelling only by case or surrounding space."""
    return audits.symbol_spelling_variants(_trades(spark, data_dir))


def unknown_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded symbols without a stored baseline, with counts and first and last trade."""
    trades = _trades(spark, data_dir)
    return audits.unknown_symbols(trades, read_table(spark, data_dir, "price_baselines"))


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prices per symbol against the stored baseline, in baseline deviations."""
    trades = _trades(spark, data_dir)
    return outliers.baseline_drift(trades, read_table(spark, data_dir, "price_baselines"))


# Expected-result SQL (DuckDB, tables registered as views under their names). Times are returned
# as UTC timestamps without a zone.

# Delay from event time to record time of a trade, in seconds.
_LAG = "(epoch_us(ingest_timestamp) - epoch_us(trade_timestamp)) / 1e6"

# Leading or trailing Unicode white space, for the canonical spelling of a symbol.
_EDGE_SPACE_RE2 = (
    r"^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    r"|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$"
)

SLIDING_MOVING_AVERAGE_SQL = """
WITH t AS (
  SELECT symbol, price, volume, epoch_us(trade_timestamp) // 30000000 AS b
  FROM trades WHERE trade_timestamp IS NOT NULL
), w AS (SELECT *, b - unnest(range(0, 10)) AS sb FROM t)
SELECT make_timestamp(sb * 30000000) AS window_start,
       make_timestamp(sb * 30000000 + 300000000) AS window_end,
       symbol,
       avg(price) AS moving_avg_price,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       count(*) AS trade_count
FROM w GROUP BY sb, symbol
"""

OHLC_BARS_SQL = """
SELECT make_timestamp(b * 60000000) AS window_start,
       make_timestamp((b + 1) * 60000000) AS window_end,
       symbol,
       first(price ORDER BY trade_timestamp, ingest_timestamp, price) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       first(price ORDER BY trade_timestamp DESC, ingest_timestamp DESC, price DESC) AS close_price,
       count(*) AS trade_count,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM (SELECT *, epoch_us(trade_timestamp) // 60000000 AS b
      FROM trades WHERE trade_timestamp IS NOT NULL)
GROUP BY b, symbol
"""

WINDOW_VWAP_SQL = """
SELECT make_timestamp(b * 30000000) AS window_start,
       make_timestamp((b + 1) * 30000000) AS window_end,
       symbol,
       count(*) AS trade_count,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       CASE WHEN coalesce(sum(volume), 0) = 0 THEN NULL
            ELSE sum(price * volume) FILTER (WHERE volume IS NOT NULL) / sum(volume) END AS vwap,
       min(price) AS min_price,
       max(price) AS max_price
FROM (SELECT *, epoch_us(trade_timestamp) // 30000000 AS b
      FROM trades WHERE trade_timestamp IS NOT NULL)
GROUP BY b, symbol
"""

SEND_LAG_SQL = f"""
SELECT date_trunc('minute', ingest_timestamp AT TIME ZONE 'UTC') AS window_start,
       count(*) AS row_count,
       count(*) / 60.0 AS rows_per_sec,
       avg({_LAG}) AS avg_lag_s,
       max({_LAG}) AS max_lag_s,
       coalesce(max({_LAG}) > 30, false) AS is_behind
FROM trades GROUP BY 1
"""

TOPIC_OFFSET_AUDIT_SQL = """
SELECT topic, "partition",
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       count(*) AS records,
       count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS repeated_records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min("timestamp") AT TIME ZONE 'UTC' AS first_record_time,
       max("timestamp") AT TIME ZONE 'UTC' AS last_record_time
FROM trade_messages GROUP BY topic, "partition"
"""

LATE_ARRIVALS_SQL = f"""
SELECT CAST(trade_timestamp AT TIME ZONE 'UTC' AS DATE) AS trade_date,
       symbol,
       count(*) AS trades,
       count(*) FILTER (WHERE {_LAG} > 30) AS late_trades,
       max({_LAG}) AS max_delay_s
FROM trades WHERE trade_timestamp IS NOT NULL GROUP BY 1, 2
"""

FUTURE_DATED_SQL = """
SELECT trade_id, symbol,
       trade_timestamp AT TIME ZONE 'UTC' AS trade_timestamp,
       ingest_timestamp AT TIME ZONE 'UTC' AS ingest_timestamp,
       (epoch_us(trade_timestamp) - epoch_us(ingest_timestamp)) / 1e6 AS lead_s
FROM trades
WHERE trade_timestamp IS NOT NULL
  AND (epoch_us(trade_timestamp) - epoch_us(ingest_timestamp)) / 1e6 > 60
"""

RECONCILIATION_SQL = """
WITH s AS (
  SELECT CAST(trade_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, symbol,
         count(*) AS n, coalesce(sum(volume), 0) AS v
  FROM trades WHERE trade_timestamp IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS d, symbol,
         count(*) AS n, coalesce(sum(total_volume), 0) AS v
  FROM window_metrics GROUP BY 1, 2
)
SELECT coalesce(s.d, g.d) AS trade_date,
       CASE WHEN s.d IS NOT NULL THEN s.symbol ELSE g.symbol END AS symbol,
       coalesce(s.n, 0) AS silver_trades,
       CAST(coalesce(s.v, 0) AS BIGINT) AS silver_volume,
       coalesce(g.n, 0) AS gold_windows,
       CAST(coalesce(g.v, 0) AS BIGINT) AS gold_volume,
       CAST(coalesce(s.v, 0) - coalesce(g.v, 0) AS BIGINT) AS volume_gap
FROM s FULL OUTER JOIN g ON s.d = g.d AND s.symbol IS NOT DISTINCT FROM g.symbol
"""

DAILY_TRADE_SUMMARY_SQL = """
SELECT CAST(trade_timestamp AT TIME ZONE 'UTC' AS DATE) AS trade_date,
       symbol,
       count(*) AS trade_count,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       avg(price) AS mean_price,
       CASE WHEN coalesce(sum(volume), 0) = 0 THEN NULL
            ELSE sum(price * volume) FILTER (WHERE volume IS NOT NULL) / sum(volume) END AS vwap,
       min(price) AS min_price,
       max(price) AS max_price
FROM trades WHERE trade_timestamp IS NOT NULL GROUP BY 1, 2
"""

_SILVER_OUT = """trade_id, symbol, price, volume,
       trade_timestamp AT TIME ZONE 'UTC' AS trade_timestamp,
       ingest_timestamp AT TIME ZONE 'UTC' AS ingest_timestamp"""

TRADES_DEDUPLICATED_SQL = f"""
SELECT {_SILVER_OUT} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY trade_id
    ORDER BY ingest_timestamp, trade_timestamp NULLS LAST, price,
             volume NULLS LAST, symbol NULLS LAST) AS rn
  FROM trades WHERE trade_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT {_SILVER_OUT} FROM trades WHERE trade_id IS NULL
"""

DUPLICATE_TRADE_IDS_SQL = """
WITH r AS (
  SELECT trade_id, symbol, price, volume, trade_timestamp, ingest_timestamp, count(*) AS c
  FROM trades WHERE trade_id IS NOT NULL GROUP BY ALL
)
SELECT trade_id,
       CAST(sum(c) AS BIGINT) AS row_count,
       count(*) AS distinct_rows,
       min(ingest_timestamp) AT TIME ZONE 'UTC' AS first_ingest,
       max(ingest_timestamp) AT TIME ZONE 'UTC' AS last_ingest
FROM r GROUP BY trade_id HAVING sum(c) > 1
"""

SPELLING_VARIANTS_SQL = f"""
WITH p AS (SELECT symbol, count(*) AS n FROM trades WHERE symbol IS NOT NULL GROUP BY symbol),
v AS (SELECT upper(regexp_replace(symbol, '{_EDGE_SPACE_RE2}', '', 'g')) AS canon,
             symbol AS variant, n AS rows FROM p)
SELECT v.canon AS canonical_symbol, v.variant, v.rows, coalesce(c.n, 0) AS canonical_rows
FROM v LEFT JOIN p AS c ON c.symbol = v.canon
WHERE v.variant <> v.canon
"""

UNKNOWN_SYMBOLS_SQL = """
SELECT symbol,
       count(*) AS rows,
       min(trade_timestamp) AT TIME ZONE 'UTC' AS first_trade,
       max(trade_timestamp) AT TIME ZONE 'UTC' AS last_trade
FROM trades
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM price_baselines)
GROUP BY symbol
"""

BASELINE_DRIFT_SQL = """
WITH c AS (
  SELECT symbol, avg(price) AS new_mean, stddev_samp(price) AS new_stddev, count(*) AS trades
  FROM trades WHERE symbol IS NOT NULL AND isfinite(price) GROUP BY symbol
)
SELECT b.symbol,
       b.mean_price AS baseline_mean,
       b.stddev_price AS baseline_stddev,
       c.new_mean, c.new_stddev, c.trades,
       CASE WHEN b.stddev_price IS NULL OR b.stddev_price = 0 THEN NULL
            ELSE (c.new_mean - b.mean_price) / b.stddev_price END AS shift_sd
FROM price_baselines AS b JOIN c USING (symbol)
"""

# Expected-result SQL (DuckDB): gaps of over 30 minutes between arrivals, and trades delayed by them.
FEED_OUTAGES_SQL = """
WITH times AS (SELECT DISTINCT ingest_timestamp AS t FROM trades),
gaps AS (SELECT lag(t) OVER (ORDER BY t) AS a, t AS b FROM times),
found AS (SELECT * FROM gaps WHERE epoch_us(b) - epoch_us(a) > 1800000000)
SELECT a AS outage_start, b AS outage_end, (epoch_us(b) - epoch_us(a)) / 1e6 AS outage_s,
       count(t.ingest_timestamp) AS delayed_trades, CAST(coalesce(sum(t.volume), 0) AS BIGINT) AS delayed_volume
FROM found LEFT JOIN trades t ON t.trade_timestamp > a AND t.trade_timestamp < b AND t.ingest_timestamp >= b
GROUP BY a, b
"""
