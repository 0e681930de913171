"""Quality jobs: dead letters, payload profiles, outliers, baselines and the quality gate."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import outliers, quality
from tradelake.operators.gold import window_metrics
from tradelake.operators.history import screen_by_last_window
from tradelake.operators.joins import materialize
from tradelake.operators.layers import to_bronze
from tradelake.schemas import (
    BASELINE_SCHEMA,
    DEAD_LETTER_SCHEMA,
    DEFAULT_TOPIC,
    GOLD_SCHEMA,
    SILVER_COLUMNS,
)
from tradelake.session import run_folder, use_utc
from tradelake.sources.tables import folder_exists, read_layer, read_messages, read_table, write_layer

log = logging.getLogger(__name__)


def _bronze(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    use_utc(spark)
    return to_bronze(read_messages(spark, data_dir, topic))


def dead_letters(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Raw records the cleansing filter drops, with record time and first reason, appended
    to their own table."""
    out = path or run_folder(spark, "dead-letters")
    write_layer(quality.dead_letters(_bronze(spark, data_dir)), out, mode="append")
    return read_layer(spark, out, DEAD_LETTER_SCHEMA)


def payload_fault_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records per record-time UTC day by their first fault."""
    return quality.payload_fault_profile(_bronze(spark, data_dir))


def payload_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payloads per day carrying top-level keys outside the declared five."""
    return quality.unknown_payload_keys(_bronze(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades more than three sample deviations from their symbol's mean finite price."""
    use_utc(spark)
    return outliers.price_outliers(read_table(spark, data_dir, "trades"))


def price_baseline_build(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the per-symbol price baseline from trade history and replace the baseline table."""
    use_utc(spark)
    out = path or run_folder(spark, "price-baselines")
    baseline = outliers.price_baseline(read_table(spark, data_dir, "trades")).withColumn(
        "computed_at", F.current_timestamp()
    )
    write_layer(baseline, out, mode="overwrite")
    return read_layer(spark, out, BASELINE_SCHEMA)


def price_baseline_update(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Bring the price baseline table at ``path`` up to date with newly arrived trades.

    A first run starts from the data folder's baselines.
    """
    use_utc(spark)
    out = path or run_folder(spark, "price-baselines")
    known = read_layer(spark, out, BASELINE_SCHEMA) if folder_exists(spark, out) else read_table(spark, data_dir, "price_baselines")
    # Written aside before it replaces the table that it is made from.
    updated = materialize(outliers.updated_baseline(known, read_table(spark, data_dir, "trades")))
    write_layer(updated, out, mode="overwrite")
    return read_layer(spark, out, BASELINE_SCHEMA)


def last_window_screening(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Screen each trade against its symbol's last closed Gold window.

    Quarantined outliers and all other trades are written to folders of their own under ``root``.
    """
    use_utc(spark)
    root = root or run_folder(spark, "window-screening")
    tables = (read_table(spark, data_dir, name) for name in ("trades", "window_metrics", "price_baselines"))
    screened = screen_by_last_window(*tables)
    write_layer(screened, root, mode="overwrite", partition_by=["is_outlier"])
    return spark.read.schema(screened.schema).parquet(root).select(*screened.columns)


def gold_after_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Silver to Gold with validation: quarantine outliers against the stored baseline and
    aggregate only the kept trades into 30-second metrics.

    The baseline is broadcast after its size is checked, so screening is a map-only pass
    that both outputs repeat instead of shuffling or copying the trades.
    """
    use_utc(spark)
    root = root or run_folder(spark, "quarantine-gold")
    trades = read_table(spark, data_dir, "trades")
    screened = outliers.screen(trades, read_table(spark, data_dir, "price_baselines"))
    write_layer(screened.where("outlier").drop("outlier"), f"{root}/quarantine", mode="overwrite")
    kept = screened.where(~F.col("outlier")).select(*SILVER_COLUMNS)
    write_layer(window_metrics(kept), f"{root}/gold", mode="overwrite")
    return read_layer(spark, f"{root}/gold", GOLD_SCHEMA)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quality rule: typed trades checked, failed and passed."""
    use_utc(spark)
    return quality.quality_summary(read_table(spark, data_dir, "trades"))


def quality_gate_enforce(
    spark: SparkSession,
    data_dir: str,
    max_failed_share: float = 0.05,
    root: str | None = None,
) -> DataFrame:
    """Gate between Silver and Gold.

    Fails the run, writing nothing, when any rule fails on more than ``max_failed_share``
    of the rows it checks. Otherwise writes the rule summary and the rejected rows to a
    quarantine table, and returns every trade that passes the row rules.
    """
    use_utc(spark)
    trades = read_table(spark, data_dir, "trades")
    summary = quality.quality_summary(trades)
    rows = summary.collect()
    failing = quality.rules_over_threshold(rows, max_failed_share)
    if failing:
        raise quality.QualityGateError(f"quality rules over threshold: {', '.join(failing)}")
    root = root or run_folder(spark, "quality-gate")
    spark.createDataFrame(rows, summary.schema).write.mode("overwrite").parquet(f"{root}/summary")
    ok = quality.passes_row_rules()
    write_layer(trades.where(~ok), f"{root}/rejected", mode="overwrite")
    return trades.where(ok)


# Expected-result SQL (DuckDB, tables registered as views under their names).

_SILVER_OUT = """t.trade_id, t.symbol, t.price, t.volume,
       t.trade_timestamp AT TIME ZONE 'UTC' AS trade_timestamp,
       t.ingest_timestamp AT TIME ZONE 'UTC' AS ingest_timestamp"""

PRICE_OUTLIERS_SQL = f"""
WITH b AS (
  SELECT symbol, avg(price) AS m, stddev_samp(price) AS s
  FROM trades WHERE symbol IS NOT NULL AND isfinite(price) GROUP BY symbol
)
SELECT {_SILVER_OUT}, b.m AS baseline_mean, b.s AS baseline_stddev
FROM trades AS t JOIN b ON t.symbol = b.symbol
WHERE b.s IS NOT NULL AND NOT isnan(t.price) AND abs(t.price - b.m) > 3 * b.s
"""

GOLD_AFTER_QUARANTINE_SQL = """
WITH k AS (
  SELECT t.* FROM trades AS t LEFT JOIN price_baselines AS b ON t.symbol = b.symbol
  WHERE NOT coalesce(b.stddev_price IS NOT NULL AND NOT isnan(t.price)
                     AND abs(t.price - b.mean_price) > 3 * b.stddev_price, false)
)
SELECT make_timestamp(b * 30000000) AS window_start,
       make_timestamp((b + 1) * 30000000) AS window_end,
       symbol,
       avg(price) AS moving_avg_price,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM (SELECT *, epoch_us(trade_timestamp) // 30000000 AS b FROM k WHERE trade_timestamp IS NOT NULL)
GROUP BY b, symbol
"""

_CANON = (
    r"upper(regexp_replace(symbol, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))"
)
_AHEAD = "(epoch_us(trade_timestamp) - epoch_us(ingest_timestamp)) / 1e6 > 60"

QUALITY_SUMMARY_SQL = f"""
WITH t AS (SELECT *, count(*) OVER (PARTITION BY trade_id) AS idn FROM trades),
r AS (
  SELECT 'trade_id_present' AS rule, count(*) AS checked, count(*) FILTER (WHERE trade_id IS NULL) AS failed FROM t
  UNION ALL SELECT 'trade_id_unique', count(*) FILTER (WHERE trade_id IS NOT NULL),
                   count(*) FILTER (WHERE trade_id IS NOT NULL AND idn > 1) FROM t
  UNION ALL SELECT 'symbol_present', count(*), count(*) FILTER (WHERE symbol IS NULL) FROM t
  UNION ALL SELECT 'symbol_canonical', count(*) FILTER (WHERE symbol IS NOT NULL),
                   count(*) FILTER (WHERE symbol IS NOT NULL AND symbol <> {_CANON}) FROM t
  UNION ALL SELECT 'price_finite', count(*), count(*) FILTER (WHERE NOT isfinite(price)) FROM t
  UNION ALL SELECT 'volume_present', count(*), count(*) FILTER (WHERE volume IS NULL) FROM t
  UNION ALL SELECT 'volume_positive', count(*) FILTER (WHERE volume IS NOT NULL),
                   count(*) FILTER (WHERE volume IS NOT NULL AND volume <= 0) FROM t
  UNION ALL SELECT 'trade_time_present', count(*), count(*) FILTER (WHERE trade_timestamp IS NULL) FROM t
  UNION ALL SELECT 'trade_time_not_ahead',
                   count(*) FILTER (WHERE trade_timestamp IS NOT NULL AND ingest_timestamp IS NOT NULL),
                   count(*) FILTER (WHERE trade_timestamp IS NOT NULL AND ingest_timestamp IS NOT NULL AND {_AHEAD}) FROM t
)
SELECT rule, checked, failed, checked - failed AS passed FROM r
"""

QUALITY_GATE_SQL = f"""
SELECT {_SILVER_OUT} FROM trades AS t
WHERE isfinite(price) AND trade_timestamp IS NOT NULL AND symbol IS NOT NULL AND volume IS NOT NULL
  AND NOT coalesce({_AHEAD}, false)
"""

# Expected-result SQL: the baseline built from trades, without the run time.
PRICE_BASELINE_SQL = """
SELECT symbol, avg(price) AS mean_price, stddev_samp(price) AS stddev_price, count(*) AS trade_count
FROM trades WHERE symbol IS NOT NULL AND isfinite(price) GROUP BY symbol
"""

# Expected-result SQL (DuckDB): stored baselines merged with the trades that arrived since.
BASELINE_UPDATE_SQL = """
WITH fresh AS (
  SELECT t.symbol, count(*) AS n, avg(t.price) AS m, coalesce(var_samp(t.price), 0) AS v, max(t.ingest_timestamp) AS latest
  FROM trades t LEFT JOIN price_baselines b ON t.symbol = b.symbol
  WHERE t.symbol IS NOT NULL AND isfinite(t.price) AND (b.symbol IS NULL OR t.ingest_timestamp > b.computed_at)
  GROUP BY t.symbol),
both_parts AS (
  SELECT coalesce(b.symbol, f.symbol) AS symbol, b.mean_price, b.stddev_price, b.trade_count, b.computed_at, f.n, f.m, f.v, f.latest,
         CASE WHEN b.trade_count >= 1 AND isfinite(b.mean_price) THEN b.trade_count ELSE 0 END AS o
  FROM price_baselines b FULL JOIN fresh f ON b.symbol = f.symbol),
merged AS (
  SELECT *, CASE WHEN o = 0 THEN m ELSE (mean_price * o + m * n) / (o + n) END AS mean,
         CASE WHEN o > 1 THEN stddev_price ^ 2 * (o - 1) ELSE 0 END + v * (n - 1)
           + CASE WHEN o > 0 THEN (m - mean_price) ^ 2 * o * n / (o + n) ELSE 0 END AS squares
  FROM both_parts)
SELECT symbol,
       CASE WHEN n IS NULL THEN mean_price ELSE mean END AS mean_price,
       CASE WHEN n IS NULL THEN stddev_price WHEN o + n > 1 THEN sqrt(squares / (o + n - 1)) END AS stddev_price,
       CASE WHEN n IS NULL THEN trade_count ELSE o + n END AS trade_count,
       CASE WHEN n IS NULL THEN computed_at ELSE latest END AS computed_at
FROM merged
"""

# Expected-result SQL: every trade with its symbol's last closed window, found by an as-of join.
LAST_WINDOW_SCREENING_SQL = """
WITH one AS (
  SELECT window_end, symbol, moving_avg_price,
         row_number() OVER (PARTITION BY window_end, symbol
                            ORDER BY total_volume DESC NULLS LAST, moving_avg_price DESC) AS n
  FROM window_metrics WHERE isfinite(moving_avg_price)),
placed AS (
  SELECT t.*, w.window_end AS last_window_end, w.moving_avg_price AS last_window_price
  FROM trades t ASOF LEFT JOIN (SELECT * FROM one WHERE n = 1) w
    ON t.symbol = w.symbol AND t.trade_timestamp >= w.window_end)
SELECT p.*, coalesce(abs(p.price - p.last_window_price) > 3 * b.stddev_price AND NOT isnan(p.price), false) AS is_outlier
FROM placed p LEFT JOIN price_baselines b ON p.symbol = b.symbol
"""
