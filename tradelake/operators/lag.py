"""Delay and throughput between two clocks: event time, broker record time, landing time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.timecalc import seconds_between, utc_date
from tradelake.schemas import FUTURE_TOLERANCE_SECONDS

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def lag_metrics(
    df: DataFrame,
    from_col: str = "trade_timestamp",
    to_col: str = "ingest_timestamp",
    unit: str = "minute",
    threshold_s: float = 30.0,
) -> DataFrame:
    """Per ``unit`` of ``to_col``: rows, rows per second, mean and largest delay, a behind flag.

    The delay of a row is ``to_col - from_col`` in seconds (microsecond precision), null
    when either time is null. ``is_behind`` is true when the largest delay exceeds
    ``threshold_s`` and false when no row has a delay.
    """
    width = _UNIT_SECONDS[unit]
    lag = seconds_between(F.col(to_col), F.col(from_col))
    return (
        df.where(F.col(to_col).isNotNull())
        .groupBy(F.date_trunc(unit, F.col(to_col)).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.avg(lag).alias("avg_lag_s"),
            F.max(lag).alias("max_lag_s"),
        )
        .select(
            "window_start",
            "row_count",
            (F.col("row_count") / F.lit(float(width))).alias("rows_per_sec"),
            "avg_lag_s",
            "max_lag_s",
            F.coalesce(F.col("max_lag_s") > threshold_s, F.lit(False)).alias("is_behind"),
        )
    )


def late_arrivals_daily(trades: DataFrame, delay_s: float = 30.0) -> DataFrame:
    """Per event day and symbol: trades, those arriving more than ``delay_s`` late, worst delay."""
    delay = seconds_between(F.col("ingest_timestamp"), F.col("trade_timestamp"))
    return (
        trades.where(F.col("trade_timestamp").isNotNull())
        .groupBy(utc_date(F.col("trade_timestamp")).alias("trade_date"), "symbol")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if(delay > delay_s).alias("late_trades"),
            F.max(delay).alias("max_delay_s"),
        )
    )


def future_dated(trades: DataFrame, tolerance_s: float = FUTURE_TOLERANCE_SECONDS) -> DataFrame:
    """Trades stamped more than ``tolerance_s`` after they reached the broker.

    One such event time moves the watermark ahead and closes every open window early.
    """
    lead = seconds_between(F.col("trade_timestamp"), F.col("ingest_timestamp"))
    return trades.where(F.col("trade_timestamp").isNotNull() & (lead > tolerance_s)).select(
        "trade_id", "symbol", "trade_timestamp", "ingest_timestamp", lead.alias("lead_s")
    )


def landing_lag(bronze_files: DataFrame, unit: str = "minute") -> DataFrame:
    """Per ``unit`` of record time: how far the Bronze landing trails the broker.

    Takes Bronze rows with ``file_commit_time``, the modification time of the file that
    holds them. Lag is commit time minus record time; ``files`` counts landed files.
    """
    lag = seconds_between(F.col("file_commit_time"), F.col("kafka_ingest_time"))
    return (
        bronze_files.where(F.col("kafka_ingest_time").isNotNull())
        .groupBy(F.date_trunc(unit, F.col("kafka_ingest_time")).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("file_path").alias("files"),
            F.avg(lag).alias("avg_lag_s"),
            F.max(lag).alias("max_lag_s"),
            F.max("file_commit_time").alias("last_commit_time"),
        )
    )
