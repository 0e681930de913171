"""Batch reports over the Gold table and the typed trades.

Each report groups on a day or hour and symbol with partial aggregation, and joins only
pre-aggregated, per-day tables, so no join input grows with the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.stats import weighted_mean
from tradelake.functions.timecalc import utc_date


def _window_mean_stats() -> list:
    return [
        F.count(F.lit(1)).alias("window_count"),
        F.sum("total_volume").alias("total_volume"),
        F.avg("moving_avg_price").alias("mean_window_price"),
        weighted_mean(F.col("moving_avg_price"), F.col("total_volume")).alias(
            "volume_weighted_window_price"
        ),
    ]


def daily_report(gold: DataFrame) -> DataFrame:
    """End-of-day summary of Gold per UTC day and symbol.

    Prices are statistics of window means, not of trades: Gold keeps neither trade counts
    nor price times volume, so a true daily mean or VWAP cannot be recovered from it. The
    weighted price weighs each window mean by its volume.
    """
    return gold.groupBy(utc_date(F.col("window_start")).alias("trade_date"), "symbol").agg(
        *_window_mean_stats(),
        F.min("moving_avg_price").alias("min_window_price"),
        F.max("moving_avg_price").alias("max_window_price"),
    )


def hourly_rollup(gold: DataFrame) -> DataFrame:
    """Roll 30-second Gold rows up to UTC hours per symbol, as statistics of window means."""
    return gold.groupBy(
        F.date_trunc("hour", F.col("window_start")).alias("hour_start"), "symbol"
    ).agg(*_window_mean_stats())


def gold_availability(gold: DataFrame) -> DataFrame:
    """Per UTC day of Gold's span: whether it holds rows, how many, and the latest window end.

    Days run from the date of the earliest to that of the latest window start, one row per
    day including days without rows. Each day with rows also brings in the empty days up to
    the next one, so the Gold table is scanned once; only the per-day rows are put in order.
    """
    per_day = gold.where(F.col("window_start").isNotNull()).groupBy(utc_date(F.col("window_start")).alias("trade_date")).agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.max("window_end").alias("last_window_end"),
    )
    following = F.lead("trade_date").over(Window.orderBy("trade_date"))
    last = F.coalesce(F.date_sub(following, 1), F.col("trade_date"))
    days = per_day.withColumn("last", last).select(
        F.explode(F.sequence("trade_date", "last", F.expr("INTERVAL 1 DAY"))).alias("day"), "*"
    )
    has_data = F.col("day") == F.col("trade_date")
    return days.select(
        F.col("day").alias("trade_date"),
        F.when(has_data, F.col("gold_rows")).otherwise(0).alias("gold_rows"),
        F.when(has_data, F.col("last_window_end")).alias("last_window_end"),
        has_data.alias("has_data"),
    )


def daily_trade_summary(trades: DataFrame) -> DataFrame:
    """True daily statistics per symbol from typed trades: count, volume, mean, VWAP, range."""
    return (
        trades.where(F.col("trade_timestamp").isNotNull())
        .groupBy(utc_date(F.col("trade_timestamp")).alias("trade_date"), "symbol")
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            F.sum("volume").alias("total_volume"),
            F.avg("price").alias("mean_price"),
            weighted_mean(F.col("price"), F.col("volume")).alias("vwap"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def gold_silver_reconciliation(trades: DataFrame, gold: DataFrame) -> DataFrame:
    """Per day and symbol, trade volume in Silver against volume in Gold.

    Both tables are reduced to (day, symbol, counts) rows, unioned and summed in one
    aggregation: a single shuffle instead of a join, and null symbols group together.
    ``volume_gap`` shows what aggregation lost: rows without an event time, late rows
    dropped by the watermark, or duplicated windows.
    """
    zero = F.lit(0).cast("bigint")
    silver = trades.where(F.col("trade_timestamp").isNotNull()).select(
        utc_date(F.col("trade_timestamp")).alias("trade_date"),
        "symbol",
        F.lit(1).cast("bigint").alias("silver_trades"),
        F.col("volume").cast("bigint").alias("silver_volume"),
        zero.alias("gold_windows"),
        F.lit(None).cast("bigint").alias("gold_volume"),
    )
    windows = gold.select(
        utc_date(F.col("window_start")).alias("trade_date"),
        "symbol",
        zero.alias("silver_trades"),
        F.lit(None).cast("bigint").alias("silver_volume"),
        F.lit(1).cast("bigint").alias("gold_windows"),
        F.col("total_volume").alias("gold_volume"),
    )
    summed = silver.unionByName(windows).groupBy("trade_date", "symbol").agg(
        F.sum("silver_trades").alias("silver_trades"),
        F.coalesce(F.sum("silver_volume"), zero).alias("silver_volume"),
        F.sum("gold_windows").alias("gold_windows"),
        F.coalesce(F.sum("gold_volume"), zero).alias("gold_volume"),
    )
    return summed.withColumn("volume_gap", F.col("silver_volume") - F.col("gold_volume"))
