"""Gold: per-symbol event-time window metrics over typed trades.

All of these group by (window, symbol) with partial aggregation, so a symbol that carries
a large share of trades is pre-combined on every map task before the shuffle and never
lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.stats import weighted_mean
from tradelake.schemas import GOLD_DAY_COLUMN, GOLD_WINDOW


def window_metrics(
    trades: DataFrame,
    size: str = GOLD_WINDOW,
    watermark_delay: str | None = None,
) -> DataFrame:
    """Mean price and total volume per symbol and tumbling event-time window.

    Windows are ``[start, start + size)`` aligned to the epoch; rows with a null event time
    are ignored, a null symbol is its own group, and only windows holding a trade appear.
    The mean is unweighted (NaN if any price is NaN, else infinite if any is infinite); the
    volume sum skips nulls and is null when every volume is.

    On a stream, ``watermark_delay`` bounds state: a window is emitted once when the
    watermark passes its end, and later rows for it are dropped.
    """
    if watermark_delay:
        trades = trades.withWatermark("trade_timestamp", watermark_delay)
    return (
        trades.groupBy(F.window("trade_timestamp", size).alias("window"), "symbol")
        .agg(
            F.avg("price").alias("moving_avg_price"),
            F.sum("volume").alias("total_volume"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "symbol",
            "moving_avg_price",
            "total_volume",
        )
    )


def counted_window_metrics(trades: DataFrame, size: str = GOLD_WINDOW) -> DataFrame:
    """``window_metrics`` plus the trade count and the sum of price times volume.

    Both add up over windows, so longer periods' volume-weighted prices follow from Gold.
    """
    window = F.window("trade_timestamp", size).alias("window")
    return (
        trades.groupBy(window, "symbol")
        .agg(
            F.avg("price").alias("moving_avg_price"),
            F.sum("volume").alias("total_volume"),
            F.count("*").alias("trade_count"),
            F.sum(F.col("price") * F.col("volume")).alias("price_volume_sum"),
        )
        .select("window.start", "window.end", "*")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
        .drop("window")
    )


def daily_vwap(counted: DataFrame) -> DataFrame:
    """Trades, volume and volume-weighted price per UTC day and symbol, from counted Gold."""
    volume = F.sum("total_volume")
    return counted.groupBy(F.to_date("window_start").alias("trade_date"), "symbol").agg(
        F.sum("trade_count").alias("trade_count"),
        volume.alias("total_volume"),
        F.when(volume != 0, F.sum("price_volume_sum") / volume).alias("vwap"),
    )


def with_window_day(gold: DataFrame) -> DataFrame:
    """Gold rows with their UTC day of ``window_start``, the partition column of a by-day layout."""
    return gold.withColumn(GOLD_DAY_COLUMN, F.to_date("window_start"))


def sliding_window_metrics(
    trades: DataFrame, size_seconds: int = 300, slide_seconds: int = 30
) -> DataFrame:
    """True moving average: mean price, volume and trade count over sliding windows.

    A trade at time t belongs to every window ``[start, start + size)`` whose start is a
    multiple of the slide in ``(t - size, t]``. Trades are first combined per slide-sized
    bucket and symbol, and only those partial sums are fanned out to the
    ``size / slide`` windows, so the expansion grows with buckets, not with trades.
    """
    if size_seconds % slide_seconds:
        raise ValueError("the window size must be a multiple of the slide")
    fan_out = size_seconds // slide_seconds
    slide_us = slide_seconds * 1_000_000
    buckets = (
        trades.where(F.col("trade_timestamp").isNotNull())
        .groupBy(
            F.floor(F.unix_micros("trade_timestamp") / slide_us).alias("bucket"),
            "symbol",
        )
        .agg(
            F.sum("price").alias("price_sum"),
            F.count(F.lit(1)).alias("trade_count"),
            F.sum("volume").alias("volume_sum"),
        )
    )
    windows = buckets.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1))))
    start_us = (F.col("bucket") - F.col("k")) * slide_us
    return (
        windows.groupBy(start_us.alias("start_us"), "symbol")
        .agg(
            (F.sum("price_sum") / F.sum("trade_count")).alias("moving_avg_price"),
            F.sum("volume_sum").alias("total_volume"),
            F.sum("trade_count").alias("trade_count"),
        )
        .select(
            F.timestamp_micros("start_us").alias("window_start"),
            F.timestamp_micros(F.col("start_us") + size_seconds * 1_000_000).alias("window_end"),
            "symbol",
            "moving_avg_price",
            "total_volume",
            "trade_count",
        )
    )


def window_vwap(trades: DataFrame, size: str = GOLD_WINDOW) -> DataFrame:
    """Trade count, volume, volume-weighted price and price range per symbol and window.

    These are the statistics the Gold table cannot recover, as it keeps neither a trade count
    nor price times volume. NaN ranks above every number in the range.
    """
    return (
        trades.where(F.col("trade_timestamp").isNotNull())
        .groupBy(F.window("trade_timestamp", size).alias("window"), "symbol")
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            F.sum("volume").alias("total_volume"),
            weighted_mean(F.col("price"), F.col("volume")).alias("vwap"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "symbol",
            "trade_count",
            "total_volume",
            "vwap",
            "min_price",
            "max_price",
        )
    )


def ohlc_bars(trades: DataFrame, size: str = "1 minute") -> DataFrame:
    """Open, high, low and close price, trade count and volume per symbol and window.

    The open is the price of the earliest trade by event time, then record time, then the
    lower price; the close is that of the latest, ties going to the higher price. NaN ranks
    above every number, as in the range. Rows with a null event time are ignored. Open and
    close come from ``min``/``max`` over an ordering struct, which combine map-side.
    """
    order = F.struct("trade_timestamp", "ingest_timestamp", "price")
    return (
        trades.where(F.col("trade_timestamp").isNotNull())
        .groupBy(F.window("trade_timestamp", size).alias("window"), "symbol")
        .agg(
            F.min(order).alias("first"),
            F.max(order).alias("last"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.count(F.lit(1)).alias("trade_count"),
            F.sum("volume").alias("total_volume"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "symbol",
            F.col("first.price").alias("open_price"),
            "high_price",
            "low_price",
            F.col("last.price").alias("close_price"),
            "trade_count",
            "total_volume",
        )
    )
