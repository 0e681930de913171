"""Typed trades back into wire messages, for replay and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.schemas import DEFAULT_TOPIC

# Wire format of the event time: ISO-8601 in UTC without an offset, with microseconds.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def payload_json(trades: DataFrame):
    """One JSON object per trade with keys trade_id, symbol, price, volume and timestamp.

    The event time is written in UTC with microseconds whatever the session zone; null
    fields are left out, and NaN and infinite prices are written so the parser reads them
    back unchanged.
    """
    body = F.struct(
        F.col("trade_id").alias("trade_id"),
        F.col("symbol").alias("symbol"),
        F.col("price").alias("price"),
        F.col("volume").alias("volume"),
        F.col("trade_timestamp").alias("timestamp"),
    )
    return F.to_json(body, {"timestampFormat": WIRE_TIME_FORMAT, "timeZone": "UTC"})


def encode_trades(trades: DataFrame) -> DataFrame:
    """Each trade as ``trade_id`` plus its UTF-8 JSON payload ``value``; repeats stay."""
    return trades.select("trade_id", payload_json(trades).cast("binary").alias("value"))


def to_messages(trades: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each trade as an unkeyed broker message: ``key`` (null), ``value`` and ``topic``."""
    return trades.select(
        F.lit(None).cast("binary").alias("key"),
        payload_json(trades).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )
