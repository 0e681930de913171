"""The three layers as DataFrame transforms: messages to Bronze to Silver.

Each works on batch and streaming DataFrames alike, so a backfill and a live job share one
definition. None of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.payload import event_time, parse_payload, payload_text
from tradelake.schemas import CORRUPT_FIELD, SILVER_COLUMNS


def to_bronze(messages: DataFrame) -> DataFrame:
    """Raw landing: each broker record as its text and record time, nothing parsed or dropped.

    Key, topic, partition and offset are discarded; repeated records stay repeated.
    """
    return messages.select(
        payload_text(F.col("value")).alias("raw_payload"),
        F.col("timestamp").alias("kafka_ingest_time"),
    )


def parse_bronze(bronze: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Bronze rows parsed into typed trade columns, one row per input row, nothing dropped.

    With ``keep_raw`` the result also carries ``raw_payload``, ``kafka_ingest_time``, the
    parsed struct ``payload`` and ``corrupt`` (the record did not fully parse), which the
    dead-letter and fault classifiers need.
    """
    # The parse sits in a one-row generator: filters on its fields then stay above it
    # instead of being pushed below with a copy of the parse, so each payload is parsed
    # once however many rules read it.
    payload = parse_payload(F.col("raw_payload"), keep_corrupt=keep_raw)
    parsed = bronze.select("*", F.explode(F.array(payload)).alias("payload"))
    typed = [
        F.col("payload.trade_id").alias("trade_id"),
        F.col("payload.symbol").alias("symbol"),
        F.col("payload.price").alias("price"),
        F.col("payload.volume").alias("volume"),
        event_time(F.col("payload.timestamp")).alias("trade_timestamp"),
        F.col("kafka_ingest_time").alias("ingest_timestamp"),
    ]
    if not keep_raw:
        return parsed.select(*typed)
    return parsed.select(
        *typed,
        "raw_payload",
        "kafka_ingest_time",
        "payload",
        F.col(f"payload.{CORRUPT_FIELD}").isNotNull().alias("corrupt"),
    )


def keeps_price(price) -> F.Column:
    """Quality rule of the cleansed layer: a non-null price above zero (NaN and +inf pass)."""
    return price.isNotNull() & (price > 0)


def cleanse(parsed: DataFrame) -> DataFrame:
    """Keep rows with a non-null price above zero; drop the rest."""
    return parsed.where(keeps_price(F.col("price")))


def to_silver(bronze: DataFrame) -> DataFrame:
    """Bronze to Silver: parse, type and keep positively priced trades."""
    return cleanse(parse_bronze(bronze)).select(*SILVER_COLUMNS)


def messages_to_silver(messages: DataFrame) -> DataFrame:
    """Broker records straight to Silver rows, as Bronze then Silver would give them."""
    return to_silver(to_bronze(messages))
