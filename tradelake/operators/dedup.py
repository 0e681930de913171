"""Removing redelivered copies of trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.schemas import SILVER_COLUMNS


def arrival_order() -> list:
    """Which copy of a trade id counts as the first to arrive."""
    return [
        F.col("ingest_timestamp").asc(),
        F.col("trade_timestamp").asc_nulls_last(),
        F.col("price").asc(),
        F.col("volume").asc_nulls_last(),
        F.col("symbol").asc_nulls_last(),
    ]


def first_arrivals(trades: DataFrame) -> DataFrame:
    """One row per non-null trade_id, the first to arrive; rows with a null id all stay.

    Among copies the smallest ingest time wins, then the smallest event time (nulls last),
    price (NaN largest), volume (nulls last) and symbol (nulls last); rows still tied are
    identical. Keeping the first row per id lets the optimizer keep one row per id on each
    map task before the shuffle, so an id repeated many times never gathers in one task;
    null ids never enter the shuffle at all.
    """
    first = Window.partitionBy("trade_id").orderBy(*arrival_order())
    keyed = (
        trades.where(F.col("trade_id").isNotNull())
        .withColumn("arrival", F.row_number().over(first))
        .where(F.col("arrival") == 1)
        .select(*SILVER_COLUMNS)
    )
    unkeyed = trades.where(F.col("trade_id").isNull()).select(*SILVER_COLUMNS)
    return keyed.unionByName(unkeyed)
