"""Streaming removal of redelivered trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.schemas import SILVER_COLUMNS


def dedup_trades(trades: DataFrame, horizon: str | None = None) -> DataFrame:
    """Pass one row per non-null trade_id and every row with a null id.

    Without ``horizon`` the ids seen so far are kept in state for good, which is exact
    across any batching. With ``horizon`` (for example ``"1 day"``) copies are recognised
    only while their record time is within that delay of the watermark on
    ``ingest_timestamp``, which bounds state for unbounded streams; use it with the
    RocksDB state store when ids number in the billions.
    """
    keyed = trades.where(F.col("trade_id").isNotNull())
    if horizon:
        keyed = keyed.withWatermark("ingest_timestamp", horizon).dropDuplicatesWithinWatermark(
            ["trade_id"]
        )
    else:
        keyed = keyed.dropDuplicates(["trade_id"])
    unkeyed = trades.where(F.col("trade_id").isNull())
    return keyed.select(*SILVER_COLUMNS).unionByName(unkeyed.select(*SILVER_COLUMNS))
