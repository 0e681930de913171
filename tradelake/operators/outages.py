"""Periods in which nothing reached the broker, and the trades that came after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.timecalc import seconds_between
from tradelake.operators.joins import join_small, materialize


def feed_outages(trades: DataFrame, minutes: int = 30) -> DataFrame:
    """Gaps of more than ``minutes`` between arrivals, with the trades delayed over each gap.

    A gap that long cannot lie inside one slot of the same length. So only the first and last
    arrival of each slot are compared in order: their number grows with time, not with trades.
    A delayed trade happened during the gap and arrived after it.
    """
    length = minutes * 60 * 1_000_000
    arrived = F.unix_micros("ingest_timestamp")
    slot = F.floor(arrived / F.lit(length))
    slots = trades.groupBy(slot.alias("slot")).agg(
        F.min("ingest_timestamp").alias("first"), F.max("ingest_timestamp").alias("last")
    )
    gaps = slots.select(F.lag("last").over(Window.orderBy("slot")).alias("outage_start"), F.col("first").alias("outage_end"))
    long = F.unix_micros("outage_end") - F.unix_micros("outage_start") > length
    outages = materialize(gaps.where(long))
    # Each outage under all slots it touches, to find a trade's outage by equality.
    ends = [F.floor(F.unix_micros(c) / F.lit(length)) for c in ("outage_start", "outage_end")]
    covered = outages.withColumn("slot", F.explode(F.sequence(*ends)))
    happened = trades.withColumn("slot", F.floor(F.unix_micros("trade_timestamp") / F.lit(length)))
    inside = (F.col("trade_timestamp") > F.col("outage_start")) & (F.col("trade_timestamp") < F.col("outage_end"))
    delayed = (
        join_small(happened, covered, "slot", "inner")
        .where(inside & (F.col("ingest_timestamp") >= F.col("outage_end")))
        .groupBy("outage_start")
        .agg(F.count(F.lit(1)).alias("delayed_trades"), F.sum("volume").alias("delayed_volume"))
    )
    return outages.join(delayed, "outage_start", "left").select(
        "outage_start",
        "outage_end",
        seconds_between(F.col("outage_end"), F.col("outage_start")).alias("outage_s"),
        F.coalesce("delayed_trades", F.lit(0)).alias("delayed_trades"),
        F.coalesce("delayed_volume", F.lit(0)).alias("delayed_volume"),
    )
