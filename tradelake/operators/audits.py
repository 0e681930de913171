"""Audits of the feed and the tables: offsets, duplicates, spellings, unknown symbols, sketches.

Duplicate detection runs in two aggregation stages, first on the full row (or offset) and
then on the id, so no id's copies are ever gathered in one task and hot keys are combined
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.stats import canonical_symbol, is_finite
from tradelake.functions.timecalc import utc_date
from tradelake.schemas import SILVER_COLUMNS


def topic_offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records, distinct and missing offsets, time span.

    ``repeated_records`` counts records read more than once (same partition and offset);
    ``missing_offsets`` counts gaps in the offset range.
    """
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("t_min"),
        F.max("timestamp").alias("t_max"),
    )
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.sum("copies").alias("records"),
            F.count(F.lit(1)).alias("distinct_offsets"),
            F.min("t_min").alias("first_record_time"),
            F.max("t_max").alias("last_record_time"),
        )
        .select(
            "topic",
            "partition",
            "min_offset",
            "max_offset",
            "records",
            "distinct_offsets",
            (F.col("records") - F.col("distinct_offsets")).alias("repeated_records"),
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias(
                "missing_offsets"
            ),
            "first_record_time",
            "last_record_time",
        )
    )


def duplicate_trade_ids(trades: DataFrame) -> DataFrame:
    """Trade ids on more than one row, how many different rows they carry, and arrival span.

    Rows compare on all six columns with nulls equal and NaN equal to NaN.
    """
    per_row = (
        trades.where(F.col("trade_id").isNotNull())
        .groupBy(*SILVER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_row.groupBy("trade_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("ingest_timestamp").alias("first_ingest"),
            F.max("ingest_timestamp").alias("last_ingest"),
        )
        .where(F.col("row_count") > 1)
    )


def gold_duplicate_windows(gold: DataFrame) -> DataFrame:
    """Windows Gold holds more than once for a symbol, and how many different versions."""
    per_version = gold.groupBy(
        "window_start", "symbol", "window_end", "moving_avg_price", "total_volume"
    ).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_version.groupBy("window_start", "symbol")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_versions"),
        )
        .where(F.col("row_count") > 1)
    )


def symbol_spelling_variants(trades: DataFrame) -> DataFrame:
    """Symbols that differ from their canonical spelling only by case or surrounding space.

    The canonical form strips leading and trailing Unicode white space (the non-breaking
    space included) and upper-cases. Works on one row per distinct symbol.
    """
    per_symbol = (
        trades.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    variants = per_symbol.select(
        canonical_symbol(F.col("symbol")).alias("canonical_symbol"),
        F.col("symbol").alias("variant"),
        "rows",
    ).where(F.col("variant") != F.col("canonical_symbol"))
    canon = per_symbol.select(
        F.col("symbol").alias("canonical_symbol"), F.col("rows").alias("canonical_rows")
    )
    return variants.join(canon, "canonical_symbol", "left").select(
        "canonical_symbol",
        "variant",
        "rows",
        F.coalesce(F.col("canonical_rows"), F.lit(0)).alias("canonical_rows"),
    )


def unknown_symbols(trades: DataFrame, baselines: DataFrame) -> DataFrame:
    """Traded symbols without a stored baseline, which outlier screening passes unchecked."""
    per_symbol = (
        trades.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("trade_timestamp").alias("first_trade"),
            F.max("trade_timestamp").alias("last_trade"),
        )
    )
    return per_symbol.join(baselines.select("symbol"), "symbol", "left_anti")


def approx_distinct_trade_ids(trades: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per event day and symbol: exact rows and a sketch estimate of distinct trade ids.

    Uses the DataSketches HLL sketch: it keeps exact hash coupons while a group is small
    and switches to ``2 ** lg_config_k`` registers as it grows, so small groups are counted
    exactly and memory per group stays bounded however many ids arrive. Sketches are built
    map-side and merged after the shuffle.
    """
    return (
        trades.where(F.col("trade_timestamp").isNotNull())
        .groupBy(utc_date(F.col("trade_timestamp")).alias("trade_date"), "symbol")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("trade_id", lg_config_k)).alias(
                "approx_distinct_ids"
            ),
        )
    )


def approx_price_quantiles(trades: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per event day and symbol: approximate median and 99th percentile of finite prices.

    Returned values are prices that occur in the group, with rank error at most
    ``1 / accuracy`` of the group size; groups smaller than ``accuracy`` are exact. The
    sketch per group grows with ``accuracy``, not with the group, and is merged map-side.
    """
    q = F.percentile_approx("price", [0.5, 0.99], accuracy)
    return (
        trades.where(F.col("trade_timestamp").isNotNull() & is_finite(F.col("price")))
        .groupBy(utc_date(F.col("trade_timestamp")).alias("trade_date"), "symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "trade_date",
            "symbol",
            "n",
            F.col("q")[0].alias("median_price"),
            F.col("q")[1].alias("p99_price"),
        )
    )
