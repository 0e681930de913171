"""Looking back along a symbol's history without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.stats import is_finite
from tradelake.functions.timecalc import utc_date
from tradelake.operators.joins import join_small
from tradelake.schemas import OUTLIER_SIGMAS, SILVER_COLUMNS

WINDOW_SECONDS = 30
# Windows generated from one row at a time: a day of them.
WINDOWS_AT_ONCE = 86_400 // WINDOW_SECONDS


def with_previous(rows: DataFrame, key: str, slot: str, order: list[str], values: list[str]) -> DataFrame:
    """``rows`` plus, per column of ``values``, its latest non-null value in strictly earlier rows.

    Rows of one ``key`` are ordered by ``order``, which ``slot`` must follow: a coarser measure
    of the same time, such as its hour. The search runs within each key and slot; what earlier
    slots left is looked up in one summary row per key and slot. A busy key is thus spread over
    as many tasks as it has slots. New columns are named ``prev_`` and the value's name.
    """
    inside = Window.partitionBy(key, slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("other_key").orderBy("other_slot").rowsBetween(Window.unboundedPreceding, -1)
    latest = [F.max(F.when(F.col(v).isNotNull(), F.struct(*order, F.col(v).alias("kept"))))["kept"].alias(v) for v in values]
    slots = rows.groupBy(F.col(key).alias("other_key"), F.col(slot).alias("other_slot")).agg(*latest)
    carried = slots.select(
        "other_key", "other_slot", *(F.last(v, ignorenulls=True).over(earlier).alias(f"carried_{v}") for v in values)
    )
    near = rows.withColumns({f"near_{v}": F.last(v, ignorenulls=True).over(inside) for v in values})
    same = F.col(key).eqNullSafe(F.col("other_key")) & (F.col(slot) == F.col("other_slot"))
    return near.join(carried, same).select(
        *rows.columns, *(F.coalesce(f"near_{v}", f"carried_{v}").alias(f"prev_{v}") for v in values)
    )


def _one_per_window(gold: DataFrame, time: str) -> DataFrame:
    """Gold without repeated windows: of each ``time`` and symbol the largest volume, then price."""
    best = F.max(F.struct("total_volume", "moving_avg_price"))
    windows = gold.groupBy(time, "symbol").agg(best.alias("best"))
    return windows.select(time, "symbol", "best.moving_avg_price", "best.total_volume")


def fill_gaps(gold: DataFrame) -> DataFrame:
    """Every 30-second window of each symbol between its first and last, with its last known price.

    Windows that Gold lacks have no mean price, volume 0 and ``is_filled``. ``last_price`` is the
    latest finite mean price up to the window. A null symbol is a symbol of its own.
    """
    price = F.col("moving_avg_price")
    known = _one_per_window(gold, "window_start").withColumns(
        {"day": utc_date(F.col("window_start")), "start": F.col("window_start"), "price": F.when(is_finite(price), price)}
    )
    linked = with_previous(known, "symbol", "day", ["window_start"], ["start", "price"])
    seconds = F.unix_seconds("window_start")
    missing = F.coalesce((seconds - F.unix_seconds("prev_start")) / WINDOW_SECONDS - 1, F.lit(0)).cast("long")
    # Back from each window to the one before it, a day of windows at a time.
    days = F.explode(F.sequence(F.lit(0).cast("long"), missing, F.lit(WINDOWS_AT_ONCE).cast("long")))
    spans = linked.withColumn("missing", missing).withColumn("from", days)
    last = F.least(F.col("from") + (WINDOWS_AT_ONCE - 1), F.col("missing"))
    back = spans.withColumn("back", F.explode(F.sequence("from", last)))
    filled = F.col("back") > 0
    start = F.timestamp_seconds(seconds - F.col("back") * WINDOW_SECONDS)
    return back.select(
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")).alias("window_end"),
        "symbol",
        F.when(~filled, price).alias("moving_avg_price"),
        F.when(filled, F.lit(0).cast("long")).otherwise(F.col("total_volume")).alias("total_volume"),
        F.when(filled, F.col("prev_price")).otherwise(F.coalesce("price", "prev_price")).alias("last_price"),
        filled.alias("is_filled"),
    )


def screen_by_last_window(
    trades: DataFrame, gold: DataFrame, baselines: DataFrame, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Trades with their symbol's last closed Gold window and whether the price departs from it.

    An outlier lies more than ``sigmas`` of the symbol's baseline deviations from that window's
    mean. Trades without a symbol, an event time, an earlier window or a deviation are kept.
    """
    closed = _one_per_window(gold.where(F.col("symbol").isNotNull() & is_finite(F.col("moving_avg_price"))), "window_end")
    ends = closed.select(
        "symbol",
        F.col("window_end").alias("at"),
        F.lit(0).alias("is_trade"),
        F.struct("window_end", "moving_avg_price").alias("window"),
    )
    # A window that ends at the very time of a trade has closed before it.
    timed = F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull()
    asked = trades.where(timed).select(
        "symbol", F.col("trade_timestamp").alias("at"), F.lit(1).alias("is_trade"), F.struct(*SILVER_COLUMNS).alias("trade")
    )
    both = asked.unionByName(ends, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "at"))
    found = with_previous(both, "symbol", "hour", ["at", "is_trade"], ["window"]).where(F.col("is_trade") == 1)
    untimed = trades.where(~timed).select(*SILVER_COLUMNS).withColumns(
        {"last_window_end": F.lit(None).cast("timestamp"), "last_window_price": F.lit(None).cast("double")}
    )
    placed = found.select(
        "trade.*",
        F.col("prev_window.window_end").alias("last_window_end"),
        F.col("prev_window.moving_avg_price").alias("last_window_price"),
    ).unionByName(untimed)
    off = F.abs(F.col("price") - F.col("last_window_price")) > F.lit(sigmas) * F.col("stddev_price")
    known = join_small(placed, baselines.select("symbol", "stddev_price"), "symbol", "left")
    return known.select(
        *SILVER_COLUMNS,
        "last_window_end",
        "last_window_price",
        F.coalesce(off & ~F.isnan("price"), F.lit(False)).alias("is_outlier"),
    )
