"""Per-symbol price baselines and outlier screening against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.stats import is_finite
from tradelake.operators.joins import join_small, materialize
from tradelake.schemas import OUTLIER_SIGMAS, SILVER_COLUMNS


def price_baseline(trades: DataFrame) -> DataFrame:
    """Per symbol as stored: mean, sample deviation and count of finite prices.

    Null symbols and non-finite prices are left out, since one NaN would disable the test
    for the whole symbol. The deviation is null for a symbol with one such price.
    """
    return (
        trades.where(F.col("symbol").isNotNull() & is_finite(F.col("price")))
        .groupBy("symbol")
        .agg(
            F.avg("price").alias("mean_price"),
            F.stddev_samp("price").alias("stddev_price"),
            F.count(F.lit(1)).alias("trade_count"),
        )
    )


def updated_baseline(baselines: DataFrame, trades: DataFrame) -> DataFrame:
    """Stored baselines brought up to date with the trades that arrived after each was computed.

    Counts, means and deviations of the stored history and of the new trades are merged, so the
    history is not read again. A symbol without a baseline takes all its trades. A stored row
    without trades or with a mean that is not finite holds no history; one without new trades
    stays as it is. ``computed_at`` becomes the latest arrival, so repeating the update with the
    same trades changes nothing.
    """
    since = baselines.select("symbol", F.col("computed_at").alias("since"))
    arrived = join_small(trades.where(F.col("symbol").isNotNull()), since, "symbol", "left")
    usable = is_finite(F.col("price")) & (F.col("since").isNull() | (F.col("ingest_timestamp") > F.col("since")))
    new = (
        arrived.where(usable)
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("new_count"),
            F.avg("price").alias("new_mean"),
            F.coalesce(F.var_samp("price"), F.lit(0.0)).alias("new_variance"),
            F.max("ingest_timestamp").alias("new_time"),
        )
    )
    held = (F.col("trade_count") >= 1) & F.coalesce(is_finite(F.col("mean_price")), F.lit(False))
    old_count = F.when(held, F.col("trade_count")).otherwise(0)
    count = old_count + F.col("new_count")
    shift = F.when(held, F.col("new_mean") - F.col("mean_price")).otherwise(0.0)
    # Squared distances from the mean; the stored ones are unknown if a deviation is missing.
    old_squares = F.when(old_count > 1, F.col("stddev_price") * F.col("stddev_price") * (old_count - 1)).when(
        old_count <= 1, F.lit(0.0)
    )
    squares = old_squares + F.col("new_variance") * (F.col("new_count") - 1) + shift * shift * old_count * F.col("new_count") / count
    merged = {
        "mean_price": F.col("new_mean") - shift * old_count / count,
        "stddev_price": F.when(count > 1, F.sqrt(squares / (count - 1))),
        "trade_count": count,
        "computed_at": F.col("new_time"),
    }
    unchanged = F.col("new_count").isNull()
    return baselines.join(new, "symbol", "full").select(
        "symbol", *(F.when(unchanged, F.col(name)).otherwise(value).alias(name) for name, value in merged.items())
    )


def is_outlier(price: Column, mean: Column, stddev: Column, sigmas: float = OUTLIER_SIGMAS) -> Column:
    """Strictly more than ``sigmas`` deviations from the mean; never for NaN or a null baseline.

    A zero deviation flags any price different from the mean; an infinite price is flagged
    whenever the deviation is finite.
    """
    return F.coalesce(
        mean.isNotNull()
        & stddev.isNotNull()
        & ~F.isnan(price)
        & (F.abs(price - mean) > F.lit(sigmas) * stddev),
        F.lit(False),
    )


def screen(
    trades: DataFrame,
    baselines: DataFrame,
    sigmas: float = OUTLIER_SIGMAS,
    check_size: bool = True,
) -> DataFrame:
    """Trades with their baseline's ``mean_price`` and ``stddev_price`` and an ``outlier`` flag.

    Symbols match exactly; trades of a null symbol or a symbol without a baseline are kept.
    The baseline table is broadcast once its row count is checked, so the trades are never
    shuffled by symbol. On a stream (``check_size=False``) the caller checks the size.
    """
    base = baselines.select("symbol", "mean_price", "stddev_price")
    if check_size:
        joined = join_small(trades, base, "symbol", "left")
    else:
        joined = trades.join(base, "symbol", "left")
    return joined.select(
        *SILVER_COLUMNS,
        "mean_price",
        "stddev_price",
        is_outlier(F.col("price"), F.col("mean_price"), F.col("stddev_price"), sigmas).alias("outlier"),
    )


def price_outliers(trades: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Trades whose price lies more than ``sigmas`` sample deviations from their symbol's mean.

    The baseline comes from the same trades: one aggregation per symbol, written to the
    checkpoint folder, then joined back by broadcast once its size is checked. A hot symbol
    is pre-combined map-side and never gathered in one task.
    """
    baseline = materialize(price_baseline(trades))
    screened = screen(trades, baseline, sigmas)
    return screened.where("outlier").select(
        *SILVER_COLUMNS,
        F.col("mean_price").alias("baseline_mean"),
        F.col("stddev_price").alias("baseline_stddev"),
    )


def baseline_drift(trades: DataFrame, baselines: DataFrame) -> DataFrame:
    """Current finite-price statistics per baseline symbol, and the mean's shift in deviations.

    ``shift_sd`` is null when the stored deviation is null or zero. Symbols without current
    trades are absent.
    """
    current = (
        trades.where(F.col("symbol").isNotNull() & is_finite(F.col("price")))
        .groupBy("symbol")
        .agg(
            F.avg("price").alias("new_mean"),
            F.stddev_samp("price").alias("new_stddev"),
            F.count(F.lit(1)).alias("trades"),
        )
    )
    base = baselines.select(
        "symbol",
        F.col("mean_price").alias("baseline_mean"),
        F.col("stddev_price").alias("baseline_stddev"),
    )
    return base.join(current, "symbol", "inner").select(
        "symbol",
        "baseline_mean",
        "baseline_stddev",
        "new_mean",
        "new_stddev",
        "trades",
        F.when(
            F.col("baseline_stddev").isNotNull() & (F.col("baseline_stddev") != 0),
            (F.col("new_mean") - F.col("baseline_mean")) / F.col("baseline_stddev"),
        ).alias("shift_sd"),
    )
