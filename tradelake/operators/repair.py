"""Late trades after the fact: which ones a stream dropped, and the windows they belong to.

A stream emits each Gold window once and drops trades that come later. These transforms restate
exactly the windows that missed a trade, and leave every other row of Gold as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.operators.gold import window_metrics, with_window_day
from tradelake.operators.joins import join_small, materialize
from tradelake.schemas import GOLD_COLUMNS, GOLD_DAY_COLUMN, GOLD_WINDOW
from tradelake.sources.tables import write_layer

REPAIRED_COLUMNS = (*GOLD_COLUMNS, "late_trades")


def late_trades(trades: DataFrame, watermark: dt.datetime, size: str = GOLD_WINDOW) -> DataFrame:
    """The trades whose window had closed at ``watermark``, one row per trade.

    With the watermark under which a stream read these trades, they are the ones it dropped.
    """
    return trades.where(F.window("trade_timestamp", size)["end"] <= F.lit(watermark))


# Names for a second set of window keys, and the condition that both sets name the same window.
_KEYS = {"window_start": "other_start", "symbol": "other_symbol"}


def _same_window() -> Column:
    return (F.col("window_start") == F.col("other_start")) & F.col("symbol").eqNullSafe(F.col("other_symbol"))


def restated_windows(trades: DataFrame, late: DataFrame, size: str = GOLD_WINDOW) -> DataFrame:
    """Gold rows, from all of ``trades``, of each window and symbol that has a late trade.

    ``late_trades`` counts them. The windows are few beside the trades, so they are broadcast to
    the trades if their number allows, and only trades of those windows are aggregated.
    """
    start = F.window("trade_timestamp", size)["start"]
    affected = materialize(
        late.groupBy(start.alias("window_start"), "symbol").agg(F.count(F.lit(1)).alias("late_trades"))
    ).withColumnsRenamed(_KEYS)
    placed = trades.withColumn("window_start", start)
    missed = join_small(placed, affected, _same_window(), "left_semi")
    metrics = window_metrics(missed.drop("window_start"), size)
    return join_small(metrics, affected, _same_window(), "inner").select(*REPAIRED_COLUMNS)


def replace_windows(gold: DataFrame, restated: DataFrame, path: str) -> None:
    """Put ``restated`` rows in place of those of the same window and symbol in the table at ``path``.

    ``gold`` is that table, laid out by day of ``window_start``. Only days with a restated window
    are rewritten. The new days are written aside first, since they are made from the old ones.
    """
    restated = materialize(with_window_day(restated))
    days = [row[0] for row in restated.select(GOLD_DAY_COLUMN).distinct().collect()]
    if not days:
        return
    touched = gold.where(F.col(GOLD_DAY_COLUMN).isin(days))
    keys = restated.select("window_start", "symbol").withColumnsRenamed(_KEYS)
    kept = join_small(touched, keys, _same_window(), "left_anti")
    write_layer(
        materialize(kept.unionByName(restated)), path, "overwrite", partition_by=[GOLD_DAY_COLUMN], dynamic_overwrite=True
    )
