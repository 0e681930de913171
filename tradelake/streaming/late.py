"""Keeping the trades that a Gold stream drops as late, and repairing Gold with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.gold import with_window_day
from tradelake.operators.repair import late_trades, replace_windows, restated_windows
from tradelake.schemas import GOLD_DAY_COLUMN, GOLD_SCHEMA, GOLD_WINDOW, REPAIRED_GOLD_SCHEMA, SILVER_SCHEMA
from tradelake.sources.tables import ensure_folder, folder_exists, read_layer, write_layer
from tradelake.streaming.hops import StreamRun


def keep_late_trades(delivery: DataFrame, run: StreamRun, path: str, name: str, size: str = GOLD_WINDOW) -> int:
    """Write the trades of one delivery that ``run`` dropped as late to their table; return how many.

    ``delivery`` is what the run read in its only micro-batch with input. Each delivery has a
    folder by its ``name``, so keeping it again replaces it.
    """
    spark = delivery.sparkSession
    folder = f"{path}/delivery={name}"
    dropped = delivery.limit(0) if run.watermark is None else late_trades(delivery, run.watermark, size)
    write_layer(dropped.select(*SILVER_SCHEMA.fieldNames()), folder, mode="overwrite")
    return read_layer(spark, folder, SILVER_SCHEMA).count()


def repair_gold(
    spark: SparkSession, streamed: str, late: str, trades: DataFrame, repaired: str, size: str = GOLD_WINDOW
) -> DataFrame:
    """Restate the windows with late trades in the repaired copy of a streamed Gold table.

    A streaming sink's folder belongs to its checkpoint, so the repair works on a copy by day,
    which the first repair makes. Later ones rewrite only days with late trades. They count all
    late trades kept so far, so a repeated repair changes nothing.
    """
    schema = with_window_day(spark.createDataFrame([], REPAIRED_GOLD_SCHEMA)).schema
    if not folder_exists(spark, f"{repaired}/_SUCCESS"):
        first = with_window_day(read_layer(spark, streamed, GOLD_SCHEMA).withColumn("late_trades", F.lit(0).cast("long")))
        write_layer(first, repaired, mode="overwrite", partition_by=[GOLD_DAY_COLUMN])
    ensure_folder(spark, late)
    restated = restated_windows(trades, read_layer(spark, late, SILVER_SCHEMA), size)
    replace_windows(read_layer(spark, repaired, schema), restated, repaired)
    return read_layer(spark, repaired, REPAIRED_GOLD_SCHEMA)
