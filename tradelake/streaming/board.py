"""A live board of the last price and the current day's range of every symbol.

A symbol's line is a summary that merges in any order: of two lines with different days the
later day wins, and lines of one day add up. The board therefore does not depend on how trades
are ordered or split into micro-batches, and late trades of the current day still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelake.functions.stats import is_finite
from tradelake.functions.timecalc import seconds_between, utc_date
from tradelake.schemas import BOARD_SCHEMA, FUTURE_TOLERANCE_SECONDS
from tradelake.session import run_folder
from tradelake.sources.tables import folder_numbers, publish_folder, read_layer, remove_folder
from tradelake.streaming.hops import _trigger
from tradelake.streaming.layout import Layer

VERSION = "version"
# Versions of the board that a running stream leaves for its readers.
KEPT_VERSIONS = 3


def board_lines(trades: DataFrame) -> DataFrame:
    """Each trade that counts for the board, as the board line it would make on its own.

    Trades without an event time, with one too far ahead, or without a finite price don't count.
    """
    ahead = seconds_between(F.col("trade_timestamp"), F.col("ingest_timestamp"))
    counts = is_finite(F.col("price")) & (ahead <= FUTURE_TOLERANCE_SECONDS)
    return trades.where(counts).select(
        "symbol",
        utc_date(F.col("trade_timestamp")).alias("trade_date"),
        F.col("trade_timestamp").alias("last_trade_time"),
        F.col("ingest_timestamp").alias("last_ingest_time"),
        F.col("price").alias("last_price"),
        F.col("price").alias("day_low"),
        F.col("price").alias("day_high"),
        F.lit(1).cast("long").alias("day_trades"),
        F.col("volume").cast("long").alias("day_volume"),
    )


def merge_lines(lines: DataFrame) -> DataFrame:
    """One board line per symbol from any number of them; a null symbol has a line of its own."""
    days = lines.groupBy("symbol", "trade_date").agg(
        F.max(F.struct("last_trade_time", "last_ingest_time", "last_price")).alias("last"),
        F.min("day_low").alias("day_low"),
        F.max("day_high").alias("day_high"),
        F.sum("day_trades").alias("day_trades"),
        F.sum("day_volume").alias("day_volume"),
    )
    day = F.struct("last.*", "day_low", "day_high", "day_trades", "day_volume", "trade_date")
    return days.groupBy("symbol").agg(F.max_by(day, "trade_date").alias("line")).select("symbol", "line.*")


def read_board(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of the board."""
    versions = folder_numbers(spark, table, VERSION)
    if not versions:
        return spark.createDataFrame([], BOARD_SCHEMA)
    return read_layer(spark, f"{table}/{VERSION}={max(versions)}", BOARD_SCHEMA)


def start_board(trades: DataFrame, board: Layer, processing_time: str | None = None) -> StreamingQuery:
    """Bring the board up to date after every micro-batch of trades.

    Each micro-batch merges its trades into the version before it and publishes the result as a
    version of its own in one step. A batch repeated after a failure finds its version there and
    changes nothing. Only symbols are rewritten, never trades.
    """
    written: list[str] = []

    def update(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        lines = board_lines(batch)
        if number:
            lines = lines.unionByName(read_layer(spark, f"{board.table}/{VERSION}={number - 1}", BOARD_SCHEMA))
        made, version = run_folder(spark, "board"), f"{board.table}/{VERSION}={number}"
        merge_lines(lines).select(*BOARD_SCHEMA.fieldNames()).coalesce(1).write.parquet(made)
        if publish_folder(spark, made, version):
            written.append(version)
        while len(written) > KEPT_VERSIONS:
            remove_folder(spark, written.pop(0))

    writer = trades.writeStream.foreachBatch(update).option("checkpointLocation", board.checkpoint)
    return _trigger(writer.queryName("price-board"), processing_time).start()
