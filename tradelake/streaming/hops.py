"""The three streaming hops and the helpers that start and drain them."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelake.functions.timecalc import seconds_between
from tradelake.operators.gold import window_metrics, with_window_day
from tradelake.operators.layers import to_bronze, to_silver
from tradelake.schemas import (
    BRONZE_SCHEMA,
    GOLD_DAY_COLUMN,
    INGEST_DAY_COLUMN,
    GOLD_WINDOW,
    SILVER_SCHEMA,
    WATERMARK_DELAY,
)
from tradelake.session import session_conf
from tradelake.sources.tables import ensure_folder, stream_layer
from tradelake.streaming.layout import Layer

log = logging.getLogger(__name__)


def _trigger(writer, processing_time: str | None):
    """Bounded runs drain what is available and stop; live runs fire every interval."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def write_file_stream(
    df: DataFrame,
    layer: Layer,
    processing_time: str | None = None,
    name: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table through the file sink, checkpointed beside it.

    The sink's commit log makes each micro-batch visible exactly once, also after a restart.
    The table folder is created up front, so readers and downstream hops find it even
    before the first batch lands.
    """
    ensure_folder(df.sparkSession, layer.table)
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", layer.table)
        .option("checkpointLocation", layer.checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, processing_time).start()


@dataclass
class StreamRun:
    """What one bounded run of a query processed."""

    name: str
    batches: int = 0
    input_rows: int = 0
    late_rows_dropped: int = 0
    progress: list = field(default_factory=list, repr=False)

    def batch_rows(self) -> list[tuple]:
        """Per micro-batch: id, input rows, rows emitted from state, rows held in state,
        late rows dropped (counted after partial aggregation), the watermark the batch ran
        under, and its duration in ms.

        In append mode a window leaves the state when it is written, so rows emitted from
        state are the windows the batch wrote.
        """
        rows = []
        for p in self.progress:
            ops = p.get("stateOperators", []) or []
            watermark = (p.get("eventTime", {}) or {}).get("watermark")
            rows.append(
                (
                    int(p.get("batchId")),
                    int(p.get("numInputRows", 0)),
                    sum(int(op.get("numRowsRemoved", 0)) for op in ops),
                    sum(int(op.get("numRowsTotal", 0)) for op in ops),
                    sum(int(op.get("numRowsDroppedByWatermark", 0)) for op in ops),
                    watermark,
                    int((p.get("durationMs", {}) or {}).get("triggerExecution", 0)),
                )
            )
        return rows


    @property
    def watermark(self) -> dt.datetime | None:
        """The watermark under which the run's first micro-batch read its input."""
        times = [(p.get("eventTime", {}) or {}).get("watermark") for p in self.progress]
        return dt.datetime.fromisoformat(times[0]) if times and times[0] else None


# Far shorter than the time in which a query fills its list of recent progress updates.
PROGRESS_POLL_SECONDS = 0.2


def drain(query: StreamingQuery, name: str | None = None) -> StreamRun:
    """Wait for a bounded query to finish and summarise its progress.

    ``late_rows_dropped`` adds up the rows every stateful operator discarded because the
    watermark had already passed their window; an aggregation counts rows after combining
    those of one task, key and window. Progress is read while the query runs, so a run may
    have more micro-batches than a query retains updates; a batch missing in between raises.
    """
    batches: dict[int, dict] = {}
    ended = False
    while not ended:
        ended = bool(query.awaitTermination(PROGRESS_POLL_SECONDS))
        for update in query.recentProgress:
            known = batches.get(update["batchId"])
            if known is None or update["numInputRows"] > known["numInputRows"]:
                batches[update["batchId"]] = update
    if batches and len(batches) <= max(batches) - min(batches):
        raise RuntimeError(f"progress of {query.id} has gaps; its counts would be too low")
    progress = [batches[batch] for batch in sorted(batches)]
    run = StreamRun(name=name or query.name or str(query.id), progress=progress)
    for p in progress:
        if p.get("numInputRows", 0) or p.get("stateOperators"):
            run.batches += 1
        run.input_rows += int(p.get("numInputRows", 0))
        for op in p.get("stateOperators", []):
            run.late_rows_dropped += int(op.get("numRowsDroppedByWatermark", 0))
    log.info(
        "%s: %d batches, %d input rows, %d late rows dropped",
        run.name,
        run.batches,
        run.input_rows,
        run.late_rows_dropped,
    )
    return run


def run_bounded(
    spark: SparkSession, start: Callable[[], StreamingQuery], name: str | None = None
) -> StreamRun:
    """Start a bounded query, wait for it to drain, and summarise every micro-batch."""
    return drain(start(), name)


def _by_ingest_day(df: DataFrame, time_col: str, partition_by_day: bool):
    if not partition_by_day:
        return df, None
    return df.withColumn(INGEST_DAY_COLUMN, F.to_date(time_col)), [INGEST_DAY_COLUMN]


def start_bronze(
    messages: DataFrame,
    bronze: Layer,
    processing_time: str | None = None,
    partition_by_day: bool = False,
) -> StreamingQuery:
    """Hop 1: land every broker record, valid or not, as text plus record time.

    ``partition_by_day`` lays the table out by UTC day of record time; appends then land in
    the current day's folder and readers of a day prune to it.
    """
    landed, partitions = _by_ingest_day(to_bronze(messages), "kafka_ingest_time", partition_by_day)
    return write_file_stream(landed, bronze, processing_time, "bronze", partitions)


def start_silver(
    spark: SparkSession,
    bronze: Layer,
    silver: Layer,
    processing_time: str | None = None,
    partition_by_day: bool = False,
) -> StreamingQuery:
    """Hop 2: follow Bronze under its declared schema, parse, type and cleanse into Silver.

    A bad timestamp becomes null instead of failing the batch, so a poison record cannot
    stop the stream on every restart. ``partition_by_day`` lays Silver out by UTC day of
    record time.
    """
    source = stream_layer(spark, bronze.table, BRONZE_SCHEMA)
    cleansed, partitions = _by_ingest_day(to_silver(source), "ingest_timestamp", partition_by_day)
    return write_file_stream(cleansed, silver, processing_time, "silver", partitions)


def start_gold(
    spark: SparkSession,
    trades: DataFrame | Layer,
    gold: Layer,
    size: str = GOLD_WINDOW,
    delay: str = WATERMARK_DELAY,
    processing_time: str | None = None,
    state_partitions: int | None = None,
    partition_by_day: bool = False,
    output_files: int | None = None,
) -> StreamingQuery:
    """Hop 3: per-symbol window metrics over Silver, each window appended once when closed.

    ``trades`` is a streaming DataFrame of Silver rows or the Silver layer to follow. The
    watermark is the largest event time seen minus ``delay``; a window is written when the
    watermark reaches its end and its state is then freed, and later rows for it are
    dropped. ``state_partitions`` fixes the number of state partitions, which is stored in
    the checkpoint at the first run and cannot change afterwards. ``partition_by_day`` lays
    the table out by UTC day of ``window_start`` so daily reads prune to one folder.
    ``output_files`` caps the files each micro-batch writes: the windows closed per batch
    are few, and without it every state partition writes its own small file.
    """
    if isinstance(trades, Layer):
        trades = stream_layer(spark, trades.table, SILVER_SCHEMA)
    metrics = window_metrics(trades, size, watermark_delay=delay)
    partitions = None
    if partition_by_day:
        metrics, partitions = with_window_day(metrics), [GOLD_DAY_COLUMN]
    if output_files:
        # A shuffle of the closed windows; coalescing would also shrink the state's stage.
        metrics = metrics.repartition(output_files)
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}
    with session_conf(spark, settings):
        return write_file_stream(metrics, gold, processing_time, "gold", partitions)


def drain_chain(
    spark: SparkSession,
    messages: DataFrame,
    bronze: Layer,
    silver: Layer,
    gold: Layer,
    size: str = GOLD_WINDOW,
    delay: str = WATERMARK_DELAY,
    partition_by_day: bool = False,
) -> list[StreamRun]:
    """Run the three hops as bounded jobs, upstream first, each drained before the next.

    A file source fails on a missing directory, so each hop starts only once the table it
    follows holds committed data. ``partition_by_day`` lays out Bronze and Silver by record
    day and Gold by window day.
    """
    by_day = partition_by_day
    return [
        run_bounded(spark, lambda: start_bronze(messages, bronze, partition_by_day=by_day), "bronze"),
        run_bounded(spark, lambda: start_silver(spark, bronze, silver, partition_by_day=by_day), "silver"),
        run_bounded(
            spark, lambda: start_gold(spark, silver, gold, size, delay, partition_by_day=by_day), "gold"
        ),
    ]


def start_chain(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    processing_time: str = "30 seconds",
    size: str = GOLD_WINDOW,
    delay: str = WATERMARK_DELAY,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the three hops as live queries under one root, each firing every interval.

    The Bronze and Silver folders are created first, so downstream hops can follow them
    before the first file lands. Wait on the result with
    ``spark.streams.awaitAnyTermination()``; a failed hop surfaces there.
    """
    bronze, silver, gold = (Layer.under(root, n) for n in ("bronze", "silver", "gold"))
    for layer in (bronze, silver):
        ensure_folder(spark, layer.table)
    return [
        start_bronze(messages, bronze, processing_time),
        start_silver(spark, bronze, silver, processing_time),
        start_gold(spark, silver, gold, size, delay, processing_time, state_partitions),
    ]


def future_dated_filter(trades: DataFrame, tolerance_s: float) -> tuple[DataFrame, DataFrame]:
    """Split trades into (accepted, future-dated): event time more than ``tolerance_s`` after
    record time. Rows with a null event time are accepted; windowing ignores them anyway."""
    ahead = F.coalesce(
        seconds_between(F.col("trade_timestamp"), F.col("ingest_timestamp")) > tolerance_s,
        F.lit(False),
    )
    return trades.where(~ahead), trades.where(ahead)


def drain_guarded_gold(
    spark: SparkSession,
    silver_table: str,
    gold: Layer,
    quarantine: Layer,
    tolerance_s: float = 60.0,
    size: str = GOLD_WINDOW,
    delay: str = WATERMARK_DELAY,
) -> list[StreamRun]:
    """Gold over Silver after removing future-dated trades, which go to a quarantine table.

    The watermark is global: one event time stamped years ahead would close every open
    window and make all later trades late. Trades stamped more than ``tolerance_s`` after
    they reached the broker are therefore written aside before aggregation.
    """
    source = stream_layer(spark, silver_table, SILVER_SCHEMA)
    accepted, ahead = future_dated_filter(source, tolerance_s)
    return [
        run_bounded(spark, lambda: write_file_stream(ahead, quarantine, name="future-dated"), "future-dated"),
        run_bounded(spark, lambda: start_gold(spark, accepted, gold, size, delay), "gold"),
    ]
