"""A quality gate between Silver and Gold that stops the stream at a bad delivery.

The gate counts broken rules over each micro-batch before it lets a row through. When a rule
fails too often, the whole batch is quarantined and the run stops; the next start goes on
behind it. Otherwise only the rows that break a rule are quarantined.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradelake.operators.quality import (
    GATE_ROW_RULES,
    QualityGateError,
    passes_row_rules,
    row_rule_summary,
    rules_over_threshold,
)
from tradelake.schemas import SILVER_SCHEMA
from tradelake.session import run_folder
from tradelake.sources.tables import ensure_folder, folder_exists, publish_folder, stream_layer
from tradelake.streaming.hops import _trigger, run_bounded, start_bronze, start_gold, start_silver
from tradelake.streaming.layout import Layer

log = logging.getLogger(__name__)

MAX_FAILED_SHARE = 0.05


@dataclass(frozen=True)
class Gate:
    """Tables of a gate, each with one folder per micro-batch, and its checkpoint.

    ``passed`` and ``quarantine`` have the columns of Silver and together hold each of its rows
    once. ``counts`` has ``rule``, ``checked``, ``failed`` and ``passed`` for each batch.
    """

    passed: str
    quarantine: str
    counts: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "Gate":
        return cls(*(f"{root.rstrip('/')}/{name}" for name in ("passed", "quarantine", "rule_counts", "checkpoints/gate")))


def start_gate(
    trades: DataFrame,
    gate: Gate,
    max_failed_share: float = MAX_FAILED_SHARE,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Let trades through the gate, one decision per micro-batch.

    A batch's folders appear in one step each, its counts last. A batch repeated after a stop
    or failure finds them and adds nothing, so followers of ``passed`` read every row once.
    """
    for table in (gate.passed, gate.quarantine, gate.counts):
        ensure_folder(trades.sparkSession, table)

    def judge(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession

        def publish(rows: DataFrame, table: str) -> None:
            made = run_folder(spark, "gate-batch")
            rows.write.parquet(made)
            publish_folder(spark, made, f"{table}/batch={number}")

        if folder_exists(spark, f"{gate.counts}/batch={number}"):
            return
        batch.persist()
        try:
            counts = row_rule_summary(batch, GATE_ROW_RULES).collect()
            broken = rules_over_threshold(counts, max_failed_share)
            if broken:
                publish(batch, gate.quarantine)
            else:
                publish(batch.where(passes_row_rules()), gate.passed)
                publish(batch.where(~passes_row_rules()), gate.quarantine)
            publish(spark.createDataFrame(counts), gate.counts)
        finally:
            batch.unpersist()
        if broken:
            raise QualityGateError(f"batch {number} is quarantined, as these rules fail too often: {', '.join(broken)}")

    writer = trades.writeStream.foreachBatch(judge).option("checkpointLocation", gate.checkpoint)
    return _trigger(writer.queryName("quality-gate"), processing_time).start()


def drain_gated_chain(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    max_failed_share: float = MAX_FAILED_SHARE,
) -> bool:
    """Run raw records through Bronze, Silver and the gate into Gold; return whether the gate held.

    After a delivery that the gate stops, nothing of it reaches Gold, and the next call goes on
    with what has arrived since.
    """
    bronze, silver, gold = (Layer.under(root, name) for name in ("bronze", "silver", "gold"))
    gate = Gate.under(root)
    run_bounded(spark, lambda: start_bronze(messages, bronze), "bronze")
    run_bounded(spark, lambda: start_silver(spark, bronze, silver), "silver")
    try:
        trades = stream_layer(spark, silver.table, SILVER_SCHEMA)
        run_bounded(spark, lambda: start_gate(trades, gate, max_failed_share), "gate")
    except StreamingQueryException as stop:
        if QualityGateError.__name__ not in str(stop):
            raise
        log.warning("the quality gate stopped the run: %s", str(stop).splitlines()[0])
        return False
    run_bounded(spark, lambda: start_gold(spark, stream_layer(spark, gate.passed, SILVER_SCHEMA), gold), "gold")
    return True
