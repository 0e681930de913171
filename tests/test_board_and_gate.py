"""The live price board and the quality gate, on their laws and against plain computations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tradelake.schemas import GOLD_SCHEMA, MESSAGE_SCHEMA, SILVER_SCHEMA
from tradelake.sources.tables import read_layer, stream_layer
from tradelake.streaming import board, gate, hops
from tradelake.streaming.layout import Layer

NOON = dt.datetime(2025, 6, 3, 12, tzinfo=dt.timezone.utc)


def test_board_does_not_depend_on_order_or_batches(spark, odd, workdir):
    trades = spark.read.parquet(f"{odd}/trades.parquet")
    whole = sorted(map(str, board.merge_lines(board.board_lines(trades)).select(*board.BOARD_SCHEMA.fieldNames()).collect()))
    landing, layer = f"{workdir}/landing", Layer.under(workdir, "board")
    for part in (2, 0, 4, 1, 3):
        trades.where(F.pmod(F.xxhash64("trade_id", "price"), F.lit(5)) == part).write.mode("append").parquet(landing)
        source = stream_layer(spark, landing, SILVER_SCHEMA)
        hops.run_bounded(spark, lambda source=source: board.start_board(source, layer), "board")
    assert sorted(map(str, board.read_board(spark, layer.table).collect())) == whole
    hops.run_bounded(spark, lambda: board.start_board(source, layer), "board")
    assert sorted(map(str, board.read_board(spark, layer.table).collect())) == whole


def deliver(spark, landing, hour, prices):
    """Made-up trade records, one a minute; a null price key stands for a missing volume."""
    rows = []
    for i, price in enumerate(prices):
        at = NOON + dt.timedelta(hours=hour, minutes=i)
        volume = "" if price is None else ', "volume": 5'
        text = f'{{"trade_id": "t{hour}-{i}", "symbol": "AB", "price": {price or 1.0}{volume}, "timestamp": "{at:%Y-%m-%dT%H:%M:%S}"}}'
        rows.append((None, text.encode(), "market.trades.v1", 0, hour * 100 + i, at, 0))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_gate_keeps_a_bad_delivery_out_and_goes_on(spark, workdir):
    landing, tables = f"{workdir}/landing", gate.Gate.under(workdir)
    held = []
    for hour, prices in enumerate([[1.0] * 30, [2.0] * 20 + [None] * 10, [3.0] * 39 + [None], [4.0]]):
        deliver(spark, landing, hour, prices)
        held.append(gate.drain_gated_chain(spark, stream_layer(spark, landing, MESSAGE_SCHEMA), workdir))
    assert held == [True, False, True, True]
    gold = read_layer(spark, f"{workdir}/gold", GOLD_SCHEMA).collect()
    assert {r["moving_avg_price"] for r in gold} == {1.0, 3.0}
    assert len({(r["window_start"], r["symbol"]) for r in gold}) == len(gold) == 69
    passed, quarantined = (read_layer(spark, t, SILVER_SCHEMA) for t in (tables.passed, tables.quarantine))
    silver = read_layer(spark, f"{workdir}/silver", SILVER_SCHEMA)
    assert passed.unionByName(quarantined).exceptAll(silver).count() == 0
    assert (passed.count(), quarantined.count(), silver.count()) == (70, 31, 101)
    assert gate.drain_gated_chain(spark, stream_layer(spark, landing, MESSAGE_SCHEMA), workdir)
    assert read_layer(spark, f"{workdir}/gold", GOLD_SCHEMA).count() == len(gold)
