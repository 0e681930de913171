"""Streaming behaviour on small scripted deliveries: emission, lateness, restart, routing.

Event times are seconds after 2025-06-02T00:00:00Z; every trade is made up for the test.
Each delivery is one file, picked up as one micro-batch.
"""

import datetime as dt
import os

from tradelake.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from tradelake.sources.tables import read_layer, stream_layer
from tradelake.streaming import hops
from tradelake.streaming.dedup import dedup_trades
from tradelake.streaming.layout import Layer

BASE = dt.datetime(2025, 6, 2)


def trade(sec, symbol="ABC", price=10.0, volume=1, trade_id=None, ingest=None):
    t = BASE + dt.timedelta(seconds=sec)
    return (trade_id or f"t{sec}", symbol, price, volume, t, ingest or t)


class Deliveries:
    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.landing = os.path.join(root, "landing")
        self.gold = Layer.under(root, "gold")

    def deliver(self, rows):
        self.spark.createDataFrame(rows, SILVER_SCHEMA).coalesce(1).write.mode("append").parquet(self.landing)

    def run_gold(self, size="30 seconds", delay="30 seconds"):
        source = stream_layer(self.spark, self.landing, SILVER_SCHEMA, max_files_per_trigger=1)
        return hops.drain(hops.start_gold(self.spark, source, self.gold, size, delay))

    def windows(self):
        if not os.path.exists(self.gold.table):
            return []
        rows = read_layer(self.spark, self.gold.table, GOLD_SCHEMA).collect()
        return sorted((int((r["window_start"] - BASE).total_seconds()), r["total_volume"]) for r in rows)


def volumes(*windows):
    # Each trade has volume 1, so a window's volume is its trade count.
    return sorted((start, n) for start, n in windows)


def test_window_just_open(spark, workdir):
    d = Deliveries(spark, workdir)
    d.deliver([trade(5), trade(59)])
    d.run_gold()
    assert d.windows() == []


def test_window_closed_at_equality(spark, workdir):
    d = Deliveries(spark, workdir)
    d.deliver([trade(5), trade(60)])
    d.run_gold()
    assert d.windows() == volumes((0, 1))


def test_late_rows_restart_after_each_delivery(spark, workdir):
    d = Deliveries(spark, workdir)
    dropped = 0
    for batch in ([5, 29, 30, 70], [10], [15, 35], [120], [200]):
        d.deliver([trade(s) for s in batch])
        dropped += d.run_gold().late_rows_dropped
    # 10 and 15 arrive after their window closed; 35 is behind the watermark but its
    # window is still open.
    assert d.windows() == volumes((0, 2), (30, 2), (60, 1), (120, 1))
    assert dropped == 2
    d.run_gold()
    assert d.windows() == volumes((0, 2), (30, 2), (60, 1), (120, 1))


def test_far_future_event_closes_every_window(spark, workdir):
    d = Deliveries(spark, workdir)
    for batch in ([5, 86400], [6], [40, 70]):
        d.deliver([trade(s) for s in batch])
        d.run_gold()
    assert d.windows() == volumes((0, 1))


def test_guard_keeps_windows_open_after_a_bad_clock(spark, workdir):
    d = Deliveries(spark, workdir)
    quarantine = Layer.under(workdir, "future")
    rows = [[trade(5), trade(86400, ingest=BASE + dt.timedelta(seconds=6))], [trade(6)], [trade(40), trade(70)]]
    for batch in rows:
        d.deliver(batch)
        hops.drain_guarded_gold(spark, d.landing, d.gold, quarantine)
    assert d.windows() == volumes((0, 2))
    assert read_layer(spark, quarantine.table, SILVER_SCHEMA).count() == 1


def test_null_time_and_null_symbol(spark, workdir):
    d = Deliveries(spark, workdir)
    rows = [trade(1, symbol=None), trade(2, symbol=None), trade(3), trade(100)]
    rows.append(("n", "ABC", 5.0, 1, None, BASE))
    d.deliver(rows)
    d.run_gold()
    got = read_layer(spark, d.gold.table, GOLD_SCHEMA).collect()
    assert sorted(((r["symbol"] or "<null>"), r["total_volume"]) for r in got) == [("<null>", 2), ("ABC", 1)]


def test_dedup_stream_keeps_one_per_id_and_all_null_ids(spark, workdir):
    landing = os.path.join(workdir, "landing")
    rows = [trade(1, trade_id="a"), trade(2, trade_id="a"), trade(3, trade_id="b")]
    rows += [(None, "ABC", 1.0, 1, BASE, BASE)] * 3
    spark.createDataFrame(rows, SILVER_SCHEMA).write.parquet(landing)
    out = Layer.under(workdir, "dedup")
    source = stream_layer(spark, landing, SILVER_SCHEMA)
    hops.drain(hops.write_file_stream(dedup_trades(source), out))
    ids = sorted((r[0] or "<null>") for r in read_layer(spark, out.table, SILVER_SCHEMA).select("trade_id").collect())
    assert ids == ["<null>", "<null>", "<null>", "a", "b"]


def test_dedup_stream_across_batches(spark, workdir):
    landing = os.path.join(workdir, "landing")
    out = Layer.under(workdir, "dedup")
    for batch in ([trade(1, trade_id="a")], [trade(2, trade_id="a"), trade(3, trade_id="c")]):
        spark.createDataFrame(batch, SILVER_SCHEMA).write.mode("append").parquet(landing)
        source = stream_layer(spark, landing, SILVER_SCHEMA)
        hops.drain(hops.write_file_stream(dedup_trades(source), out))
    ids = sorted(r[0] for r in read_layer(spark, out.table, SILVER_SCHEMA).select("trade_id").collect())
    assert ids == ["a", "c"]


def test_live_chain_processes_files_as_they_land(spark, workdir):
    from tradelake.schemas import MESSAGE_SCHEMA

    topic = os.path.join(workdir, "topic")
    os.makedirs(topic)
    messages = stream_layer(spark, topic, MESSAGE_SCHEMA)
    queries = hops.start_chain(spark, messages, f"{workdir}/lake", processing_time="1 second")
    try:
        # Made-up broker records: two trades 40 s apart, so the first window closes.
        rows = []
        for offset, sec in enumerate((5, 100)):
            payload = '{"trade_id": "t%d", "symbol": "ABC", "price": 2.0, "volume": 3, "timestamp": "2025-06-02T00:%02d:%02d"}' % (
                offset, sec // 60, sec % 60)
            rows.append((None, payload.encode(), "market.trades.v1", 0, offset, BASE, 0))
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(topic)
        for q in queries:
            q.processAllAvailable()
        for q in queries:
            q.processAllAvailable()
        gold = read_layer(spark, f"{workdir}/lake/gold", GOLD_SCHEMA).collect()
        assert [(r["symbol"], r["total_volume"]) for r in gold] == [("ABC", 3)]
    finally:
        for q in queries:
            q.stop()


def test_gold_output_files_are_capped(spark, workdir):
    d = Deliveries(spark, workdir)
    d.deliver([trade(s, symbol=f"S{s % 7}") for s in range(0, 600, 3)])
    source = stream_layer(spark, d.landing, SILVER_SCHEMA)
    hops.run_bounded(spark, lambda: hops.start_gold(spark, source, d.gold, state_partitions=8, output_files=1))
    files = [f for f in os.listdir(d.gold.table) if f.endswith(".parquet")]
    assert len(files) <= 2
    assert read_layer(spark, d.gold.table, GOLD_SCHEMA).count() > 0


def _forget_last_commit(checkpoint):
    # Simulates a crash after the batch's output was written but before Spark recorded the
    # batch as committed; the folder was created by this test.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return last


def test_replayed_batch_is_not_written_twice_by_the_file_sink(spark, workdir):
    d = Deliveries(spark, workdir)
    d.deliver([trade(s) for s in range(0, 300, 7)])
    source = stream_layer(spark, d.landing, SILVER_SCHEMA)
    out = Layer.under(workdir, "copy")
    hops.run_bounded(spark, lambda: hops.write_file_stream(source, out))
    before = read_layer(spark, out.table, SILVER_SCHEMA).count()
    _forget_last_commit(out.checkpoint)
    hops.run_bounded(spark, lambda: hops.write_file_stream(stream_layer(spark, d.landing, SILVER_SCHEMA), out))
    assert read_layer(spark, out.table, SILVER_SCHEMA).count() == before == 43


def test_compacting_a_streamed_layer_keeps_every_row(spark, workdir):
    from tradelake.sources.tables import compact_layer

    d = Deliveries(spark, workdir)
    out = Layer.under(workdir, "copy")
    for batch in range(4):
        d.deliver([trade(batch * 100 + s) for s in range(0, 100, 9)])
        source = stream_layer(spark, d.landing, SILVER_SCHEMA)
        hops.run_bounded(spark, lambda: hops.write_file_stream(source, out))
    before = read_layer(spark, out.table, SILVER_SCHEMA)
    compacted = compact_layer(spark, out.table, f"{workdir}/compacted", SILVER_SCHEMA)
    files = [f for f in os.listdir(f"{workdir}/compacted") if f.endswith(".parquet")]
    assert len(files) == 1
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, before.collect()))
    assert compacted.count() == 48


def test_dedup_stream_with_a_horizon(spark, workdir):
    landing = os.path.join(workdir, "landing")
    out = Layer.under(workdir, "dedup")
    rows = [trade(1, trade_id="a"), trade(2, trade_id="a"), trade(3, trade_id="b")]
    rows += [(None, "ABC", 1.0, 1, BASE, BASE)] * 2
    spark.createDataFrame(rows, SILVER_SCHEMA).write.parquet(landing)
    source = stream_layer(spark, landing, SILVER_SCHEMA)
    hops.run_bounded(spark, lambda: hops.write_file_stream(dedup_trades(source, horizon="1 hour"), out))
    ids = sorted((r[0] or "<null>") for r in read_layer(spark, out.table, SILVER_SCHEMA).select("trade_id").collect())
    assert ids == ["<null>", "<null>", "a", "b"]
