"""Work that returns after the fact: repairs, recovered records, replays and updates.

All trades and payloads here are made up for the tests, some of them malformed on purpose.
"""

import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import diff_rows
from tradelake.operators.history import fill_gaps, screen_by_last_window, with_previous
from tradelake.operators.outliers import updated_baseline
from tradelake.operators.repair import late_trades
from tradelake.schemas import GOLD_SCHEMA, MESSAGE_SCHEMA, SILVER_SCHEMA
from tradelake.session import use_utc
from tradelake.sources.tables import publish_folder, read_layer, stream_layer
from tradelake.streaming import feed, hops, late
from tradelake.streaming.layout import Layer


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2025, 6, 3, 12, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def trades(spark, rows):
    """Rows of (symbol, price, event second)."""
    return spark.createDataFrame([("t", s, p, 10, t if t is None else at(t), at(0)) for s, p, t in rows], SILVER_SCHEMA)


def test_repair_restates_only_windows_with_late_trades(spark, workdir):
    use_utc(spark)
    gold, landing = Layer.under(workdir, "gold"), f"{workdir}/landing"
    deliveries = [
        [("A", 1.0, 1), ("A", 5.0, 40), (None, 2.0, 1), ("B", 9.0, 200)],
        [("A", 3.0, 2), ("A", 4.0, 2), (None, 4.0, 3), ("C", 7.0, 5), ("B", 8.0, 190), ("B", 1.0, 400), ("A", 1.0, None)],
    ]
    dropped = []
    for name, rows in enumerate(deliveries):
        part = trades(spark, rows)
        part.coalesce(1).write.mode("append").parquet(landing)
        source = stream_layer(spark, landing, SILVER_SCHEMA)
        run = hops.run_bounded(spark, lambda: hops.start_gold(spark, source, gold), "gold")
        dropped.append(late.keep_late_trades(part, run, f"{workdir}/late", str(name)))
    assert dropped == [0, 4]
    everything = trades(spark, sum(deliveries, []))
    places = f"{workdir}/gold", f"{workdir}/late", everything, f"{workdir}/repaired"
    repaired = late.repair_gold(spark, *places).collect()
    expected = {(at(0), "A"): (8 / 3, 3), (at(30), "A"): (5.0, 1), (at(0), None): (3.0, 2), (at(0), "C"): (7.0, 1)}
    found = {(r.window_start.replace(tzinfo=dt.timezone.utc), r.symbol): r for r in repaired}
    assert {k: found[k].moving_avg_price for k in expected} == {k: v[0] for k, v in expected.items()}
    assert {k: r.late_trades for k, r in found.items() if r.late_trades} == {(at(0), "A"): 2, (at(0), None): 1, (at(0), "C"): 1}
    assert not diff_rows(late.repair_gold(spark, *places).collect(), repaired)


def test_late_means_the_window_has_closed(spark):
    use_utc(spark)
    rows = trades(spark, [("A", 1.0, 29.9), ("A", 2.0, 30), ("A", 3.0, None)])
    assert [r.price for r in late_trades(rows, at(30)).collect()] == [1.0]


def test_idle_and_repeated_feeds_publish_nothing_more(spark, workdir):
    trades(spark, [("A", 1.0, 1), ("A", 1.0, 1)]).write.parquet(f"{workdir}/in")

    def run(checkpoint):
        source = stream_layer(spark, f"{workdir}/in", SILVER_SCHEMA)
        hops.run_bounded(spark, lambda: feed.start_feed(source, f"{workdir}/{checkpoint}", f"{workdir}/topic"), "feed")
        return read_layer(spark, f"{workdir}/topic", MESSAGE_SCHEMA)

    first = run("a").collect()
    assert len(first) == len({(r.partition, r.offset) for r in first}) == 2
    assert run("a").count() == 2
    # A lost checkpoint repeats batch 0, as a crash before its commit would.
    assert run("b").count() == 2


def test_published_folders_are_never_replaced(spark, workdir):
    for name in ("one", "two"):
        spark.range(len(name)).write.parquet(f"{workdir}/{name}")
    assert publish_folder(spark, f"{workdir}/one", f"{workdir}/table/x")
    assert not publish_folder(spark, f"{workdir}/two", f"{workdir}/table/x")


def test_numbers_in_text_fields_keep_their_text(spark):
    from tradelake.functions.payload import parse_payload

    cases = {"1.50": "1.50", "1e2": "1e2", "12345678901234567890.10": "12345678901234567890.10", "007": None, '"007"': "007"}
    rows = spark.createDataFrame([(f'{{"symbol": {n} , "price": 2}}', s) for n, s in cases.items()], "raw string, s string")
    assert all(r.found == r.s for r in rows.select("s", parse_payload(F.col("raw"))["symbol"].alias("found")).collect())
    nested = spark.createDataFrame([('{"note": "\\"symbol\\": 1.50,", "symbol": "x"}',)], "raw string")
    assert nested.select(parse_payload(F.col("raw"))["symbol"]).first()[0] == "x"


def test_baseline_updates_in_steps_equal_one_pass(spark):
    history = [("A", float(p), t) for t, p in enumerate([5, 7, 6, 9, 100, 8, 2])] + [("B", 4.0, 3), ("N", float("nan"), 4)]
    rows = spark.createDataFrame([("t", s, p, 1, at(t), at(t)) for s, p, t in history], SILVER_SCHEMA)
    empty = spark.createDataFrame([], "symbol string, mean_price double, stddev_price double, trade_count long, computed_at timestamp")
    known = empty
    for until in (0, 2, 6, 6):
        known = updated_baseline(known, rows.where(F.col("ingest_timestamp") <= F.lit(at(until))))
    assert not diff_rows(known.collect(), updated_baseline(empty, rows).collect())
    assert known.where("symbol = 'N'").count() == 0


def test_gaps_are_filled_across_days(spark):
    use_utc(spark)
    day, nan = 86_400, float("nan")
    gold = [("A", 0, 1.0, 5), ("A", 0, 1.0, 5), ("A", 60, nan, None), ("A", 3 * day, 2.0, 7), (None, 30, None, 1), (None, 90, 3.0, 1)]
    table = spark.createDataFrame([(at(t), at(t + 30), s, p, v) for s, t, p, v in gold], GOLD_SCHEMA)
    filled = fill_gaps(table)
    for symbol, last in (("A", 3 * day), (None, 90)):
        own = filled.where(F.col("symbol").eqNullSafe(F.lit(symbol))).orderBy("window_start").collect()
        starts = [r.window_start.replace(tzinfo=dt.timezone.utc) for r in own]
        first = 0 if symbol else 30
        assert starts == [at(t) for t in range(first, last + 1, 30)]
        assert sum(not r.is_filled for r in own) == (3 if symbol else 2)
        assert [r.last_price for r in own[:-1]] == [1.0 if symbol else None] * (len(own) - 1)
        assert own[-1].last_price == (2.0 if symbol else 3.0)


def test_screening_takes_the_latest_window_closed_before_each_trade(spark):
    use_utc(spark)
    gold = [("A", 0, 10.0, 5), ("A", 0, 99.0, None), ("A", 7200, 50.0, 5)]
    windows = spark.createDataFrame([(at(t), at(t + 30), s, p, v) for s, t, p, v in gold], GOLD_SCHEMA)
    baselines = spark.createDataFrame([("A", 1.0)], "symbol string, stddev_price double")
    asked = [("A", 20.0, 29), ("A", 20.0, 30), ("A", 12.0, 7229), ("A", 12.0, 90_000), ("A", 1.0, None), (None, 1.0, 99), ("B", 1.0, 99)]
    found = screen_by_last_window(trades(spark, asked), windows, baselines).collect()
    expected = [(20.0, None, False), (20.0, 10.0, True), (12.0, 10.0, False), (12.0, 50.0, True)] + [(1.0, None, False)] * 3
    assert not diff_rows([(r.price, r.last_window_price, r.is_outlier) for r in found], expected)


def test_a_busy_key_is_split_by_slot(spark):
    rows = spark.range(1000).select(F.lit("A").alias("k"), F.expr("id div 10").alias("slot"), "id", F.expr("if(id % 7 = 0, id, null)").alias("v"))
    found = with_previous(rows, "k", "slot", ["id"], ["v"]).orderBy("id").collect()
    assert [r.prev_v for r in found] == [None] + [(i - 1) // 7 * 7 for i in range(1, 1000)]
