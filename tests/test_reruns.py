"""Jobs that run again, runs with many micro-batches, and strict payload reading.

Payloads and the failing write in this file are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from tradelake.functions import event_time, parse_payload, payload_keys
from tradelake.plans import quality
from tradelake.schemas import SILVER_SCHEMA
from tradelake.sources.tables import compact_layer, read_table
from tradelake.streaming import Layer, hops


@pytest.mark.parametrize(
    "job,table", [(quality.gold_after_quarantine, "quarantine"), (quality.quality_gate_enforce, "rejected")]
)
def test_a_second_run_leaves_the_tables_of_one(spark, sf001, workdir, job, table):
    counts = []
    for _ in range(2):
        job(spark, sf001, root=workdir)
        counts.append(spark.read.parquet(f"{workdir}/{table}").count())
    assert counts[0] == counts[1] > 0


def test_runs_longer_than_the_retained_progress_count_every_row(spark, sf001, workdir):
    trades = read_table(spark, sf001, "trades").limit(600)
    trades.repartition(12).write.parquet(f"{workdir}/in")
    source = spark.readStream.schema(SILVER_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/in")
    key = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(key, "3")
    try:
        run = hops.run_bounded(spark, lambda: hops.write_file_stream(source, Layer.under(workdir, "out")))
    finally:
        spark.conf.unset(key)
    assert (run.batches, run.input_rows) == (12, 600)


def test_compacted_files_follow_the_size_of_the_layer(spark, sf001, workdir):
    read_table(spark, sf001, "trades").repartition(30).write.parquet(f"{workdir}/small")
    key, least = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(least, "1k")
    files = []
    for size in ("64m", "64k"):
        spark.conf.set(key, size)
        copy = compact_layer(spark, f"{workdir}/small", f"{workdir}/{size}", SILVER_SCHEMA)
        assert copy.count() == read_table(spark, sf001, "trades").count()
        files.append(len(copy.inputFiles()))
    spark.conf.unset(key)
    spark.conf.unset(least)
    assert files[0] == 1 < files[1]


def test_payload_reading_is_strict_where_json_and_iso_8601_are(spark):
    rows = [("{'price': 5}",), ('{"x: NaN": 1, "price": [NaN]} tail',), ('{"price": 5, "a": {"b": 1}}',), ("[1]",)]
    raw = spark.createDataFrame(rows, "raw string")
    got = raw.select(parse_payload(F.col("raw"))["price"], payload_keys(F.col("raw"))).collect()
    assert [r[0] for r in got] == [None, None, 5.0, None]
    assert [r[1] for r in got] == [None, ["x: NaN", "price"], ["price", "a"], None]
    bad = ["2025-06-02T10:00:00 Europe/Paris", "2025-6-2", "2025-06-02T1:2:3", "10:00:00", "2025-13-01"]
    good = ["2025-06-02", "2025-06-02 10:00:00.5", "2025-06-02T10:00:00Z", "2025-06-02T10:00:00+02:00"]
    times = spark.createDataFrame([(t,) for t in bad + good], "t string").select(event_time(F.col("t"))).collect()
    assert [r[0] is not None for r in times] == [False] * len(bad) + [True] * len(good)
