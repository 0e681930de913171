import glob
import math
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from tradelake.llm import sharding
from tradelake.session import session_conf

TEXTS = [None, "", "same", "same", "é漢😀", "x" * 50_000, *(f"text {i}" for i in range(94))]


def plain_place(number, rows, seed):
    """The shuffled place of a row number, computed without Spark."""
    high = math.isqrt(max(rows - 1, 0)) + 1
    low = -(-rows // high)
    while True:
        left, right, base, other = number // low, number % low, high, low
        for turn in range(1, sharding.ROUNDS + 1):
            key = 42
            for form, value in (("<q", right), ("<i", turn), ("<i", seed)):
                key = xxhash.xxh64(struct.pack(form, value), seed=key).intdigest()
            signed = key - 2**64 if key >= 2**63 else key
            left, right, base, other = right, (left + signed % base) % base, other, base
        number = left * low + right
        if number < rows:
            return number


@pytest.mark.parametrize(("rows", "seed"), [(1, 0), (2, 5), (97, 0), (1000, 3)])
def test_places_equal_a_plain_computation(spark, rows, seed):
    found = spark.range(rows).select("id", sharding.permuted(F.col("id"), rows, seed).alias("place")).collect()
    assert {r["id"]: r["place"] for r in found} == {n: plain_place(n, rows, seed) for n in range(rows)}


def test_written_shards_hold_every_text_in_slot_order(spark, workdir):
    docs = spark.createDataFrame([(i // 2, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, slot string")
    path = f"{workdir}/shards"
    sharding.write_shards(docs, ["doc_id", "text"], 3, path, file_rows=10)
    back = sharding.read_shards(spark, path, docs.schema)
    rows = back.collect()
    assert sorted((r["doc_id"], r["text"] or "", r["text"] is None) for r in rows) == sorted(
        (i // 2, t or "", t is None) for i, t in enumerate(TEXTS)
    )
    assert sorted(r["slot"] * 3 + r["shard"] for r in rows) == list(range(len(TEXTS)))
    for shard in range(3):
        files = glob.glob(f"{path}/shard={shard}/*.parquet")
        slots = sorted([r["slot"] for r in spark.read.parquet(f).collect()] for f in files)
        assert len(files) == 4 and [s for part in slots for s in part] == list(range(sum(map(len, slots))))


def test_rows_of_files_are_numbered_however_they_are_split(spark, workdir):
    table = f"{workdir}/table"
    spark.range(500).withColumn("text", F.repeat(F.lit("x"), F.col("id").cast("int"))).repartition(7).write.parquet(table)
    rows = spark.read.parquet(table).select("id", "text")
    numbers = {r["id"]: r["row_number"] for r in sharding.numbered_in_files(rows).collect()}
    assert sorted(numbers.values()) == list(range(500))
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        again = spark.read.parquet(table).select("id", "text")
        assert {r["id"]: r["row_number"] for r in sharding.numbered_in_files(again).collect()} == numbers
        placed = sharding.assign_shards(again, None, 4).collect()
    assert sorted(r["slot"] * 4 + r["shard"] for r in placed) == list(range(500))


def test_no_rows_leave_no_shards(spark, workdir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    sharding.write_shards(docs, ["doc_id"], 4, f"{workdir}/none")
    assert sharding.read_shards(spark, f"{workdir}/none", docs.schema).count() == 0
