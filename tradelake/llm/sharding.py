"""Reproducible shuffling of a table into shards of equal row counts.

Rows are numbered from 0, by their keys or by their order in the table's files. A Feistel network
permutes those numbers: a row's new number gives its shard (the remainder) and its slot in the
shard (the quotient). The same table, shard count and seed always give the same places, and
``place`` computes them for any row number without the table.

Shard sizes differ by at most one row and slots have no gaps. Rows that agree in every key
are interchangeable and take neighbouring numbers; null keys are keys like any other. Fewer
rows than shards leave shards empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tradelake.operators.joins import join_small

ROUNDS = 6

# Rows are numbered within buckets, whose offsets are then added. There are at most MAX_BUCKETS,
# so the table of offsets stays below about 1 MB; more rows make larger buckets.
BUCKET_ROWS = 100
MAX_BUCKETS = 65_536

# Numbers beyond the last row are permuted again. They are fewer than one in the square root of
# the row count, so this many walks are enough but for a chance of about 1 in 10^16.
MAX_WALKS = 16

# Rows of one file of a written shard: about 100 MB of documents.
FILE_ROWS = 20_000


def _feistel(number: Column, high: int, low: int, seed: int) -> Column:
    """A permutation of the numbers below ``high * low``.

    The number is cut in two digits with bases ``high`` and ``low``. Each round adds a hash of
    one digit to the other, which can be undone, and swaps them.
    """
    start = F.struct(
        F.floor(number / low).cast("long").alias("left"),
        (number % low).alias("right"),
        F.lit(high).cast("long").alias("base"),
        F.lit(low).cast("long").alias("other"),
    )

    def turn(state: Column, at: Column) -> Column:
        shift = F.pmod(F.xxhash64(state["right"], at, F.lit(seed)), state["base"])
        return F.struct(
            state["right"].alias("left"),
            ((state["left"] + shift) % state["base"]).alias("right"),
            state["other"].alias("base"),
            state["base"].alias("other"),
        )

    rounds = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(rounds, start, turn, lambda s: s["left"] * low + s["right"])


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """The place of row ``number`` among ``rows`` rows after the shuffle."""
    high = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    low = max(1, -(-rows // high))
    inside = F.lit(rows).cast("long")
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_WALKS)),
        _feistel(number, high, low, seed),
        lambda at, _: F.when(at < inside, at).otherwise(_feistel(at, high, low, seed)),
    )
    return F.when(walked < inside, walked).otherwise(
        F.raise_error(F.lit("a row number did not return into range; shuffle with another seed")).cast("long")
    )


def place(number: Column, rows: int, shards: int, seed: int = 0) -> tuple[Column, Column]:
    """Shard and slot of row ``number``."""
    at = permuted(number, rows, seed)
    return (at % shards).cast("int"), F.floor(at / shards).cast("long")


def numbered(rows: DataFrame, keys: list[str], total: int, name: str = "row_number") -> DataFrame:
    """``rows`` plus a column ``name``, from 0 without gaps, decided by ``keys``.

    Rows are dealt into buckets by a hash of their keys and numbered inside each, so no task
    holds more than a bucket. A bucket's offset is the number of rows in the ones before it.
    """
    buckets = min(MAX_BUCKETS, max(1, total // BUCKET_ROWS))
    dealt = rows.withColumn("__bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("__bucket")
        .count()
        .select("__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    )
    within = Window.partitionBy("__bucket").orderBy(*keys)
    return (
        dealt.withColumn("__within", F.row_number().over(within))
        .join(F.broadcast(offsets), "__bucket")
        .withColumn(name, F.col("__offset") + F.col("__within") - 1)
        .drop("__bucket", "__within", "__offset")
    )


def numbered_in_files(rows: DataFrame, name: str = "row_number") -> DataFrame:
    """``rows`` plus a column ``name``, from 0 without gaps, in the order of the files they are read from.

    ``rows`` must be all rows of a Parquet table, with any of its columns. Only one number per
    file is gathered and no row moves, so this suits tables of long texts. The numbers depend on
    the files alone, not on how a run splits them.
    """
    places = rows.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__index"))
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    files = places.groupBy("__file").count()
    offsets = files.select("__file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    number = F.col("__offset") + F.col("__index")
    return join_small(places, offsets, ["__file"], "inner").select(*rows.columns, number.alias(name))


def assign_shards(rows: DataFrame, keys: list[str] | None, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` plus ``shard`` and ``slot``, which replace columns of those names.

    Places depend on ``keys`` or, without keys, on the rows' order in their files.
    """
    total = rows.count()
    shard, slot = place(F.col("__number"), total, shards, seed)
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    known = numbered(rows, keys, total, "__number") if keys else numbered_in_files(rows, "__number")
    placed = known.withColumn("__place", F.struct(shard.alias("shard"), slot.alias("slot")))
    return placed.select(*own, "__place.shard", "__place.slot")


def write_shards(
    rows: DataFrame, keys: list[str] | None, shards: int, path: str, seed: int = 0, file_rows: int = FILE_ROWS
) -> None:
    """Write one folder per shard. Its files hold ``file_rows`` rows each, in slot order.

    Every file is a task of its own, so a shard may be larger than a task can hold.
    """
    files = max(1, -(-rows.count() // (shards * file_rows)))
    file = F.col("shard") * files + F.least(F.floor(F.col("slot") / file_rows), F.lit(files - 1))
    placed = assign_shards(rows, keys, shards, seed)
    by_file = placed.repartitionById(shards * files, file.cast("int"))
    by_file.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all shards, in the columns of ``schema`` plus ``shard`` and ``slot``."""
    own = [field for field in schema.fields if field.name not in ("shard", "slot")]
    places = [StructField("slot", LongType()), StructField("shard", IntegerType())]
    return spark.read.schema(StructType(own + places)).parquet(path)
