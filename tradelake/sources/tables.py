"""Parquet tables and layer directories, read in batch or followed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.schemas import DEFAULT_TOPIC, MESSAGE_SCHEMA
from tradelake.session import session_conf

# Table of raw broker records: the columns a streaming reader of the broker gets.
MESSAGES_TABLE = "trade_messages"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<data_dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch read of a layer directory under its declared schema.

    A directory written by a streaming file sink is read through the sink's commit log, so
    files of an unfinished batch are never seen. Read by directory, never by glob. Only the
    declared columns are returned: partition folders of a layer laid out by day add their
    column unless the schema names it.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_layer_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """``read_layer`` plus the path and modification (commit) time of each row's file."""
    return spark.read.schema(schema).parquet(path).select(
        *schema.fieldNames(),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_commit_time"),
    )


def write_layer(
    df: DataFrame,
    path: str,
    mode: str = "append",
    partition_by: list[str] | None = None,
    dynamic_overwrite: bool = False,
) -> None:
    """Batch write of a layer directory as Parquet.

    ``dynamic_overwrite`` replaces only the partitions present in ``df`` and leaves the
    others untouched.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist, so a file stream can follow it before data lands."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hpath)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``, in whatever store it names."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def publish_folder(spark: SparkSession, made: str, path: str) -> bool:
    """Move a finished folder to ``path`` in one step, unless something is there already."""
    jvm = spark._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(made), jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(target):
        return False
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {made} to {path}")
    return True


def folder_numbers(spark: SparkSession, path: str, key: str) -> list[int]:
    """The numbers of the folders named ``key=number`` under ``path``; none if it does not exist."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [int(name.removeprefix(f"{key}=")) for name in names if name.startswith(f"{key}=")]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made itself in this run."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_layer(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow newly committed files of a layer directory under its declared schema.

    Only the declared columns are returned, as in ``read_layer``.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(*schema.fieldNames())


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow one table of a data folder as a stream.

    A table stored as a single file is followed through its folder with a file-name filter,
    because a file stream needs a directory.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").load(data_dir)
    return reader.load(path)


def read_messages(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Batch read of the raw broker records of one topic; the topic filter reaches the scan."""
    return read_table(spark, data_dir, MESSAGES_TABLE).where(F.col("topic") == topic)


def stream_messages(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The raw broker records of one topic followed as a stream.

    Stands in for ``read_kafka`` when the records are replayed from a table: it has the
    same columns.
    """
    return stream_table(spark, data_dir, MESSAGES_TABLE, MESSAGE_SCHEMA).where(F.col("topic") == topic)


def append_to_topic_table(messages: DataFrame, path: str) -> None:
    """Append ``key, value, topic`` messages to a table with the columns of broker records.

    Each task appends to a partition of its own, after the offsets that the partition already
    has. The record time is the time of the append. Bronze can follow the table as a stream.
    """
    spark = messages.sparkSession
    write_layer(spark.createDataFrame([], MESSAGE_SCHEMA), path)
    topic = read_layer(spark, path, MESSAGE_SCHEMA)
    ends = topic.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = messages.withColumns({"partition": F.spark_partition_id(), "place": in_task})
    records = placed.join(F.broadcast(ends), "partition", "left").select(
        "key",
        "value",
        "topic",
        "partition",
        (F.col("place") + F.coalesce("end", F.lit(0))).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    write_layer(records, path)


def compact_layer(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    schema: StructType,
    partition_by: list[str] | None = None,
    files_per_partition: int | None = None,
) -> DataFrame:
    """Copy a layer's committed rows to a new location in fewer, larger files.

    Micro-batches leave many small files; readers of a compacted copy open far fewer. The
    source is never rewritten in place, since a streaming sink's folder belongs to its
    checkpoint. File sizes follow ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, so the
    number of files grows with the layer. ``files_per_partition`` fixes it instead, for each
    value of ``partition_by`` (columns of ``schema``) or, without it, for the whole copy.
    """
    rows = read_layer(spark, source_path, schema)
    if files_per_partition is None:
        hint = f"REBALANCE({', '.join(partition_by)})" if partition_by else "REBALANCE"
        shaped = spark.sql(f"SELECT /*+ {hint} */ * FROM {{rows}}", rows=rows)
    elif partition_by:
        # A hash of the whole row spreads a partition value over its files, and gives the
        # same placement if a task is retried.
        salt = F.pmod(F.xxhash64(*schema.fieldNames()), F.lit(files_per_partition))
        shaped = rows.repartition(*[F.col(c) for c in partition_by], salt)
    else:
        shaped = rows.repartition(files_per_partition)
    # By default small tables are spread over all cores, whatever the advised size.
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}):
        write_layer(shaped, target_path, mode="overwrite", partition_by=partition_by)
    return read_layer(spark, target_path, schema)
