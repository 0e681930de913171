"""A live feed of typed trades into the broker topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelake.operators.encode import to_messages
from tradelake.schemas import DEFAULT_TOPIC, MESSAGE_SCHEMA
from tradelake.session import run_folder
from tradelake.sources.kafka import kafka_sink_options
from tradelake.sources.tables import ensure_folder, folder_exists, publish_folder
from tradelake.streaming.hops import _trigger

# Records that one task can append within a micro-batch; offsets of later batches come after.
MAX_TASK_RECORDS = 1 << 33


def start_feed(
    trades: DataFrame,
    checkpoint: str,
    topic_path: str | None = None,
    servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish every trade of a stream as one record of the topic, resuming from ``checkpoint``.

    With ``servers`` the records go to the brokers, where a batch repeated after a failure can
    repeat records. Without, they go to the topic table at ``topic_path``: each micro-batch is
    written aside and moved into the table as one folder named by its number, so a repeated
    batch finds its folder there and adds nothing.
    """
    if servers:
        messages = to_messages(trades, topic).select("key", "value")
        writer = messages.writeStream.format("kafka").options(**kafka_sink_options(servers, topic))
    else:
        ensure_folder(trades.sparkSession, topic_path)

        def append(batch: DataFrame, number: int) -> None:
            spark, folder = batch.sparkSession, f"{topic_path}/batch={number}"
            if folder_exists(spark, folder):
                return
            in_task = F.monotonically_increasing_id().bitwiseAND(F.lit(MAX_TASK_RECORDS - 1))
            records = to_messages(batch, topic).withColumns(
                {
                    "partition": F.spark_partition_id(),
                    "offset": in_task + F.lit(number * MAX_TASK_RECORDS),
                    "timestamp": F.current_timestamp(),
                    "timestampType": F.lit(0),
                }
            )
            made = run_folder(spark, "feed-batch")
            records.select(*MESSAGE_SCHEMA.fieldNames()).write.parquet(made)
            publish_folder(spark, made, folder)

        writer = trades.writeStream.foreachBatch(append)
    return _trigger(writer.option("checkpointLocation", checkpoint).queryName("trade-feed"), processing_time).start()
