"""The broker topic as a streaming source and as a sink for replayed messages.

These need Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.schemas import DEFAULT_TOPIC

# Session setting naming the brokers that jobs subscribe to and publish replays to.
BROKERS_CONF = "spark.tradelake.kafka.bootstrapServers"


def configured_brokers(spark: SparkSession, servers: str | None = None) -> str | None:
    """Brokers given explicitly, else those named by the session setting, else None."""
    return servers or spark.conf.get(BROKERS_CONF, None)


def kafka_source_options(
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options that subscribe to one topic.

    A first run starts at ``starting_offsets``; later runs resume from the checkpoint.
    ``min_partitions`` splits large offset ranges across more tasks and
    ``max_offsets_per_trigger`` bounds the size of one micro-batch.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra or {})
    return opts


def read_kafka(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC, **options) -> DataFrame:
    """Streaming DataFrame of the topic's records (key, value, topic, partition, offset, ...)."""
    opts = kafka_source_options(servers, topic, **options)
    return spark.readStream.format("kafka").options(**opts).load()


def kafka_sink_options(servers: str, topic: str = DEFAULT_TOPIC, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options that write rows with ``key`` and ``value`` columns to one topic."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    opts.update(extra or {})
    return opts


def publish(messages: DataFrame, servers: str, topic: str = DEFAULT_TOPIC, **extra: str) -> None:
    """Append encoded messages to the topic; works for a batch DataFrame.

    Rows are sent unkeyed when ``key`` is null, so the producer spreads them over partitions.
    """
    opts = kafka_sink_options(servers, topic, dict(extra))
    messages.select("key", "value").write.format("kafka").options(**opts).save()
