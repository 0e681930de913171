"""Sources and sinks: Parquet tables and layers, the broker topic, and object-store settings."""

from tradelake.sources.kafka import kafka_sink_options, kafka_source_options, publish, read_kafka
from tradelake.sources.objectstore import s3a_options
from tradelake.sources.tables import (
    read_layer,
    read_table,
    stream_layer,
    stream_table,
    table_path,
    write_layer,
)

__all__ = [
    "kafka_sink_options",
    "kafka_source_options",
    "publish",
    "read_kafka",
    "read_layer",
    "read_table",
    "s3a_options",
    "stream_layer",
    "stream_table",
    "table_path",
    "write_layer",
]
