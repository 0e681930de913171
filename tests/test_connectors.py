"""Broker and object-store settings. No broker or object store runs here, so only the
options are checked."""

from tradelake.sources import kafka_sink_options, kafka_source_options, s3a_options


def test_kafka_source_subscribes_from_earliest():
    opts = kafka_source_options("broker:9092", max_offsets_per_trigger=1000, min_partitions=64)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "market.trades.v1",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "1000",
    }


def test_kafka_sink_names_the_topic():
    assert kafka_sink_options("b:1", "t") == {"kafka.bootstrap.servers": "b:1", "topic": "t"}


def test_s3a_without_credentials_uses_the_provider_chain():
    opts = s3a_options("http://store:9000")
    assert opts["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert opts["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert not any("key" in k for k in opts)


def test_s3a_with_credentials():
    # Made-up credentials for the test.
    opts = s3a_options("http://store:9000", access_key="AK", secret_key="SK", ssl=False)
    assert opts["spark.hadoop.fs.s3a.access.key"] == "AK"
    assert opts["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
