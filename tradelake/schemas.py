"""Declared schemas and shared settings of the three layers.

Every schema is declared once, here, and every field is nullable: readers never infer or
merge schemas, so a malformed file cannot change a table's shape.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Topic the trade producers publish to.
DEFAULT_TOPIC = "market.trades.v1"

# Gold settings: tumbling event-time windows and the watermark delay that closes them.
GOLD_WINDOW = "30 seconds"
WATERMARK_DELAY = "30 seconds"

# An event time this far after its record time is treated as a bad clock.
FUTURE_TOLERANCE_SECONDS = 60

# Outlier screening: quarantine prices more than this many standard deviations from the mean.
OUTLIER_SIGMAS = 3.0

# Top-level keys of a trade payload, in wire order.
PAYLOAD_FIELDS = ("trade_id", "symbol", "price", "volume", "timestamp")

# Kafka columns a streaming reader of the broker gets.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# One trade as the producer encodes it.
PAYLOAD_SCHEMA = StructType(
    [
        StructField("trade_id", StringType()),
        StructField("symbol", StringType()),
        StructField("price", DoubleType()),
        StructField("volume", IntegerType()),
        StructField("timestamp", StringType()),
    ]
)

# Name of the field from_json fills with the raw text of a record it could not fully parse.
CORRUPT_FIELD = "_corrupt_record"

PAYLOAD_SCHEMA_WITH_CORRUPT = StructType(
    PAYLOAD_SCHEMA.fields + [StructField(CORRUPT_FIELD, StringType())]
)

BRONZE_SCHEMA = StructType(
    [
        StructField("raw_payload", StringType()),
        StructField("kafka_ingest_time", TimestampType()),
    ]
)

SILVER_SCHEMA = StructType(
    [
        StructField("trade_id", StringType()),
        StructField("symbol", StringType()),
        StructField("price", DoubleType()),
        StructField("volume", IntegerType()),
        StructField("trade_timestamp", TimestampType()),
        StructField("ingest_timestamp", TimestampType()),
    ]
)

SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

GOLD_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("symbol", StringType()),
        StructField("moving_avg_price", DoubleType()),
        StructField("total_volume", LongType()),
    ]
)

GOLD_COLUMNS = tuple(f.name for f in GOLD_SCHEMA.fields)

# Optional partition column of Bronze and Silver laid out by UTC day of record time.
INGEST_DAY_COLUMN = "ingest_date"

# Optional partition column of a Gold table laid out by UTC day of window_start.
GOLD_DAY_COLUMN = "window_date"
GOLD_BY_DAY_SCHEMA = StructType(GOLD_SCHEMA.fields + [StructField(GOLD_DAY_COLUMN, DateType())])

# Gold after a repair: how many late trades each window has taken in.
REPAIRED_GOLD_SCHEMA = StructType(GOLD_SCHEMA.fields + [StructField("late_trades", LongType())])

BASELINE_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("mean_price", DoubleType()),
        StructField("stddev_price", DoubleType()),
        StructField("trade_count", LongType()),
        StructField("computed_at", TimestampType()),
    ]
)

DEAD_LETTER_SCHEMA = StructType(
    [
        StructField("raw_payload", StringType()),
        StructField("kafka_ingest_time", TimestampType()),
        StructField("reason", StringType()),
    ]
)

DAILY_REPORT_SCHEMA = StructType(
    [
        StructField("trade_date", DateType()),
        StructField("symbol", StringType()),
        StructField("window_count", LongType()),
        StructField("total_volume", LongType()),
        StructField("mean_window_price", DoubleType()),
        StructField("volume_weighted_window_price", DoubleType()),
        StructField("min_window_price", DoubleType()),
        StructField("max_window_price", DoubleType()),
    ]
)

DAILY_REPORT_COLUMNS = tuple(f.name for f in DAILY_REPORT_SCHEMA.fields)

# One line per symbol of the live price board.
BOARD_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("trade_date", DateType()),
        StructField("last_trade_time", TimestampType()),
        StructField("last_ingest_time", TimestampType()),
        StructField("last_price", DoubleType()),
        StructField("day_low", DoubleType()),
        StructField("day_high", DoubleType()),
        StructField("day_trades", LongType()),
        StructField("day_volume", LongType()),
    ]
)
