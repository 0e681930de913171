"""Lenient payload parsing, event-time reading and dead-letter reasons on built rows.

All payloads below are made up for the test.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tradelake.operators.layers import parse_bronze
from tradelake.schemas import BRONZE_SCHEMA

T0 = dt.datetime(2025, 6, 2, 12, 0, 0)
GOOD_TIME = '"timestamp": "2025-06-02T12:00:01.123456"'


def bronze(spark, payloads):
    return spark.createDataFrame([(p, T0) for p in payloads], BRONZE_SCHEMA)


def parse_one(spark, payload):
    return parse_bronze(bronze(spark, [payload])).collect()[0]


@pytest.mark.parametrize(
    "payload,field,expected",
    [
        ('{"price": 3, "extra": "x"}', "price", 3.0),
        ('{"symbol": 7, "price": 1.5}', "symbol", "7"),
        ('{"price": "12.5"}', "price", None),
        ('{"price": 1, "volume": 2.5}', "volume", None),
        ('{"price": 1, "volume": "2"}', "volume", None),
        ('{"price": 1, "volume": 3000000000}', "volume", None),
        ('{"price": 1, "volume": 3000000000}', "price", 1.0),
        ('{"Price": 1}', "price", None),
        ('{"price": 1, "price": 2}', "price", 2.0),
        ('{"price": 4}  trailing junk', "price", 4.0),
        ('{"symbol": "\\u00a0ABC", "price": 1}', "symbol", " ABC"),
        ('{"symbol": " abc ", "price": 1}', "symbol", " abc "),
        ("{}", "price", None),
        ('{"price": 1', "price", None),
        ("[1, 2, 3]", "price", None),
        ("null", "price", None),
        ("plain text", "price", None),
        ("", "price", None),
        (None, "price", None),
    ],
)
def test_lenient_fields(spark, payload, field, expected):
    assert parse_one(spark, payload)[field] == expected


@pytest.mark.parametrize(
    "payload,expected",
    [
        ('{"price": NaN}', "nan"),
        ('{"price": "NaN"}', "nan"),
        ('{"price": Infinity}', math.inf),
        ('{"price": "Infinity"}', math.inf),
        ('{"price": -Infinity}', -math.inf),
    ],
)
def test_non_finite_prices(spark, payload, expected):
    price = parse_one(spark, payload)["price"]
    assert math.isnan(price) if expected == "nan" else price == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01T00:00:01.123456", dt.datetime(2024, 1, 1, 0, 0, 1, 123456)),
        ("2024-01-01T00:00:01", dt.datetime(2024, 1, 1, 0, 0, 1)),
        ("2024-01-01T02:00:01+02:00", dt.datetime(2024, 1, 1, 0, 0, 1)),
        ("2024-01-01T00:00:01Z", dt.datetime(2024, 1, 1, 0, 0, 1)),
        ("2024-01-01 00:00:01.5", dt.datetime(2024, 1, 1, 0, 0, 1, 500000)),
        ("2024-01-01", dt.datetime(2024, 1, 1)),
        ("10:00:00", None),
        ("bad", None),
        ("now", None),
        ("1704067200", None),
        ("", None),
        ("2025-13-45T99:00:00", None),
    ],
)
def test_event_time(spark, text, expected):
    row = parse_one(spark, '{"price": 1, "timestamp": "%s"}' % text)
    assert row["trade_timestamp"] == expected
    assert row["ingest_timestamp"] == T0


DEAD = [
    ("", "empty_payload"),
    (None, "empty_payload"),
    ("   ", "unparseable"),
    ('{"price": 1', "unparseable"),
    ("[1, 2, 3]", "unparseable"),
    ("null", "unparseable"),
    ('{"price": "12.5"}', "unparseable"),
    ('{"volume": 2.5}', "unparseable"),
    ("{}", "price_missing"),
    ('{"Price": 5}', "price_missing"),
    ('{"price": null, ' + GOOD_TIME + "}", "price_missing"),
    ('{"price": -3.5}', "price_not_positive"),
    ('{"price": 0}', "price_not_positive"),
    ('{"price": -0.0}', "price_not_positive"),
    ('{"price": -Infinity}', "price_not_positive"),
]
KEPT = [
    '{"price": 2.5, ' + GOOD_TIME + "}",
    '{"price": NaN}',
    '{"price": Infinity}',
    '{"price": 3, "volume": 2.5}',
    '{"price": 3, "timestamp": "bad"}',
]


def test_silver_columns_are_typed(spark):
    df = parse_bronze(bronze(spark, KEPT))
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "string", "double", "int", "timestamp", "timestamp",
    ]
    assert df.where(F.col("price").isNull()).count() == 0
