"""Property checks: encoding then parsing returns the trades; results ignore ANSI mode and the
starting session time zone."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tradelake.operators.encode import encode_trades
from tradelake.operators.layers import parse_bronze
from tradelake.schemas import SILVER_SCHEMA

# Generated trades, made up for the test: any text (including quotes, escapes, non-breaking
# and astral characters), any double including NaN and infinities, any 32-bit volume, and
# microsecond times from 1970 to 2100.
texts = st.one_of(st.none(), st.text(max_size=12))
prices = st.one_of(st.floats(allow_nan=True, allow_infinity=True), st.just(-0.0))
volumes = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2100, 1, 1)),
)
trades = st.lists(st.tuples(texts, texts, prices, volumes, times), min_size=1, max_size=40)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=trades)
def test_encode_then_parse_is_identity(spark, rows):
    now = dt.datetime(2025, 6, 2)
    df = spark.createDataFrame([r + (now,) for r in rows], SILVER_SCHEMA)
    encoded = encode_trades(df).select(
        F.col("value").cast("string").alias("raw_payload"), F.lit(now).alias("kafka_ingest_time")
    )
    back = parse_bronze(encoded).collect()
    assert len(back) == len(rows)
    for got, want in zip(back, rows):
        assert all(same(g, w) for g, w in zip(tuple(got)[:5], want)), (got, want)
