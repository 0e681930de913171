"""Laws between the layers, checked over the whole test tables."""

import math

from pyspark.sql import functions as F

from tradelake.operators.encode import encode_trades
from tradelake.operators.layers import parse_bronze
from tradelake.sources.tables import read_table


def multiset(df):
    from collections import Counter

    def norm(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_encode_then_parse_is_identity(spark, odd):
    trades = read_table(spark, odd, "trades")
    encoded = encode_trades(trades)
    back = parse_bronze(
        encoded.select(F.col("value").cast("string").alias("raw_payload"), F.current_timestamp().alias("kafka_ingest_time"))
    ).drop("ingest_timestamp")
    assert multiset(back) == multiset(trades.drop("ingest_timestamp"))
