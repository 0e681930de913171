"""Sketch-based queries checked against exact brute-force counts over the whole tables."""

import math

import pytest
from pyspark.sql import functions as F

from tradelake.plans import analytics


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_ids_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    approx = analytics.approx_distinct_trade_ids(spark, data_dir)
    trades = spark.read.parquet(f"{data_dir}/trades.parquet").where(F.col("trade_timestamp").isNotNull())
    exact = trades.groupBy(F.to_date("trade_timestamp").alias("trade_date"), "symbol").agg(
        F.count(F.lit(1)).alias("exact_rows"), F.count_distinct("trade_id").alias("exact")
    )
    joined = approx.alias("a").join(
        exact.alias("e"),
        (F.col("a.trade_date") == F.col("e.trade_date")) & F.col("a.symbol").eqNullSafe(F.col("e.symbol")),
        "full_outer",
    )
    for r in joined.collect():
        assert r["rows"] == r["exact_rows"]
        if r["exact"] == 0:
            assert r["approx_distinct_ids"] == 0
        else:
            assert abs(r["approx_distinct_ids"] - r["exact"]) <= 0.05 * r["exact"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {
        (r["trade_date"], r["symbol"]): r for r in analytics.approx_price_quantiles(spark, data_dir).collect()
    }
    trades = spark.read.parquet(f"{data_dir}/trades.parquet").where(
        F.col("trade_timestamp").isNotNull() & ~F.isnan("price") & (F.abs("price") != float("inf"))
    )
    groups = trades.groupBy(F.to_date("trade_timestamp").alias("d"), "symbol").agg(
        F.sort_array(F.collect_list("price")).alias("prices")
    )
    seen = 0
    for g in groups.collect():
        prices, n = g["prices"], len(g["prices"])
        r = got[(g["d"], g["symbol"])]
        assert r["n"] == n
        tol = max(1, 0.01 * n)
        for value, q in ((r["median_price"], 0.5), (r["p99_price"], 0.99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks, "a returned quantile must occur in the group"
            assert min(abs(k - target) for k in ranks) <= tol
        seen += 1
    assert seen == len(got)
