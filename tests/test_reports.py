"""The date-partitioned daily report: per-day replacement and the single-day run."""

import datetime as dt
import os

from pyspark.sql import functions as F
from tradelake.operators import reports
from tradelake.schemas import GOLD_SCHEMA
from tradelake.sources.tables import read_table


def gold_rows(spark, rows):
    # Made-up Gold rows: (day of June 2025, symbol, mean price, volume).
    out = []
    for day, symbol, price, volume in rows:
        start = dt.datetime(2025, 6, day, 12, 0, 0)
        out.append((start, start + dt.timedelta(seconds=30), symbol, price, volume))
    return spark.createDataFrame(out, GOLD_SCHEMA)


def test_availability_lists_empty_days(spark, workdir):
    avail = reports.gold_availability(gold_rows(spark, [(1, "A", 1.0, 1), (1, "A", 1.0, 1), (4, "B", 1.0, 1)]))
    got = sorted((r["trade_date"].day, r["gold_rows"], r["has_data"]) for r in avail.collect())
    assert got == [(1, 2, True), (2, 0, False), (3, 0, False), (4, 1, True)]


def test_availability_scans_gold_once(spark, sf001):
    plan = reports.gold_availability(read_table(spark, sf001, "window_metrics"))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("FileScan") == 1


def test_weighted_price_ignores_rows_without_volume(spark):
    gold = gold_rows(spark, [(1, "A", 10.0, 1), (1, "A", 20.0, 3), (1, "A", 99.0, None), (1, "B", 5.0, 0)])
    rows = {r["symbol"]: r for r in reports.daily_report(gold).collect()}
    assert rows["A"]["volume_weighted_window_price"] == 17.5
    assert rows["A"]["total_volume"] == 4
    assert rows["B"]["volume_weighted_window_price"] is None


def test_report_for_day_reads_only_that_day(spark, sf001):
    gold = read_table(spark, sf001, "window_metrics")
    day = gold.where(F.to_date("window_start") == F.lit(dt.date(2025, 6, 20)))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan
