"""Jobs over tables that hold no rows: they finish and return nothing, or one row per rule."""

import pytest

from tradelake.plans import quality

TABLES = ("trade_messages", "trades", "window_metrics", "price_baselines")


@pytest.fixture(scope="module")
def empty_dir(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in TABLES:
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_quality_summary_lists_every_rule_with_nothing_checked(spark, empty_dir):
    rows = quality.quality_summary(spark, empty_dir).collect()
    assert len(rows) == 9
    assert all(r["checked"] == r["failed"] == r["passed"] == 0 for r in rows)
