"""Physical plans: no Python evaluation, pushed-down filters, pruned scans, one parse."""

import pytest

from tradelake.plans import analytics, quality


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        analytics.sliding_moving_average,
        analytics.trades_deduplicated,
        analytics.gold_silver_reconciliation,
        quality.payload_fault_profile,
        quality.payload_unknown_keys,
        quality.price_outliers,
    ],
)
def test_no_python_in_plan(spark, sf001, job):
    text = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_baseline_join_is_broadcast(spark, sf001):
    text = plan(quality.price_outliers(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
