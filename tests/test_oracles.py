"""Queries compared with expected-result SQL run in DuckDB over the same tables."""

import pytest

from tests.oracle import compare
from tradelake.plans import quality


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_baseline_build_matches_expected_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    built = quality.price_baseline_build(spark, data_dir)
    assert built.where("computed_at IS NULL").count() == 0
    problems = compare(built.drop("computed_at"), data_dir, quality.PRICE_BASELINE_SQL)
    assert not problems, "\n".join(problems)
