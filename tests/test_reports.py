"""Check that every report with a reference SQL query returns the same rows as that query."""

import pytest

from floodgauge.plans.catalog import REPORTS, get_report_sql
from tests.comparison import assert_matches_sql

REPORTS_WITH_SQL = [name for name in REPORTS if get_report_sql(name)]
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_and_avoids_slow_operators(
    spark, fleet, executed_plans, name
):
    assert_matches_sql(REPORTS[name](spark, fleet), get_report_sql(name), fleet)
    plans = "".join(executed_plans)
    assert "Scan parquet" in plans
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plans]


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_dirty_data_with_sliced_keys(
    spark, rough_fleet, tiny_slices, name
):
    assert_matches_sql(
        REPORTS[name](spark, rough_fleet), get_report_sql(name), rough_fleet
    )
