"""Plan checks: analyses stay inside the JVM, read only the columns they
need, and push filters into the Parquet scan."""

from __future__ import annotations

import pytest

from salescope.operators import categories, customers, overview, profit, trends
from salescope.sources.tables import read_table

ANALYSES = [overview.overview_stats, overview.category_breakdown, trends.monthly_trend,
            trends.daily_growth, categories.category_detail, categories.cross_sell,
            customers.rfm_segments, customers.cohort_retention, profit.profit_by_month,
            profit.top_products]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", ANALYSES, ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, odd, fn):
    plan = _plan(fn(read_table(spark, odd, "retail_sales")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, odd):
    plan = _plan(trends.monthly_trend(read_table(spark, odd, "retail_sales")))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for col in ("sale_date", "total_sale", "quantity"):
        assert col in schema
    for col in ("loaded_at", "product_id", "customer_id", "gender"):
        assert col not in schema


def test_filter_reaches_scan(spark, odd):
    plan = _plan(overview.filter_transactions(read_table(spark, odd, "retail_sales")))
    assert "PushedFilters" in plan and "total_sale" in plan[plan.index("PushedFilters"):]


def test_top_k_is_not_a_global_sort(spark, odd):
    plan = _plan(overview.top_categories(read_table(spark, odd, "retail_sales")))
    assert "TakeOrderedAndProject" in plan
