"""Invariants that tie the analyses together: totals agree across views,
shares add up to one, counts add up to the whole."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from salescope.operators import categories, customers, overview, profit, trends
from salescope.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(spark, request):
    base = os.path.join(data_root(), request.param)
    sales = read_table(spark, base, "retail_sales").cache()
    yield sales, read_table(spark, base, "customer_profiles")
    # Later tests inspect scan plans of the same files, so drop the cache.
    sales.unpersist(blocking=True)


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_revenue_agrees_everywhere(tables):
    sales, profiles = tables
    o = overview.overview_stats(sales).first()
    total = profit.profit_overall(sales).first().total_revenue
    assert round(total, 2) == o.total_revenue
    for df, col in [(overview.category_breakdown(sales), "revenue"),
                    (overview.gender_breakdown(sales), "revenue"),
                    (trends.monthly_trend(sales), "revenue"),
                    (trends.weekday_trend(sales), "revenue"),
                    (trends.hourly_trend(sales), "revenue"),
                    (trends.daily_growth(sales), "daily_revenue"),
                    (customers.value_segments(sales), "segment_revenue"),
                    (profit.profit_by_category(sales), "revenue"),
                    (customers.geographic_sales(sales, profiles), "revenue")]:
        assert _sum(df, col) == pytest.approx(total, rel=1e-12)
    rows = o.total_records
    for df in (overview.category_breakdown(sales), trends.monthly_trend(sales)):
        assert _sum(df, "transactions") == rows


def test_customer_counts_agree(tables):
    sales, _ = tables
    known = overview.overview_stats(sales).first().unique_customers
    has_null = sales.where("customer_id is null").limit(1).count()
    n = known + has_null
    assert _sum(customers.rfm_segments(sales), "customer_count") == n
    assert customers.customer_lifetime_value(sales).count() == n
    assert _sum(customers.value_segments(sales), "customer_count") == n
    with_dates = sales.where("customer_id is not null and sale_date is not null") \
        .select("customer_id").distinct().count()
    assert _sum(customers.new_vs_returning_monthly(sales), "new_customers") == with_dates
    assert _sum(customers.rfm_segment_migration(sales), "customers") == \
        sales.where("customer_id is not null and sale_date <= date'2024-12-31'") \
        .select("customer_id").distinct().count()


def test_shares_add_up_to_one(tables):
    sales, profiles = tables
    assert _sum(trends.weekday_hour_heatmap(sales), "share") == pytest.approx(1.0)
    assert _sum(customers.geographic_sales(sales, profiles), "revenue_share") == pytest.approx(1.0)
    seasonal = trends.seasonal_trends(sales)
    assert seasonal.agg(F.avg("seasonal_index")).first()[0] == pytest.approx(1.0)
    cm = trends.category_month_revenue(sales).groupBy("month").agg(F.sum("month_share").alias("s"))
    assert all(r.s == pytest.approx(1.0) for r in cm.where("s is not null").collect())


def test_periods_cover_all_rows(tables):
    sales, _ = tables
    n = sales.count()
    per_unit = trends.period_sales(sales).groupBy("period").agg(F.sum("transactions").alias("t"))
    assert {r.period: r.t for r in per_unit.collect()} == {u: n for u in trends.PERIOD_UNITS}


def test_cohorts_start_at_full_retention(tables):
    sales, _ = tables
    first = customers.cohort_retention(sales).where("month_offset = 0")
    assert first.where("retention <> 1.0").count() == 0


def test_pair_support_and_lift(tables):
    sales, _ = tables
    pairs = categories.category_pair_affinity(sales).collect()
    assert all(r.category_a < r.category_b for r in pairs)
    cc = {(r.customer_id, r.category) for r in sales.where(
        "customer_id is not null and category is not null")
        .select("customer_id", "category").distinct().collect()}
    n = len({c for c, _ in cc})
    buyers = {}
    for c, k in cc:
        buyers.setdefault(k, set()).add(c)
    for r in pairs[:50]:
        both = len(buyers[r.category_a] & buyers[r.category_b])
        assert r.pair_customers == both
        assert r.support == pytest.approx(both / n)
        a, b = len(buyers[r.category_a]) / n, len(buyers[r.category_b]) / n
        assert r.lift == pytest.approx((both / n) / (a * b))
        assert r.lift == pytest.approx((both / n) / (b * a))


def test_filter_bounds_are_monotone(tables):
    sales, _ = tables
    narrow = overview.filter_transactions(sales, 10.0, 100.0)
    wide = overview.filter_transactions(sales, 5.0, 500.0)
    assert narrow.exceptAll(wide).count() == 0
    assert narrow.exceptAll(sales).count() == 0
