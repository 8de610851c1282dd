"""Each analysis equals its DuckDB check statement over the same tables,
on the small table with nulls, repeats and dirty values, and on sf0.001."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from salescope.operators import (categories, customers, overview, payments, profiles, profit,
                                 quality, trends)
from salescope.sources import sql as saved
from salescope.sources.tables import read_table

S = "retail_sales"
CASES = {
    "overview_stats": (overview.overview_stats, [S]),
    "category_breakdown": (overview.category_breakdown, [S]),
    "gender_breakdown": (overview.gender_breakdown, [S]),
    "top_customers": (overview.top_customers, [S]),
    "dataset_summary": (overview.dataset_summary, [S]),
    "value_counts": (overview.value_counts, [S]),
    "top_categories": (overview.top_categories, [S]),
    "filter_transactions": (overview.filter_transactions, [S]),
    "monthly_trend": (trends.monthly_trend, [S]),
    "weekday_trend": (trends.weekday_trend, [S]),
    "hourly_trend": (trends.hourly_trend, [S]),
    "daily_growth": (trends.daily_growth, [S]),
    "daily_growth_filled": (trends.daily_growth_filled, [S]),
    "period_sales": (trends.period_sales, [S]),
    "seasonal_trends": (trends.seasonal_trends, [S]),
    "category_month_revenue": (trends.category_month_revenue, [S]),
    "weekday_hour_heatmap": (trends.weekday_hour_heatmap, [S]),
    "category_detail": (categories.category_detail, [S]),
    "category_prices": (categories.category_prices, [S]),
    "cross_sell": (categories.cross_sell, [S]),
    "category_pair_affinity": (categories.category_pair_affinity, [S]),
    "product_popularity": (categories.product_popularity, [S, "products"]),
    "refund_summary": (categories.refund_summary, [S]),
    "demographic_segments": (customers.demographic_segments, [S]),
    "rfm_customer_scores": (customers.rfm_customer_scores, [S]),
    "rfm_segments": (customers.rfm_segments, [S]),
    "customer_lifetime_value": (customers.customer_lifetime_value, [S]),
    "value_segments": (customers.value_segments, [S]),
    "rfm_segment_migration": (customers.rfm_segment_migration, [S]),
    "cohort_retention": (customers.cohort_retention, [S]),
    "new_vs_returning_monthly": (customers.new_vs_returning_monthly, [S]),
    "geographic_sales": (customers.geographic_sales, [S, "customer_profiles"]),
    "city_category_profit": (customers.city_category_profit, [S, "customer_profiles"]),
    "customer_360": (customers.customer_360, [S, "customer_profiles"]),
    "headline_insights": (customers.headline_insights, [S]),
    "heavy_hitter_customers": (customers.heavy_hitter_customers, [S]),
    "profit_overall": (profit.profit_overall, [S]),
    "profit_by_category": (profit.profit_by_category, [S]),
    "profit_by_month": (profit.profit_by_month, [S]),
    "top_products": (profit.top_products, [S]),
    "profit_by_segment": (profit.profit_by_segment, [S]),
    "product_profitability": (profit.product_profitability, [S, "products"]),
    "sales_current_rows": (quality.sales_current_rows, [S]),
    "sales_conform": (quality.sales_conform, [S, "products"]),
    "sales_validation": (quality.sales_validation, [S, "category_margins"]),
    "apply_costs": (quality.apply_costs, [S, "category_margins"]),
    "sales_load_lateness": (quality.sales_load_lateness, [S]),
    "customer_profile_current": (profiles.customer_profile_current, ["customer_profiles"]),
    "customer_profile_history": (profiles.customer_profile_history, ["customer_profiles"]),
    "payment_method_mix": (payments.payment_method_mix, ["pos_transactions"]),
    "customer_purchase_gaps": (customers.customer_purchase_gaps, [S]),
    "product_price_changes": (categories.product_price_changes, [S, "products"]),
    "profile_validation": (quality.profile_validation, ["customer_profiles"]),
}
SQL = {name: getattr(mod, name.upper() + "_SQL") for name, mod in [
    (n, __import__(fn.__module__, fromlist=["x"])) for n, (fn, _) in CASES.items()]}


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, name, dataset):
    from conftest import data_root
    import os
    base = os.path.join(data_root(), dataset)
    fn, tables = CASES[name]
    df = fn(*[read_table(spark, base, t) for t in tables])
    assert_same_rows(df, SQL[name], base)


@pytest.mark.parametrize("dataset", ["odd"])
def test_saved_queries(spark, odd, dataset):
    payments = read_table(spark, odd, "pos_transactions")
    assert_same_rows(saved.saved_top_customers(spark, payments),
                     saved.SAVED_TOP_CUSTOMERS_DUCKDB_SQL, odd, ordered=True)
    assert_same_rows(saved.saved_monthly_sales(spark, payments),
                     saved.SAVED_MONTHLY_SALES_DUCKDB_SQL, odd, ordered=True)


def test_ordered_results_follow_their_sort(spark, odd):
    sales = read_table(spark, odd, "retail_sales")
    for fn, sql in [(overview.category_breakdown, overview.CATEGORY_BREAKDOWN_SQL),
                    (overview.top_customers, overview.TOP_CUSTOMERS_SQL),
                    (trends.monthly_trend, trends.MONTHLY_TREND_SQL),
                    (trends.daily_growth, trends.DAILY_GROWTH_SQL),
                    (customers.rfm_segments, customers.RFM_SEGMENTS_SQL),
                    (profit.profit_by_category, profit.PROFIT_BY_CATEGORY_SQL),
                    (profit.top_products, profit.TOP_PRODUCTS_SQL),
                    (overview.top_categories, overview.TOP_CATEGORIES_SQL)]:
        assert_same_rows(fn(sales), sql, odd, ordered=True)


def _batches(df, n):
    """Split rows into n loads by a hash of the whole row."""
    from pyspark.sql import functions as F
    h = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.where(h == i) for i in range(n)]


def test_merging_batches_in_any_order(spark, odd):
    import os
    import tempfile
    from salescope.operators.profiles import customer_profile_current, merge_profiles
    from salescope.operators.quality import merge_sales, sales_current_rows
    from salescope.schema import PROFILE_SCHEMA, SALES_SCHEMA
    from salescope.streaming.tables import write_batch

    sales = read_table(spark, odd, "retail_sales")
    profiles_df = read_table(spark, odd, "customer_profiles")
    want_sales = sales_current_rows(sales)
    want_profiles = customer_profile_current(profiles_df)
    parts = _batches(sales, 3)
    cur = sales.limit(0)
    for p in reversed(parts):
        cur = merge_sales(cur, p)
    assert cur.exceptAll(want_sales).count() == 0 and want_sales.exceptAll(cur).count() == 0
    path = os.path.join(tempfile.mkdtemp(prefix="salescope-merge-"), "t")
    for i, p in enumerate([parts[1], parts[2], parts[0], parts[1]]):
        write_batch(p, path, i)
    got = sales_current_rows(spark.read.schema(SALES_SCHEMA).parquet(path))
    assert got.exceptAll(want_sales).count() == 0 and want_sales.exceptAll(got).count() == 0
    cur = profiles_df.limit(0)
    for p in _batches(profiles_df, 4)[::-1]:
        cur = merge_profiles(cur, p)
    assert cur.exceptAll(want_profiles).count() == 0
    assert want_profiles.exceptAll(cur.select(*PROFILE_SCHEMA.names)).count() == 0


def test_history_merge_matches_full_history(spark, odd):
    from salescope.operators.profiles import customer_profile_history, merge_profile_history
    versions = read_table(spark, odd, "customer_profiles")
    want = customer_profile_history(versions)
    a, b, c = _batches(versions, 3)
    hist = customer_profile_history(a)
    hist = merge_profile_history(hist, b)
    hist = merge_profile_history(hist, c)
    assert hist.exceptAll(want).count() == 0 and want.exceptAll(hist).count() == 0
    from pyspark.sql import functions as F
    per_customer = hist.groupBy("customer_id").agg(F.count_if("is_current").alias("n")).collect()
    assert all(r.n == 1 for r in per_customer)
