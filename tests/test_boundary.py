"""An eight-row table with answers worked out by hand, plus an empty table."""

from __future__ import annotations

import datetime as dt

import pytest

from salescope.operators import categories, customers, overview, profit, trends
from salescope.schema import SALES_SCHEMA

# Made-up sale rows chosen to sit on band edges: age 24/25, 17, NULL and 64,
# recency 30/31/180/181 days before 2024-12-31, a zero-priced row, a tie.
ROWS = [
    (1, "2024-12-01", "08:00:00", 1001, "Female", 24, "Electronics", 1, 800.00, 600.00, 800.00),
    (2, "2024-12-01", "21:59:59", 1001, "Female", 24, "Clothing", 2, 100.00, 40.00, 200.00),
    (3, "2024-11-30", "12:30:00", 1002, "Male", 25, "Clothing", 5, 100.00, 40.00, 500.00),
    (4, "2024-11-21", "12:00:00", 1002, "Female", 65, "Electronics", 1, 50.00, 37.50, 50.00),
    (5, "2024-07-04", "09:15:00", 1003, "Male", None, "Clothing", 1, 100.00, 40.00, 100.00),
    (6, "2024-07-03", "09:45:00", 1004, "Male", 64, "Clothing", 2, 100.00, 40.00, 200.00),
    (7, "2024-07-03", "18:00:00", 1005, "Female", 17, "Clothing", 1, 100.00, 40.00, 100.00),
    (8, "2024-07-03", "18:05:00", 1006, "Male", 40, "Books & Media", 1, 0.00, 0.00, 0.00),
]


@pytest.fixture(scope="module")
def sales(spark):
    rows = [(r[0], dt.date.fromisoformat(r[1]), *r[2:], 500000 + r[0],
             dt.datetime(2025, 1, 1)) for r in ROWS]
    return spark.createDataFrame(rows, SALES_SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SALES_SCHEMA)


def test_overview_and_profit_totals(sales):
    o = overview.overview_stats(sales).first()
    assert (o.total_records, o.unique_customers, o.unique_categories, o.total_items_sold) == (8, 6, 3, 14)
    assert o.total_revenue == 1950.00 and o.date_range == "2024-07-03 - 2024-12-01"
    p = profit.profit_overall(sales).first()
    assert (p.total_revenue, p.total_cogs, p.total_profit) == (1950.0, 1077.5, 872.5)


def test_top_customers_break_ties_by_id(sales):
    ids = [r.customer_id for r in overview.top_customers(sales).collect()]
    assert ids == [1001, 1002, 1004, 1003, 1005, 1006]
    first = overview.top_customers(sales).first()
    assert first.categories_bought == "Clothing, Electronics"


def test_hourly_counts(sales):
    got = {r.hour: r.transactions for r in trends.hourly_trend(sales).collect()}
    assert got == {"08": 1, "09": 2, "12": 2, "18": 2, "21": 1}


def test_daily_growth_counts_rows_and_divides_by_seven(sales):
    rows = trends.daily_growth(sales).collect()
    assert [r.revenue_7day_avg * 7 for r in rows] == pytest.approx([300, 400, 450, 950, 1950])
    assert all(r.revenue_week_ago is None for r in rows)


def test_daily_growth_filled_has_every_date(sales):
    rows = trends.daily_growth_filled(sales).collect()
    assert rows == trends.daily_growth(sales, fill_gaps=True).collect()
    assert len(rows) == (dt.date(2024, 12, 1) - dt.date(2024, 7, 3)).days + 1
    assert rows[1].daily_revenue == 100.0 and rows[2].daily_revenue == 0.0
    assert rows[7].revenue_week_ago == 300.0


def test_electronics_quartiles(sales):
    r = [x for x in categories.category_prices(sales).collect() if x.category == "Electronics"][0]
    assert (r.price_p25, r.price_median, r.price_p75) == (237.5, 425.0, 612.5)


def test_cross_sell_single_set(sales):
    rows = categories.cross_sell(sales).collect()
    assert [(r.categories_bought, r.customer_count, r.category_count) for r in rows] == \
        [("Clothing, Electronics", 2, 2)]


def test_demographic_bands(sales):
    rows = customers.demographic_segments(sales).collect()
    assert sum(r.customer_count for r in rows) == 7
    groups = {(r.age_group, r.gender) for r in rows}
    assert ("65+", "Male") in groups and ("18-24", "Female") in groups


def test_rfm_scores_on_band_edges(sales):
    s = {r.customer_id: r for r in customers.rfm_customer_scores(sales, "2024-12-31").collect()}
    assert (s[1001].recency_score, s[1001].frequency_score, s[1001].monetary_score) == (5, 1, 5)
    assert s[1001].customer_segment == "Loyal Customers"
    assert (s[1002].recency_score, s[1002].monetary_score) == (4, 4)
    assert s[1002].customer_segment == "Potential Loyalists"
    assert s[1003].recency_score == 2 and s[1004].recency_score == 1
    assert s[1005].customer_segment == s[1006].customer_segment == "Lost Customers"
    segs = {r.customer_segment for r in customers.rfm_segments(sales, "2024-12-31").collect()}
    assert "At Risk" not in segs


def test_lifetime_value(sales):
    c = {r.customer_id: r for r in customers.customer_lifetime_value(sales).collect()}
    assert c[1001].customer_lifespan_days == 0 and c[1001].purchase_frequency_per_day == 2
    assert c[1001].estimated_annual_value == pytest.approx(365000)
    assert c[1002].purchase_frequency_per_day == pytest.approx(0.2)
    assert c[1002].estimated_annual_value == pytest.approx(20075)


def test_value_segments(sales):
    got = {r.value_segment: r.customer_count for r in customers.value_segments(sales).collect()}
    assert got == {"High Value": 1, "Medium Value": 1, "Low Value": 1, "Very Low Value": 3}


def test_zero_revenue_margin_is_null(sales):
    r = [x for x in profit.profit_by_category(sales).collect() if x.category == "Books & Media"][0]
    assert r.revenue == 0.0 and r.margin_pct is None


def test_top_products_keeps_groups_of_five(sales):
    rows = profit.top_products(sales).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.category, r.price_per_unit, r.transaction_count, r.total_quantity_sold,
            r.total_profit_contribution) == ("Clothing", 100.0, 5, 11, 660.0)


def test_empty_table(empty):
    o = overview.overview_stats(empty).first()
    assert (o.total_records, o.unique_customers, o.unique_categories) == (0, 0, 0)
    assert o.total_revenue is None and o.date_range is None
    h = customers.headline_insights(empty).first()
    assert (h.best_category, h.best_category_revenue, h.champions_count) == (None, None, 0)
    assert trends.daily_growth_filled(empty).count() == 0
    assert profit.profit_overall(empty).first().overall_margin_pct is None


def test_results_do_not_depend_on_partitioning(spark, odd):
    from salescope.sources.tables import read_table
    sales = read_table(spark, odd, "retail_sales")
    a = customers.rfm_segments(sales).collect()
    b = customers.rfm_segments(sales.repartition(13)).collect()
    assert a == b
    c = overview.overview_stats(sales.repartition(3, "customer_id")).collect()
    assert c == overview.overview_stats(sales).collect()


def test_weekday_names_can_be_replaced(sales):
    names = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
    got = {r.weekday_num: r.weekday_name for r in trends.weekday_trend(sales, names).collect()}
    assert got["0"] == "Sun" and got["3"] == "Wed"
