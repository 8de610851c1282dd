"""Sales with the profile of their day, and revenue as known at each month end.  Rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows

from salescope.operators import history
from salescope.schema import PROFILE_SCHEMA, SALES_SCHEMA
from salescope.sources.tables import read_table


def _sale(id, sale_date, loaded_at, total=10.0, customer_id=1, quantity=1, cogs=None, product_id=None):
    return (id, sale_date and dt.date.fromisoformat(sale_date), None, customer_id, None, None, "x", quantity, 0.0, cogs,
            total, product_id, dt.datetime.fromisoformat(loaded_at))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_equal_their_statements(spark, folder, request):
    path = request.getfixturevalue(folder)
    sales = read_table(spark, path, "retail_sales")
    assert_same_rows(history.revenue_restatements(sales), history.REVENUE_RESTATEMENTS_SQL, path)
    assert_same_rows(history.sales_enriched(sales, read_table(spark, path, "customer_profiles"), read_table(spark, path, "products")),
                     history.SALES_ENRICHED_SQL, path)


def test_profile_of_the_day_of_sale(spark):
    profiles = spark.createDataFrame(
        [(1, None, city, None, age, dt.date(2020, 1, 1), dt.datetime.fromisoformat(at)) for city, age, at in
         [("Old", 30, "2024-01-10T08:00"), (" Ów ", None, "2024-01-10T23:59"), ("New", 31, "2024-02-01T00:00")]], PROFILE_SCHEMA)
    products = spark.createDataFrame([(5, " Tea ", "Food")], "product_id long, product_name string, category string")
    sales = [_sale(1, "2024-01-09", "2024-03-01"), _sale(2, "2024-01-10", "2024-03-01", cogs=1.5, quantity=2, product_id=5),
             _sale(3, "2024-01-31", "2024-03-01"), _sale(4, "2024-02-01", "2024-03-01"), _sale(5, None, "2024-03-01"),
             _sale(6, "2024-02-01", "2024-03-01", customer_id=None), _sale(2, "2024-01-09", "2024-02-01")]
    rows = {r.id: r for r in history.sales_enriched(spark.createDataFrame(sales, SALES_SCHEMA), profiles, products).collect()}
    assert {i: (r.city, r.age) for i, r in rows.items()} == {
        1: (None, None), 2: ("ów", None), 3: ("ów", None), 4: ("new", 31), 5: (None, None), 6: (None, None)}
    assert (rows[2].profit, rows[2].product_name, rows[2].category, rows[1].profit) == (7.0, " Tea ", "Food", None)


def test_restatements_by_hand(spark):
    sales = [_sale(1, "2024-01-05", "2024-01-06", 10.0), _sale(1, "2024-01-05", "2024-01-07", 12.0),
             _sale(1, "2024-01-05", "2024-04-01", 9.5), _sale(2, "2024-01-20", "2024-02-03", 5.0),
             _sale(2, None, "2024-05-01", 5.0), _sale(3, "2024-03-01", "2024-03-02", 1.0), _sale(3, "2024-02-01", "2024-04-02", 1.0)]
    found = sorted(tuple(r) for r in history.revenue_restatements(spark.createDataFrame(sales + sales[:2], SALES_SCHEMA)).collect())
    assert found == [
        ("2024-01", "2024-01", 1, 12.0, None), ("2024-02", "2024-01", 2, 17.0, 5.0), ("2024-03", "2024-01", 2, 17.0, 0.0),
        ("2024-03", "2024-03", 1, 1.0, None), ("2024-04", "2024-01", 2, 14.5, -2.5), ("2024-04", "2024-02", 1, 1.0, None),
        ("2024-05", "2024-01", 1, 9.5, -5.0), ("2024-05", "2024-02", 1, 1.0, 0.0)]
