"""Approximate queries stay inside their stated error bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from salescope.operators import categories, customers
from salescope.sources.tables import read_table


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_monthly_customers_within_three_percent(spark, dataset):
    sales = read_table(spark, os.path.join(data_root(), dataset), "retail_sales")
    exact = {r.month: r.c for r in sales.where("sale_date is not null")
             .groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("customer_id").alias("c"), F.count("*").alias("n")).collect()}
    for r in customers.approx_monthly_customers(sales).collect():
        if exact[r.month] < 100:
            assert r.approx_customers == exact[r.month]
        else:
            assert abs(r.approx_customers - exact[r.month]) <= 0.03 * exact[r.month]


def test_small_months_are_exact(spark, odd):
    sales = read_table(spark, odd, "retail_sales").where("customer_id % 7 = 0")
    got = customers.approx_monthly_customers(sales, exact_below=10**9).collect()
    exact = {r.month: r.c for r in sales.where("sale_date is not null")
             .groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("customer_id").alias("c")).collect()}
    assert {r.month: r.approx_customers for r in got} == exact


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_price_quartiles_rank_error(spark, dataset):
    sales = read_table(spark, os.path.join(data_root(), dataset), "retail_sales")
    prices = {}
    for r in sales.select("category", "price_per_unit").collect():
        prices.setdefault(r.category, []).append(r.price_per_unit)
    for r in categories.approx_category_prices(sales).collect():
        vals = sorted(prices[r.category])
        n = len(vals)
        assert r.min_price == vals[0] and r.max_price == vals[-1]
        for q, v in ((0.25, r.approx_p25), (0.5, r.approx_median), (0.75, r.approx_p75)):
            assert v in vals
            lo = vals.index(v)              # values below v
            hi = n - vals[::-1].index(v)    # values at or below v
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_heavy_hitters(spark, dataset):
    sales = read_table(spark, os.path.join(data_root(), dataset), "retail_sales")
    n = sales.count()
    counts = {r.customer_id: r.c for r in sales.where("customer_id is not null")
              .groupBy("customer_id").agg(F.count("*").alias("c")).collect()}
    got = {r.customer_id: r.estimated_rows for r in customers.heavy_hitter_customers(sales).collect()}
    for c, k in counts.items():
        if k > 0.01 * n:
            assert c in got
        if k < 0.009 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.001 * n
    assert 1000 in got
