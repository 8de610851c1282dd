"""The seeded generator: same rows for any partitioning, right ranges and
distributions (checked statistically on 40,000 rows)."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from salescope.operators.generate import generate_sales
from salescope.sources.tables import read_table


@pytest.fixture(scope="module")
def catalog(spark, small):
    return read_table(spark, small, "category_margins")


@pytest.fixture(scope="module")
def big(spark, catalog):
    return generate_sales(spark, catalog, n=40000, seed=7, partitions=5).cache()


def test_same_rows_for_any_partitioning(spark, catalog):
    a = generate_sales(spark, catalog, n=3000, seed=3, partitions=2)
    b = generate_sales(spark, catalog, n=3000, seed=3, partitions=9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate_sales(spark, catalog, n=3000, seed=4, partitions=2)
    assert a.exceptAll(c).count() > 0


def test_ranges_and_rules(big, catalog):
    cat = {r.category: r for r in catalog.collect()}
    rows = big.collect()
    assert sorted(r.id for r in rows) == list(range(1, 40001))
    for r in rows:
        c = cat[r.category]
        assert dt.date(2023, 1, 1) <= r.sale_date <= dt.date(2024, 12, 30)
        assert "08:00:00" <= r.sale_time <= "21:59:59"
        assert 1001 <= r.customer_id <= 9999 and 18 <= r.age <= 80
        assert c.min_qty <= r.quantity <= c.max_qty
        assert c.min_price <= r.price_per_unit <= c.max_price
        price = Decimal(str(r.price_per_unit))
        cogs = (price * (1 - Decimal(str(c.margin_rate)))).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert Decimal(str(r.cogs)) == cogs
        assert Decimal(str(r.total_sale)) == price * r.quantity
        assert all(v is not None for v in r)


def test_distributions(big, catalog):
    n = 40000
    male = big.where("gender = 'Male'").count() / n
    assert abs(male - 0.5) < 0.02
    bands = [(18, 24, .15), (25, 34, .25), (35, 44, .25), (45, 54, .20), (55, 65, .10), (66, 80, .05)]
    for lo, hi, share in bands:
        got = big.where(F.col("age").between(lo, hi)).count() / n
        assert abs(got - share) < 0.015, (lo, hi, got)
    k = catalog.count()
    for r in big.groupBy("category").count().collect():
        assert abs(r["count"] / n - 1 / k) < 0.015
    days = big.select(F.dayofweek("sale_date").alias("d")).groupBy("d").count().collect()
    assert all(abs(r["count"] / n - 1 / 7) < 0.015 for r in days)
