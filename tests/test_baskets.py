"""Basket analyses: answers worked out by hand on made-up baskets, and the check statements."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from conftest import assert_same_rows

from salescope.operators import baskets
from salescope.sources.tables import read_table

LINES = "basket_id long, line_no long, bought_at timestamp_ntz, customer_id long, product_id long, quantity long, price_per_unit double"


def _lines(spark, baskets_held):
    """One basket per list of products, all on one day."""
    rows = [(b, i, dt.datetime(2024, 1, 1), b, p, 1, 1.0) for b, held in enumerate(baskets_held) for i, p in enumerate(held)]
    return spark.createDataFrame(rows, LINES)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_basket_analyses_equal_their_statements(spark, folder, request):
    path = request.getfixturevalue(folder)
    lines, products = read_table(spark, path, "basket_lines"), read_table(spark, path, "products")
    assert_same_rows(baskets.basket_category_rules(lines, products), baskets.BASKET_CATEGORY_RULES_SQL, path)
    assert_same_rows(baskets.also_bought_products(lines), baskets.ALSO_BOUGHT_PRODUCTS_SQL, path)
    assert_same_rows(baskets.customer_product_offers(lines, products), baskets.CUSTOMER_PRODUCT_OFFERS_SQL, path)
    assert_same_rows(baskets.first_purchase_products(lines), baskets.FIRST_PURCHASE_PRODUCTS_SQL, path)


@pytest.mark.parametrize("total, expected", [(700, True), (701, False)])
def test_one_in_a_hundred_is_counted_exactly(spark, total, expected):
    # Seven baskets hold both categories: exactly one in a hundred of 700, less of 701.
    products = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "product_id long, category string")
    lines = _lines(spark, [[1, 2, 3]] * 7 + [[1]] * 93 + [[2, 99]] * (total - 100))
    rules = {(r.antecedent, r.consequent): r for r in baskets.basket_category_rules(lines, products).collect()}
    assert (set(rules) == {("a", "b"), ("b", "a")}) == expected and bool(rules) == expected
    if expected:
        assert (rules["a", "b"].baskets, rules["a", "b"].support, rules["a", "b"].confidence) == (7, 0.01, 0.07)


def test_frequent_sets_of_any_size(spark):
    rng = random.Random(1)
    held = [rng.sample(range(8), rng.randint(1, 8)) for _ in range(60)]
    products = spark.createDataFrame([(i, "cdabhgfe"[i]) for i in range(8)], "product_id long, category string")
    sets = Counter(s for h in held for n in range(1, 9) for s in combinations(sorted("cdabhgfe"[i] for i in h), n))
    expected = {(" + ".join(c for c in s if c != last), last): n for s, n in sets.items() for last in s if len(s) > 1 and 10 * n >= 60}
    found = baskets.basket_category_rules(_lines(spark, held), products, one_in=10).collect()
    assert {(r.antecedent, r.consequent): r.baskets for r in found} == expected and len(found) == len(expected)


def test_large_baskets_are_paired_in_blocks(spark):
    rng = random.Random(3)
    held = [rng.sample(range(40), n) for n in (1, 2, 7, 8, 9, 23, 40, 40)]
    expected = Counter((a, b) for h in held for a in h for b in h if a <= b)
    for paired in (1, 8, 64):
        found = baskets.shared_baskets(_lines(spark, held), paired).collect()
        assert len(found) == len(expected) and {(r.a, r.b): r.baskets for r in found} == expected


def test_also_bought_and_offers_by_hand(spark):
    # 1 and 2 share three baskets of the five that hold either; 1 and 3 share only two.
    lines = _lines(spark, [[1, 2], [1, 2, 2], [1, 2, 3], [1, 3], [1], [4]])
    listed = [tuple(r) for r in baskets.also_bought_products(lines).collect()]
    assert sorted(listed) == [(1, 1, 2, 3, 0.6), (2, 1, 1, 3, 0.6)]
    products = spark.createDataFrame([(1, None), (2, dt.date(2025, 1, 1)), (3, None)], "product_id long, retired_on date")
    offers = sorted(tuple(r) for r in baskets.customer_product_offers(lines, products).collect())
    assert offers == [(3, 1, 2, 0.6), (4, 1, 2, 0.6)]
    assert baskets.customer_product_offers(lines, products, day="2025-01-01").collect() == []


def test_first_purchases_by_hand(spark):
    def line(basket, customer, day, product, price=2.0):
        return (basket, 1, dt.datetime(2024, 1, 1, 23) + dt.timedelta(days=day), customer, product, 2, price)
    rows = [line(1, 1, 0, 7), line(1, 1, 0, 7), line(2, 1, 0, 8), line(3, 1, 90, 9), line(4, 1, 91, 9),
            line(5, 2, 1, 7), line(6, 3, 2, 7), line(7, 4, 91, 5)]
    found = {r.product_id: tuple(r)[1:] for r in baskets.first_purchase_products(spark.createDataFrame(rows, LINES)).collect()}
    # Customer 3's follow-up ends after the last day; customer 1 came back on the last day that counts.
    assert found == {7: (2, 1, 0.5, 2.0), 8: (1, 1, 1.0, 4.0)}
