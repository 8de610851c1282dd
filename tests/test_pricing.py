"""Prices, refunds and payments: answers worked out by hand on made-up rows, and the check statements."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows

from salescope.operators import payments, pricing
from salescope.schema import PAYMENT_SCHEMA, SALES_SCHEMA
from salescope.sources.tables import read_table


def _sales(spark, rows):
    """Rows of (date, product, quantity, price); each line total is quantity times price."""
    return spark.createDataFrame([(i, dt.date.fromisoformat(day), None, 1, None, None, "x", n, price, None, n * price, product,
                                   dt.datetime(2025, 1, 1)) for i, (day, product, n, price) in enumerate(rows)], SALES_SCHEMA)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_equal_their_statements(spark, folder, request):
    path = request.getfixturevalue(folder)
    sales, products, tills = (read_table(spark, path, name) for name in ("retail_sales", "products", "pos_transactions"))
    assert_same_rows(pricing.revenue_change_drivers(sales, products), pricing.REVENUE_CHANGE_DRIVERS_SQL, path)
    assert_same_rows(pricing.price_change_response(sales), pricing.PRICE_CHANGE_RESPONSE_SQL, path)
    assert_same_rows(pricing.refunds_without_purchase(sales), pricing.REFUNDS_WITHOUT_PURCHASE_SQL, path)
    assert_same_rows(payments.store_payment_anomalies(tills), payments.STORE_PAYMENT_ANOMALIES_SQL, path)
    assert_same_rows(payments.shared_loyalty_cards(tills), payments.SHARED_LOYALTY_CARDS_SQL, path)


def test_effects_add_up(spark):
    products = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "product_id long, category string")
    sales = _sales(spark, [("2023-05-01", 1, 10, 2.0), ("2024-05-01", 1, 8, 3.0), ("2024-01-01", 2, 1, 5.0),
                           ("2023-01-01", 3, 2, 4.0), ("2024-01-01", 3, -1, 4.0), ("2022-01-01", 1, 9, 9.0), ("2023-01-01", 9, 1, 1.0)])
    found = {r.category: tuple(r)[1:] for r in pricing.revenue_change_drivers(sales, products).collect()}
    assert found == {"a": (20.0, 29.0, 8.0, -4.0, 5.0), "b": (8.0, -4.0, 0.0, 0.0, -12.0), None: (1.0, 0.0, 0.0, 0.0, -1.0)}


def test_price_periods_count_months_without_sales(spark):
    sales = _sales(spark, [("2023-01-05", 1, 6, 2.0), ("2023-03-05", 1, 2, 2.0), ("2023-05-01", 1, 2, 3.0), ("2023-05-02", 1, 1, 2.0),
                           ("2023-05-03", 1, 1, 3.0), ("2023-06-01", 1, -1, 3.0), ("2023-08-01", 1, 9, 3.0), ("2023-09-01", 1, -5, 3.0)])
    # January to April at 2.00: 8 units in 4 months; May to August at 3.00: 12 units in 4 months.
    assert [tuple(r) for r in pricing.price_change_response(sales).collect()] == [(1, "2023-05", 2.0, 3.0, 4, 4, 2.0, 3.0, 1.0)]


def test_a_later_purchase_covers_no_earlier_refund(spark):
    sales = _sales(spark, [("2024-01-01", 1, -2, 1.0), ("2024-01-02", 1, 3, 1.0), ("2024-01-03", 1, -1, 1.0), ("2024-01-04", 1, -1, 1.0),
                           ("2024-01-04", 1, -2, 1.5), ("2024-01-05", 2, 1, 1.0), ("2024-01-05", 2, -1, 1.0)])
    found = sorted(tuple(r)[1:] for r in pricing.refunds_without_purchase(sales).collect())
    assert found == [(1, dt.date(2024, 1, 1), 2, 2, 2.0), (1, dt.date(2024, 1, 4), 3, 1, 4.0)]


def _payment(id, store, at, amount=1.0, card=1, received=None):
    at = dt.datetime.fromisoformat(at)
    return (id, card, store, "card", amount, at, received or at)


def test_a_day_at_the_limit_is_no_anomaly(spark):
    # Mondays with deviations 0, 0.1, 0.1, 0.1 and 0.5 from the median: the last is exactly five times 0.1.
    amounts = {"2024-01-01": 10.0, "2024-01-08": 9.9, "2024-01-15": 10.1, "2024-01-22": 9.9, "2024-01-29": 10.5}
    rows = [_payment(i, "A", f"{day}T12:00", amount) for i, (day, amount) in enumerate(amounts.items())]
    assert payments.store_payment_anomalies(spark.createDataFrame(rows, PAYMENT_SCHEMA)).collect() == []
    rows[-1] = _payment(4, "A", "2024-01-29T12:00", 10.51)
    found = payments.store_payment_anomalies(spark.createDataFrame(rows, PAYMENT_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("A", dt.date(2024, 1, 29), 1, 10.51, 10.0, 0.51, 0.1)]


def test_cards_in_two_stores_at_once(spark):
    rows = [_payment(1, "A", "2024-01-01T12:09"), _payment(2, "B", "2024-01-01T12:19"), _payment(3, "A", "2024-01-01T12:40"),
            _payment(4, "A", "2024-01-01T13:00", card=2), _payment(5, "B", "2024-01-01T13:10:01", card=2),
            _payment(6, "C", "2024-01-01T12:00", card=3), _payment(6, "D", "2024-01-01T12:01", card=3, received=dt.datetime(2025, 1, 1)),
            _payment(7, None, "2024-01-01T12:01", card=3), _payment(8, "A", "2024-01-01T12:10", card=1)]
    found = payments.shared_loyalty_cards(spark.createDataFrame(rows, PAYMENT_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(1, 4, 3, 2, dt.datetime(2024, 1, 1, 12, 9), dt.datetime(2024, 1, 1, 12, 19))]
