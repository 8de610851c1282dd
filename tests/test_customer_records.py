"""Persons behind accounts, repurchase scores and the combined sales table.  Rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows

from salescope.operators import profiles, quality
from salescope.plans import jobs
from salescope.schema import PROFILE_SCHEMA, SALES_SCHEMA
from salescope.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_master_records_equal_their_statement(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(jobs.customer_master(spark, path), profiles.CUSTOMER_MASTER_SQL, path)


def test_a_chain_of_emails_is_one_person(spark):
    def version(id, email, year, city=None):
        return (id, email, city, None, None, dt.date(2000 + id % 7, 1, 1), dt.datetime(year, 1, 1))
    rows = [version(i, f"Mail{i}@x.org ", 2020) for i in range(10, 40)] + [version(i, f" mail{i + 1}@X.org", 2021) for i in range(10, 39)]
    rows += [version(5, None, 2020), version(6, " ", 2020, " "), version(12, None, 2022, " Zoë ")]
    df = spark.createDataFrame(rows + rows[:9], PROFILE_SCHEMA)
    found = {r.person_id: tuple(r)[1:] for r in profiles.customer_master(df, profiles.customer_persons(df)).collect()}
    assert found == {5: (1, None, None, dt.date(2005, 1, 1)), 6: (1, None, None, dt.date(2006, 1, 1)),
                     10: (30, "mail39@x.org", "zoë", dt.date(2000, 1, 1))}


def test_feed_and_files_become_one_table(spark, small):
    products = spark.createDataFrame([("Toys",)], "category string")
    feed = spark.createDataFrame([(1, dt.date(2024, 1, 1), None, None, "m", 200, " toys", 1, 1.0, None, 1.0, 7, dt.datetime(2024, 1, 2))], SALES_SCHEMA)

    def line(id, file_name, line_no, category="TOYS", day=dt.date(2024, 1, 1)):
        return (id, day, None, None, "Female", 30, category, line_no, 1.0, None, 1.0, file_name, line_no)
    lines = [line(1, "exports/A/sales_20240105_a_1.csv", 1), line(2, "exports/B/sales_20240103_a_1.csv", 2), line(2, "exports/A/sales_20240104_a_1.csv", 3),
             line(2, "exports/A/sales_20240104_a_1.csv", 4), line(None, "exports/A/sales_20240104_a_1.csv", 5), line(3, "f", 6, "Cars")]
    exported = spark.createDataFrame(lines, "id long, sale_date date, sale_time string, customer_id long, gender string, age long, category string, "
                                            "quantity long, price_per_unit double, cogs double, total_sale double, file_name string, line_no long")
    kept, quarantined = quality.all_sources(feed, exported, products)
    assert sorted((r.id, r.gender, r.age, r.category, r.quantity, r.product_id, r.source) for r in kept.collect()) \
        == [(1, "Male", None, "Toys", 1, 7, "feed"), (2, "Female", 30, "Toys", 4, None, "files")]
    assert {r.quantity for r in quarantined.collect()} == {5, 6}
    whole = jobs.sales_all_sources(spark, small)
    conformed = quality.sales_conform(read_table(spark, small, "retail_sales"), read_table(spark, small, "products"))
    assert whole.count() == whole.select("id").distinct().count() > whole.where("source = 'feed'").count() == conformed.count()
