"""Results stay exact when one customer holds a third of all sale rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from salescope.operators import categories, customers, overview, profit, quality, trends
from salescope.sources.tables import read_table


@pytest.fixture(scope="module")
def skewed_dir(spark, odd):
    """A copy of the odd tables whose sales are padded with re-numbered
    copies of the guest card's rows until that card holds a third of them."""
    base = read_table(spark, odd, "retail_sales")
    n = base.count()
    hot = base.where("customer_id = 1000")
    copies = max(1, (n // 2) // max(hot.count(), 1))
    pad = (hot.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(copies))))
           .withColumn("id", F.col("id") + F.col("_k") * 10_000_000).drop("_k"))
    skewed = base.unionByName(pad)
    out = tempfile.mkdtemp(prefix="salescope-skew-")
    pq.write_table(skewed.toArrow(), os.path.join(out, "retail_sales.parquet"))
    for t in ("products", "customer_profiles", "category_margins"):
        shutil.copy(os.path.join(odd, f"{t}.parquet"), os.path.join(out, f"{t}.parquet"))
    share = skewed.where("customer_id = 1000").count() / skewed.count()
    assert share >= 1 / 3
    return out


CASES = [
    (overview.top_customers, overview.TOP_CUSTOMERS_SQL, []),
    (overview.overview_stats, overview.OVERVIEW_STATS_SQL, []),
    (customers.rfm_customer_scores, customers.RFM_CUSTOMER_SCORES_SQL, []),
    (customers.demographic_segments, customers.DEMOGRAPHIC_SEGMENTS_SQL, []),
    (customers.cohort_retention, customers.COHORT_RETENTION_SQL, []),
    (customers.new_vs_returning_monthly, customers.NEW_VS_RETURNING_MONTHLY_SQL, []),
    (customers.geographic_sales, customers.GEOGRAPHIC_SALES_SQL, ["customer_profiles"]),
    (customers.customer_360, customers.CUSTOMER_360_SQL, ["customer_profiles"]),
    (customers.customer_purchase_gaps, customers.CUSTOMER_PURCHASE_GAPS_SQL, []),
    (categories.cross_sell, categories.CROSS_SELL_SQL, []),
    (categories.category_pair_affinity, categories.CATEGORY_PAIR_AFFINITY_SQL, []),
    (categories.category_prices, categories.CATEGORY_PRICES_SQL, []),
    (profit.profit_by_segment, profit.PROFIT_BY_SEGMENT_SQL, []),
    (quality.sales_current_rows, quality.SALES_CURRENT_ROWS_SQL, []),
    (trends.daily_growth_filled, trends.DAILY_GROWTH_FILLED_SQL, []),
]


@pytest.mark.parametrize("fn,sql,extra", CASES, ids=[c[0].__name__ for c in CASES])
def test_exact_under_skew(spark, skewed_dir, fn, sql, extra):
    sales = read_table(spark, skewed_dir, "retail_sales").repartition(8)
    df = fn(sales, *[read_table(spark, skewed_dir, t) for t in extra])
    assert_same_rows(df, sql, skewed_dir)


def test_heavy_hitter_finds_the_guest_card(spark, skewed_dir):
    sales = read_table(spark, skewed_dir, "retail_sales")
    got = {r.customer_id: r.estimated_rows for r in customers.heavy_hitter_customers(sales).collect()}
    assert got[1000] == sales.where("customer_id = 1000").count()
