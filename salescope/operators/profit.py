"""Profitability: overall, per category, month, product, customer segment,
city and catalogued product.

A row's profit is its total minus unit cost times quantity, in exact cents;
it is NULL when the unit cost is NULL, and sums skip such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.bands import age_group, age_group_sql
from salescope.functions.dates import month_key
from salescope.functions.joins import bounded_broadcast
from salescope.functions.money import (COST_CENTS_SQL, MONEY_MEAN_SQL, MONEY_SUM_SQL,
                                       PROFIT_CENTS_SQL, cents, cost_cents, from_cents,
                                       money_mean, money_sum, pct, profit_cents)

_REV = MONEY_SUM_SQL.format(c="total_sale")
_COST = f"CAST(sum({COST_CENTS_SQL}) AS DOUBLE) / 100.0"
_PROFIT = f"CAST(sum({PROFIT_CENTS_SQL}) AS DOUBLE) / 100.0"
_PROFIT_AVG = f"CAST(sum({PROFIT_CENTS_SQL}) AS DOUBLE) / 100.0 / nullif(count({PROFIT_CENTS_SQL}), 0)"


def _profit_measures():
    p = profit_cents()
    return [money_sum("total_sale").alias("revenue"),
            from_cents(F.sum(cost_cents())).alias("total_cogs"),
            from_cents(F.sum(p)).alias("profit"),
            F.try_divide(from_cents(F.sum(p)), F.count(p)).alias("avg_profit_per_transaction"),
            F.count(F.lit(1)).alias("transaction_count")]


PROFIT_OVERALL_SQL = f"""
WITH g AS (SELECT {_REV} AS total_revenue, {_COST} AS total_cogs, {_PROFIT} AS total_profit,
                  {_PROFIT_AVG} AS avg_profit_per_transaction, count(*) AS total_transactions
           FROM retail_sales)
SELECT total_revenue, total_cogs, total_profit,
       total_profit / nullif(total_revenue, 0) * 100 AS overall_margin_pct,
       avg_profit_per_transaction, total_transactions FROM g
"""


def profit_overall(sales: DataFrame) -> DataFrame:
    """One row: revenue, cost of goods, profit, margin, mean profit per row
    and the row count."""
    g = sales.agg(*_profit_measures())
    return g.select(F.col("revenue").alias("total_revenue"), "total_cogs",
                    F.col("profit").alias("total_profit"),
                    pct(F.col("profit"), F.col("revenue")).alias("overall_margin_pct"),
                    "avg_profit_per_transaction",
                    F.col("transaction_count").alias("total_transactions"))


PROFIT_BY_CATEGORY_SQL = f"""
WITH g AS (SELECT category, {_REV} AS revenue, {_COST} AS total_cogs, {_PROFIT} AS profit,
                  {_PROFIT_AVG} AS avg_profit_per_transaction, count(*) AS transaction_count
           FROM retail_sales GROUP BY category)
SELECT category, revenue, total_cogs, profit, profit / nullif(revenue, 0) * 100 AS margin_pct,
       avg_profit_per_transaction, transaction_count
FROM g ORDER BY profit DESC NULLS LAST, category NULLS LAST
"""


def profit_by_category(sales: DataFrame) -> DataFrame:
    """Revenue, cost, profit, margin and mean profit per category, most
    profitable first."""
    g = sales.groupBy("category").agg(*_profit_measures())
    return (g.select("category", "revenue", "total_cogs", "profit",
                     pct(F.col("profit"), F.col("revenue")).alias("margin_pct"),
                     "avg_profit_per_transaction", "transaction_count")
            .orderBy(F.desc_nulls_last("profit"), F.asc_nulls_last("category")))


PROFIT_BY_MONTH_SQL = f"""
WITH g AS (SELECT strftime(sale_date, '%Y-%m') AS month, {_REV} AS revenue, {_COST} AS total_cogs,
                  {_PROFIT} AS profit, count(*) AS transaction_count
           FROM retail_sales GROUP BY 1)
SELECT month, revenue, total_cogs, profit, profit / nullif(revenue, 0) * 100 AS margin_pct,
       transaction_count
FROM g ORDER BY month NULLS LAST
"""


def profit_by_month(sales: DataFrame) -> DataFrame:
    """Monthly revenue, cost, profit and margin in month order."""
    g = sales.groupBy(month_key("sale_date").alias("month")).agg(*_profit_measures())
    return (g.select("month", "revenue", "total_cogs", "profit",
                     pct(F.col("profit"), F.col("revenue")).alias("margin_pct"),
                     "transaction_count")
            .orderBy(F.asc_nulls_last("month")))


TOP_PRODUCTS_SQL = f"""
WITH g AS (
  SELECT category, price_per_unit, cogs,
         CAST(floor(price_per_unit * 100 + 0.5) AS BIGINT) AS pc,
         CAST(floor(cogs * 100 + 0.5) AS BIGINT) AS cc,
         CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
         {_PROFIT} AS total_profit_contribution, count(*) AS transaction_count
  FROM retail_sales GROUP BY category, price_per_unit, cogs HAVING count(*) >= 5)
SELECT category, price_per_unit, CAST(pc - cc AS DOUBLE) / 100.0 AS unit_profit,
       (CAST(pc - cc AS DOUBLE) / 100.0) / nullif(price_per_unit, 0) * 100 AS unit_margin_pct,
       total_quantity_sold, total_profit_contribution, transaction_count
FROM g ORDER BY total_profit_contribution DESC NULLS LAST, category NULLS LAST,
         price_per_unit NULLS LAST, cogs NULLS LAST
LIMIT 20
"""


def top_products(sales: DataFrame, k: int = 20, min_transactions: int = 5) -> DataFrame:
    """The k most profitable products, a product being a (category, unit
    price, unit cost) combination sold at least ``min_transactions`` times."""
    g = (sales.groupBy("category", "price_per_unit", "cogs")
         .agg(F.sum("quantity").cast("long").alias("total_quantity_sold"),
              from_cents(F.sum(profit_cents())).alias("total_profit_contribution"),
              F.count(F.lit(1)).alias("transaction_count"))
         .where(F.col("transaction_count") >= min_transactions))
    unit_profit = from_cents(cents("price_per_unit") - cents("cogs"))
    return (g.orderBy(F.desc_nulls_last("total_profit_contribution"),
                      F.asc_nulls_last("category"), F.asc_nulls_last("price_per_unit"),
                      F.asc_nulls_last("cogs"))
            .limit(k)
            .select("category", "price_per_unit", unit_profit.alias("unit_profit"),
                    (F.try_divide(unit_profit, F.nullif(F.col("price_per_unit"), F.lit(0.0)))
                     * 100).alias("unit_margin_pct"),
                    "total_quantity_sold", "total_profit_contribution", "transaction_count"))


PROFIT_BY_SEGMENT_SQL = f"""
WITH c AS (SELECT customer_id, gender, age, sum({PROFIT_CENTS_SQL}) AS p, count(*) AS n
           FROM retail_sales GROUP BY customer_id, gender, age)
SELECT {age_group_sql('age')} AS age_group, gender, count(*) AS customer_count,
       CAST(sum(p) AS DOUBLE) / 100.0 / nullif(count(p), 0) AS avg_profit_per_customer,
       CAST(sum(p) AS DOUBLE) / 100.0 AS segment_total_profit,
       avg((CAST(p AS DOUBLE) / 100.0) / n) AS avg_profit_per_transaction
FROM c GROUP BY 1, 2 ORDER BY avg_profit_per_customer DESC NULLS LAST, 1, 2 NULLS LAST
"""


def profit_by_segment(sales: DataFrame) -> DataFrame:
    """Profit per customer and per transaction for each age group and gender.

    A customer here is a distinct (customer_id, gender, age) as recorded on
    the rows; the per-transaction figure is a mean of per-customer means."""
    c = (sales.groupBy("customer_id", "gender", "age")
         .agg(F.sum(profit_cents()).alias("p"), F.count(F.lit(1)).alias("n")))
    return (c.groupBy(age_group(F.col("age")).alias("age_group"), "gender")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.try_divide(from_cents(F.sum("p")), F.count("p")).alias("avg_profit_per_customer"),
                 from_cents(F.sum("p")).alias("segment_total_profit"),
                 F.avg(from_cents("p") / F.col("n")).alias("avg_profit_per_transaction"))
            .orderBy(F.desc_nulls_last("avg_profit_per_customer"), "age_group",
                     F.asc_nulls_last("gender")))


PRODUCT_PROFITABILITY_SQL = f"""
WITH g AS (SELECT product_id, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
                  {_REV} AS revenue, {_PROFIT} AS profit,
                  {MONEY_MEAN_SQL.format(c='price_per_unit')} AS avg_price
           FROM retail_sales WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT g.product_id, p.product_name, p.category, p.list_price, transactions, units, revenue,
       profit, profit / nullif(revenue, 0) * 100 AS margin_pct, avg_price,
       CASE WHEN profit IS NOT NULL THEN
            CAST(rank() OVER (ORDER BY profit DESC NULLS LAST) AS BIGINT) END AS profit_rank
FROM g LEFT JOIN products p USING (product_id)
"""


def product_profitability(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units, profit, margin, mean price and profit rank per product
    id sold, with its catalogue name, category and list price.

    The fact table is reduced to one row per product before the catalogue
    join; the global rank runs over those product rows."""
    g = (sales.where(F.col("product_id").isNotNull())
         .groupBy("product_id")
         .agg(F.count(F.lit(1)).alias("transactions"),
              F.sum("quantity").cast("long").alias("units"),
              money_sum("total_sale").alias("revenue"),
              from_cents(F.sum(profit_cents())).alias("profit"),
              money_mean("price_per_unit").alias("avg_price")))
    cat = bounded_broadcast(products.select("product_id", "product_name", "category",
                                            "list_price"))
    rank = F.when(F.col("profit").isNotNull(),
                  F.rank().over(Window.orderBy(F.desc_nulls_last("profit"))).cast("long"))
    return (g.join(cat, "product_id", "left")
            .select("product_id", "product_name", "category", "list_price", "transactions",
                    "units", "revenue", "profit",
                    pct(F.col("profit"), F.col("revenue")).alias("margin_pct"), "avg_price",
                    rank.alias("profit_rank")))
