"""Headline figures of a sales table.

All functions take the raw sale rows (repeats, corrections and refunds count
as stored) and return a lazy DataFrame.  Each is one aggregation with partial
(map-side) combining, so a hot customer or category costs no more than any
other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.money import (MONEY_MEAN_SQL, MONEY_SUM_SQL, cents,
                                       from_cents, is_refund, money_mean, money_sum)

OVERVIEW_STATS_SQL = f"""
SELECT count(*) AS total_records,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT category) AS unique_categories,
       strftime(min(sale_date), '%Y-%m-%d') || ' - ' || strftime(max(sale_date), '%Y-%m-%d')
           AS date_range,
       round({MONEY_SUM_SQL.format(c='total_sale')}, 2) AS total_revenue,
       round({MONEY_SUM_SQL.format(c='total_sale')} / nullif(count(*), 0), 2) AS avg_transaction,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold
FROM retail_sales
"""


def overview_stats(sales: DataFrame) -> DataFrame:
    """One row: rows, distinct customers and categories, date range, revenue,
    mean sale and units sold.

    Distinct categories are counted from a set (the category list is short),
    so only the customer count needs a distinct aggregation and the plan has
    no Expand step multiplying the input rows.
    """
    agg = sales.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.size(F.collect_set("category")).cast("long").alias("unique_categories"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.sum(cents("total_sale")).alias("revenue_cents"),
        F.sum("quantity").cast("long").alias("total_items_sold"),
    )
    revenue = from_cents("revenue_cents")
    return agg.select(
        "total_records", "unique_customers", "unique_categories",
        F.concat(F.date_format("first_date", "yyyy-MM-dd"), F.lit(" - "),
                 F.date_format("last_date", "yyyy-MM-dd")).alias("date_range"),
        F.round(revenue, 2).alias("total_revenue"),
        F.round(F.try_divide(revenue, F.col("total_records")), 2).alias("avg_transaction"),
        "total_items_sold",
    )


CATEGORY_BREAKDOWN_SQL = f"""
SELECT category, count(*) AS transactions,
       {MONEY_SUM_SQL.format(c='total_sale')} AS revenue,
       {MONEY_MEAN_SQL.format(c='total_sale')} AS avg_transaction,
       CAST(sum(quantity) AS BIGINT) AS items_sold
FROM retail_sales GROUP BY category
ORDER BY revenue DESC, category ASC NULLS LAST
"""


def category_breakdown(sales: DataFrame) -> DataFrame:
    """Transactions, revenue, mean sale and units per category as stored,
    largest revenue first."""
    return (sales.groupBy("category")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 money_sum("total_sale").alias("revenue"),
                 money_mean("total_sale").alias("avg_transaction"),
                 F.sum("quantity").cast("long").alias("items_sold"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category")))


GENDER_BREAKDOWN_SQL = f"""
SELECT gender, count(*) AS transactions,
       {MONEY_SUM_SQL.format(c='total_sale')} AS revenue,
       CAST(avg(age) AS DOUBLE) AS avg_age
FROM retail_sales GROUP BY gender
"""


def gender_breakdown(sales: DataFrame) -> DataFrame:
    """Transactions, revenue and mean buyer age per gender value as recorded
    on each row (a mean over rows, not customers)."""
    return (sales.groupBy("gender")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 money_sum("total_sale").alias("revenue"),
                 F.avg("age").alias("avg_age")))


TOP_CUSTOMERS_SQL = f"""
WITH c AS (
  SELECT customer_id, count(*) AS transaction_count,
         {MONEY_SUM_SQL.format(c='total_sale')} AS total_spent,
         {MONEY_MEAN_SQL.format(c='total_sale')} AS avg_per_transaction,
         string_agg(DISTINCT category, ', ' ORDER BY category) AS categories_bought
  FROM retail_sales GROUP BY customer_id)
SELECT * FROM c ORDER BY total_spent DESC, customer_id ASC NULLS LAST LIMIT 10
"""


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest total spend.

    Ranking needs only sums, so the first pass is a plain hash aggregation
    whose top k ids (k rows) are broadcast.  A second pass over the rows of
    those k customers alone computes their figures and category lists, so a
    set of categories is never collected for other customers.
    """
    order = [F.desc_nulls_last("spent_cents"), F.asc_nulls_last("customer_id")]
    top_ids = (sales.groupBy("customer_id")
               .agg(F.sum(cents("total_sale")).alias("spent_cents"))
               .orderBy(*order).limit(k).select("customer_id"))
    rows = sales.join(F.broadcast(top_ids), sales["customer_id"].eqNullSafe(top_ids["customer_id"]),
                      "left_semi")
    g = (rows.groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("transaction_count"),
              F.sum(cents("total_sale")).alias("spent_cents"),
              F.array_sort(F.collect_set("category")).alias("cats")))
    spent = from_cents("spent_cents")
    return (g.orderBy(*order)
            .select("customer_id", "transaction_count", spent.alias("total_spent"),
                    (spent / F.col("transaction_count")).alias("avg_per_transaction"),
                    F.nullif(F.array_join("cats", ", "), F.lit("")).alias("categories_bought")))


DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(DISTINCT customer_id) AS unique_customers,
       {MONEY_SUM_SQL.format(c='total_sale')} AS total_revenue,
       CAST(avg(age) AS DOUBLE) AS mean_age,
       {MONEY_MEAN_SQL.format(c='total_sale')} AS mean_sale
FROM retail_sales
"""


def dataset_summary(sales: DataFrame) -> DataFrame:
    """One row: rows, date range, customers, revenue, mean age, mean sale."""
    return sales.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count_distinct("customer_id").alias("unique_customers"),
        money_sum("total_sale").alias("total_revenue"),
        F.avg("age").alias("mean_age"),
        money_mean("total_sale").alias("mean_sale"))


VALUE_COUNTS_SQL = """
SELECT column_name, value, count(*) AS count FROM (
  SELECT 'category' AS column_name, category AS value FROM retail_sales
  UNION ALL SELECT 'gender', gender FROM retail_sales) t
WHERE value IS NOT NULL GROUP BY column_name, value
ORDER BY column_name, count DESC, value
"""


def value_counts(df: DataFrame, columns: tuple[str, ...] = ("category", "gender")) -> DataFrame:
    """Frequency of each non-NULL value of the given columns, most frequent first.

    One scan: every row becomes one (column, value) pair per column, and a
    single aggregation counts them all.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    return (df.select(pairs.alias("p")).select("p.*")
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("column_name", F.desc("count"), "value"))


TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category ASC NULLS LAST) AS BIGINT) AS rank,
       category, revenue, transactions
FROM (SELECT category, {MONEY_SUM_SQL.format(c='total_sale')} AS revenue,
             count(*) AS transactions
      FROM retail_sales GROUP BY category) t
ORDER BY rank LIMIT 5
"""


def top_categories(sales: DataFrame, k: int = 5) -> DataFrame:
    """The report's ranked list of the k categories with the most revenue.

    The rank is numbered over the k kept rows only, so the window is tiny.
    """
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_last("category")]
    top = (sales.groupBy("category")
           .agg(money_sum("total_sale").alias("revenue"),
                F.count(F.lit(1)).alias("transactions"))
           .orderBy(*order).limit(k))
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
            .select("rank", "category", "revenue", "transactions").orderBy("rank"))


FILTER_TRANSACTIONS_SQL = """
SELECT * FROM retail_sales
WHERE total_sale BETWEEN 1.0 AND 10000.0 AND NOT (quantity < 0 OR total_sale < 0)
"""


def filter_transactions(sales: DataFrame, lo: float = 1.0, hi: float = 10000.0,
                        exclude_refunds: bool = True) -> DataFrame:
    """Keep rows whose total lies in [lo, hi] and, optionally, that are not
    refunds (negative quantity or total).  A plain filter: Catalyst pushes the
    bounds into the Parquet scan."""
    cond = F.col("total_sale").between(lo, hi)
    if exclude_refunds:
        cond = cond & ~is_refund()
    return sales.where(cond)
