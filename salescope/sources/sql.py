"""Ad-hoc and saved SQL over registered sales tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_query(spark: SparkSession, text: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run an ad-hoc SQL text (Spark's dialect) against the registered
    tables; named parameters (``:name``) are bound from ``args``."""
    return spark.sql(text, args=args) if args else spark.sql(text)


def register_transactions(spark: SparkSession, payments: DataFrame,
                          name: str = "transactions") -> None:
    """Register the payment messages as the ``transactions`` view that the
    saved queries read (customer_id, total_amount, transaction_date, ...)."""
    payments.createOrReplaceTempView(name)


# Saved query: the ten customers with the largest total payments.  Amounts are
# summed in whole cents so the order does not depend on partitioning.
SAVED_TOP_CUSTOMERS_SQL = """
SELECT customer_id,
       CAST(sum(CAST(floor(total_amount * 100 + 0.5) AS BIGINT)) AS DOUBLE) / 100.0 AS total_spent
FROM transactions
GROUP BY customer_id
ORDER BY total_spent DESC NULLS LAST, customer_id ASC NULLS LAST
LIMIT 10
"""

# Saved query: payment revenue per calendar month, in month order.
SAVED_MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST(sum(CAST(floor(total_amount * 100 + 0.5) AS BIGINT)) AS DOUBLE) / 100.0
           AS monthly_revenue
FROM transactions
GROUP BY 1
ORDER BY month
"""


def saved_top_customers(spark: SparkSession, payments: DataFrame) -> DataFrame:
    register_transactions(spark, payments)
    return sql_query(spark, SAVED_TOP_CUSTOMERS_SQL)


def saved_monthly_sales(spark: SparkSession, payments: DataFrame) -> DataFrame:
    register_transactions(spark, payments)
    return sql_query(spark, SAVED_MONTHLY_SALES_SQL)


# Example ad-hoc question over the whole sales table: revenue per category and year.
EXAMPLE_AD_HOC_SQL = """
SELECT category, year(sale_date) AS sale_year, count(*) AS transactions,
       CAST(sum(CAST(floor(total_sale * 100 + 0.5) AS BIGINT)) AS DOUBLE) / 100.0 AS revenue
FROM retail_sales
GROUP BY category, year(sale_date)
HAVING count(*) >= :min_rows
ORDER BY revenue DESC NULLS LAST, category NULLS LAST, sale_year
"""


def example_ad_hoc(spark: SparkSession, min_rows: int = 1) -> DataFrame:
    return sql_query(spark, EXAMPLE_AD_HOC_SQL, {"min_rows": min_rows})

# The saved queries over the payment table as DuckDB sees it.
SAVED_TOP_CUSTOMERS_DUCKDB_SQL = SAVED_TOP_CUSTOMERS_SQL.replace("FROM transactions",
                                                                 "FROM pos_transactions")
SAVED_MONTHLY_SALES_DUCKDB_SQL = SAVED_MONTHLY_SALES_SQL.replace("FROM transactions",
                                                                 "FROM pos_transactions")
EXAMPLE_AD_HOC_DUCKDB_SQL = EXAMPLE_AD_HOC_SQL.replace(":min_rows", "1")
