"""Sales as they were at a point in time: with the profile valid on the day of sale, and revenue
as it was known at each month end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import month_key
from salescope.functions.joins import bounded_broadcast
from salescope.functions.money import cents, from_cents, profit_cents
from salescope.functions.text import normalize_city
from salescope.operators.profiles import latest_per_key
from salescope.operators.quality import sales_current_rows

SALES_ENRICHED_SQL = """
WITH cur AS (SELECT * FROM retail_sales QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1),
  p AS (SELECT DISTINCT customer_id, updated_at, city, age FROM customer_profiles),
  valid AS (SELECT id, max(updated_at) AS updated_at FROM cur JOIN p USING (customer_id)
            WHERE CAST(updated_at AS DATE) <= sale_date GROUP BY id)
SELECT cur.id, sale_date, cur.customer_id, cur.product_id, quantity, total_sale,
       total_sale - cogs * quantity AS profit, product_name, products.category,
       valid.updated_at AS profile_updated_at, lower(trim(nfc_normalize(p.city), ' \t\n\r\v\f')) AS city, p.age
FROM cur LEFT JOIN valid USING (id) LEFT JOIN p ON p.customer_id = cur.customer_id AND p.updated_at = valid.updated_at
LEFT JOIN products ON products.product_id = cur.product_id
"""


def sales_enriched(sales: DataFrame, profiles: DataFrame, products: DataFrame) -> DataFrame:
    """Each current sale with its profit, its product, and the buyer's profile on the day of sale.

    The profile is the customer's latest version up to the end of that day, so later versions
    never change earlier sales.  A customer's versions, at most one a day, travel as one row;
    so the join is a plain one on the customer, whose sales may be split over many tasks.
    """
    versions = latest_per_key(
        profiles.select("customer_id", "updated_at", "city", "age", F.to_date("updated_at").alias("valid_from")),
        ["customer_id", "valid_from"], "updated_at").where("customer_id IS NOT NULL")
    by_customer = versions.select("customer_id", "valid_from", "updated_at", normalize_city("city").alias("city"), "age") \
        .groupBy("customer_id").agg(F.collect_list(F.struct("valid_from", "updated_at", "city", "age")).alias("versions"))
    valid = F.array_max(F.filter("versions", lambda v: v["valid_from"] <= F.col("sale_date")))
    catalogue = bounded_broadcast(products.select("product_id", "product_name", "category"))
    return sales_current_rows(sales).drop("category", "age").join(by_customer, "customer_id", "left") \
        .withColumn("profile", valid).join(catalogue, "product_id", "left") \
        .select("id", "sale_date", "customer_id", "product_id", "quantity", "total_sale",
                from_cents(profit_cents()).alias("profit"), "product_name", "category",
                F.col("profile.updated_at").alias("profile_updated_at"), "profile.city", "profile.age")


REVENUE_RESTATEMENTS_SQL = """
WITH months AS (SELECT unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)),
                                              INTERVAL 1 MONTH)) AS m FROM retail_sales),
  counting AS (SELECT m, id, sale_date, total_sale FROM months JOIN retail_sales ON loaded_at < m + INTERVAL 1 MONTH
               QUALIFY row_number() OVER (PARTITION BY m, id ORDER BY loaded_at DESC) = 1),
  known AS (SELECT m, strftime(sale_date, '%Y-%m') AS sale_month, count(*) AS sales,
                   CAST(sum(CAST(floor(total_sale * 100 + 0.5) AS BIGINT)) AS BIGINT) AS cents
            FROM counting WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT strftime(k.m, '%Y-%m') AS known_month, k.sale_month, k.sales, k.cents / 100 AS revenue,
       (k.cents - b.cents) / 100 AS restated
FROM known k LEFT JOIN known b ON b.sale_month = k.sale_month AND b.m = k.m - INTERVAL 1 MONTH
"""


def revenue_restatements(sales: DataFrame) -> DataFrame:
    """Each sale month's revenue as it was known at every month end since.

    Of a sale's versions loaded in one month only the last matters.  It adds its amount in that
    month and takes it off again in the month that brings the next version.  So versions become
    a few plus and minus entries per pair of months, and a running sum over them gives what was
    known.  ``restated`` is the change from the month before, NULL for a sale month's first row.
    """
    month = F.trunc("loaded_at", "month")
    versions = latest_per_key(sales.select("id", "sale_date", "total_sale", "loaded_at", month.alias("known")),
                              ["id", "known"], "loaded_at")
    entries = F.array(F.struct(F.col("known"), F.lit(1).alias("sign")),
                      F.struct(F.col("replaced").alias("known"), F.lit(-1).alias("sign")))
    changes = versions.withColumn("replaced", F.lead("known").over(Window.partitionBy("id").orderBy("known"))) \
        .select(month_key("sale_date").alias("sale_month"), cents("total_sale").alias("cents"), F.inline(entries)) \
        .where("known IS NOT NULL").groupBy("known", "sale_month") \
        .agg(F.sum("sign").alias("sales"), F.sum(F.col("sign") * F.col("cents")).alias("cents"))
    # From here on there is at most one row per pair of months.
    by_sale_month = Window.partitionBy("sale_month").orderBy("known")
    until = F.coalesce(F.add_months(F.lead("known").over(by_sale_month), -1), F.max("known").over(Window.partitionBy()))
    states = changes.select("sale_month", "known", until.alias("until"), F.sum("sales").over(by_sale_month).alias("sales"),
                            F.sum("cents").over(by_sale_month).alias("cents")) \
        .withColumn("known", F.explode(F.sequence("known", "until", F.expr("INTERVAL 1 MONTH"))))
    before = F.when(F.lag("sales").over(by_sale_month) > 0, F.lag("cents").over(by_sale_month))
    return states.withColumn("restated", from_cents(F.col("cents") - before)) \
        .where("sales > 0 AND sale_month IS NOT NULL") \
        .select(month_key("known").alias("known_month"), "sale_month", "sales", from_cents("cents").alias("revenue"), "restated")
