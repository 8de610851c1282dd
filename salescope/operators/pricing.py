"""Prices: what moved revenue from one year to the next, and how demand follows a price change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import month_index
from salescope.functions.joins import bounded_broadcast
from salescope.functions.money import cents
from salescope.operators.quality import sales_current_rows

_CURRENT_SQL = """cur AS (SELECT * FROM retail_sales
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1)"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH {_CURRENT_SQL},
  p AS (SELECT product_id,
               coalesce(sum(quantity) FILTER (WHERE year(sale_date) = 2023), 0) AS ub,
               coalesce(sum(quantity) FILTER (WHERE year(sale_date) = 2024), 0) AS ua,
               coalesce(sum(total_sale) FILTER (WHERE year(sale_date) = 2023), 0) AS rb,
               coalesce(sum(total_sale) FILTER (WHERE year(sale_date) = 2024), 0) AS ra
        FROM cur WHERE product_id IS NOT NULL AND year(sale_date) IN (2023, 2024) GROUP BY product_id)
SELECT category, sum(rb) AS revenue_before, sum(ra) AS revenue_after,
       sum(CASE WHEN ub > 0 AND ua > 0 THEN (ra / ua - rb / ub) * ua ELSE 0 END) AS price_effect,
       sum(CASE WHEN ub > 0 AND ua > 0 THEN (ua - ub) * (rb / ub) ELSE 0 END) AS volume_effect,
       sum(CASE WHEN ub > 0 AND ua > 0 THEN 0 ELSE ra - rb END) AS assortment_effect
FROM p LEFT JOIN products USING (product_id) GROUP BY category
"""


def revenue_change_drivers(sales: DataFrame, products: DataFrame, before: int = 2023, after: int = 2024) -> DataFrame:
    """Split each category's revenue change between two years into three effects that add up to it.

    Products sold in both years changed in price (at the later year's units) and in volume (at
    the earlier year's price).  The whole change of products sold in one year only, or with no
    units left after refunds, is the effect of a changed assortment.
    """
    kept = sales_current_rows(sales).where(F.col("product_id").isNotNull() & F.year("sale_date").isin(before, after))

    def total(value: Column, year: int) -> Column:
        return F.coalesce(F.sum(F.when(F.year("sale_date") == year, value)), F.lit(0))

    units, amount = F.col("quantity"), cents("total_sale")
    per_product = kept.groupBy("product_id").agg(
        total(units, before).alias("ub"), total(units, after).alias("ua"),
        (total(amount, before) / 100).alias("rb"), (total(amount, after) / 100).alias("ra"))
    both = (F.col("ub") > 0) & (F.col("ua") > 0)
    # What the later year's units would have brought at the earlier price.
    at_old_price = F.try_divide(F.col("rb") * F.col("ua"), F.col("ub"))

    def effect(when_both: Column, otherwise: Column) -> Column:
        return F.sum(F.when(both, when_both).otherwise(otherwise))

    none = F.lit(0.0)
    return per_product.join(bounded_broadcast(products.select("product_id", "category")), "product_id", "left") \
        .groupBy("category").agg(
            F.sum("rb").alias("revenue_before"), F.sum("ra").alias("revenue_after"),
            effect(F.col("ra") - at_old_price, none).alias("price_effect"),
            effect(at_old_price - F.col("rb"), none).alias("volume_effect"),
            effect(none, F.col("ra") - F.col("rb")).alias("assortment_effect"))


PRICE_CHANGE_RESPONSE_SQL = f"""
WITH {_CURRENT_SQL},
  kept AS (SELECT *, year(sale_date) * 12 + month(sale_date) - 1 AS m FROM cur WHERE product_id IS NOT NULL AND sale_date IS NOT NULL),
  counts AS (SELECT product_id, m, price_per_unit AS price, count(*) AS n FROM kept
             WHERE price_per_unit > 0 AND quantity > 0 GROUP BY ALL),
  usual AS (SELECT product_id, m, price FROM counts QUALIFY row_number() OVER (PARTITION BY product_id, m ORDER BY n DESC, price DESC) = 1),
  moved AS (SELECT * FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY m) AS old FROM usual) t
            WHERE old IS NULL OR old <> price),
  ends AS (SELECT product_id, max(m) AS last FROM usual GROUP BY product_id),
  periods AS (SELECT product_id, m AS start, price, coalesce(lead(m) OVER (PARTITION BY product_id ORDER BY m), last + 1) - m AS months
              FROM moved JOIN ends USING (product_id)),
  sold AS (SELECT p.product_id, start, price, months, sum(quantity) / months AS units
           FROM periods p JOIN kept k ON k.product_id = p.product_id AND k.m >= start AND k.m < start + months
           GROUP BY p.product_id, start, price, months),
  pairs AS (SELECT *, lag(price) OVER w AS old_price, lag(months) OVER w AS months_before, lag(units) OVER w AS units_before
            FROM sold WINDOW w AS (PARTITION BY product_id ORDER BY start))
SELECT product_id, strftime(make_date(CAST(start // 12 AS BIGINT), CAST(start % 12 + 1 AS BIGINT), 1), '%Y-%m') AS month,
       old_price, price AS new_price, months_before, months AS months_after, units_before, units AS units_after,
       CASE WHEN units_before > 0 THEN ((units - units_before) / units_before) / ((price - old_price) / old_price) END AS elasticity
FROM pairs WHERE old_price IS NOT NULL
"""


def price_change_response(sales: DataFrame) -> DataFrame:
    """Units sold per month before and after each move of a product's usual price.

    The usual price of a month is the one most sale lines had (ties: the higher).  Months without
    a usual price belong to the running period and count in its length.  Sales are rolled up
    to a row per product and month first, so every later step works on a product's few months.
    """
    kept = sales_current_rows(sales).where("product_id IS NOT NULL AND sale_date IS NOT NULL")
    paid = (F.col("price_per_unit") > 0) & (F.col("quantity") > 0)
    months = kept.groupBy("product_id", month_index(F.col("sale_date")).alias("m"), "price_per_unit") \
        .agg(F.count_if(paid).alias("n"), F.sum("quantity").alias("units")) \
        .groupBy("product_id", "m").agg(
            F.max(F.when(F.col("n") > 0, F.struct("n", "price_per_unit")))["price_per_unit"].alias("price"),
            F.sum("units").alias("units"))
    product = Window.partitionBy("product_id").orderBy("m")
    last_price = F.last("price", ignorenulls=True).over(product.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("price").isNotNull() & (F.col("old").isNull() | (F.col("old") != F.col("price")))
    last_priced = F.max(F.when(F.col("price").isNotNull(), F.col("m"))).over(Window.partitionBy("product_id"))
    periods = months.withColumns({"old": last_price, "last": last_priced}) \
        .withColumn("period", F.count_if(starts).over(product)).where("period > 0 AND m <= last") \
        .groupBy("product_id", "period").agg(
            F.min("m").alias("start"), F.min_by("price", "m").alias("price"), F.sum("units").alias("units"), F.max("last").alias("last"))
    order = Window.partitionBy("product_id").orderBy("period")
    measured = periods.withColumn("months", F.coalesce(F.lead("start").over(order), F.col("last") + 1) - F.col("start")) \
        .withColumn("units", F.col("units") / F.col("months"))
    before = {f"{name}_before": F.lag(name).over(order) for name in ("price", "months", "units")}
    change = (F.col("price") - F.col("price_before")) / F.col("price_before")
    response = (F.col("units") - F.col("units_before")) / F.col("units_before")
    month = F.format_string("%04d-%02d", F.floor(F.col("start") / 12), F.col("start") % 12 + 1)
    return measured.withColumns(before).where("period > 1").select(
        "product_id", month.alias("month"), F.col("price_before").alias("old_price"), F.col("price").alias("new_price"),
        "months_before", F.col("months").alias("months_after"), "units_before", F.col("units").alias("units_after"),
        F.when(F.col("units_before") > 0, response / change).alias("elasticity"))


REFUNDS_WITHOUT_PURCHASE_SQL = f"""
WITH {_CURRENT_SQL},
  days AS (SELECT customer_id, product_id, sale_date AS day,
                  CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS bought,
                  CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned,
                  -sum(total_sale) FILTER (WHERE quantity < 0) AS refunded
           FROM cur WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL),
  lists AS (SELECT customer_id, product_id, list({{'day': day, 'bought': bought, 'returned': returned, 'refunded': refunded,
                   'hand': bought - returned, 'short': bought - returned}} ORDER BY day) AS d FROM days GROUP BY ALL),
  followed AS (SELECT customer_id, product_id, unnest(list_transform(range(1, len(d) + 1), lambda i: {{'day': d[i].day,
                   'returned': d[i].returned, 'refunded': d[i].refunded,
                   'hand': list_reduce(list_transform(d[:i], lambda x: x.hand), lambda a, b: greatest(a, 0) + b)}})) AS f FROM lists)
SELECT customer_id, product_id, f.day AS day, f.returned AS returned_units, -f.hand AS uncovered_units, f.refunded AS refunded
FROM followed WHERE f.hand < 0
"""


def refunds_without_purchase(sales: DataFrame) -> DataFrame:
    """Days on which a customer returned more units of a product than they had.

    Units in hand never fall below zero.  That equals the running balance of units minus its
    lowest point so far, so a day's uncovered units are how far it pushes that lowest point
    down.  The windows run over days, not over sale lines.
    """
    units, refund = F.col("quantity"), F.col("quantity") < 0
    days = sales_current_rows(sales).where("customer_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL") \
        .groupBy("customer_id", "product_id", F.col("sale_date").alias("day")).agg(
            F.sum(units).alias("change"), F.sum(F.when(refund, -units)).alias("returned_units"),
            (-F.sum(F.when(refund, cents("total_sale"))) / 100).alias("refunded"))
    so_far = Window.partitionBy("customer_id", "product_id").orderBy("day")
    lowest = F.least(F.min("balance").over(so_far), F.lit(0))
    return days.withColumn("balance", F.sum("change").over(so_far)).withColumn("lowest", lowest) \
        .withColumn("uncovered_units", F.coalesce(F.lag("lowest").over(so_far), F.lit(0)) - F.col("lowest")) \
        .where("uncovered_units > 0") \
        .select("customer_id", "product_id", "day", "returned_units", "uncovered_units", "refunded")
