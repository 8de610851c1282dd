"""Category and product analyses: detail, prices, cross-selling, popularity
and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.joins import bounded_broadcast
from salescope.functions.money import (MONEY_MEAN_SQL, MONEY_SUM_SQL, PROFIT_CENTS_SQL,
                                       cents, from_cents, is_refund, money_mean, money_sum,
                                       pct, profit_cents)

_REV = MONEY_SUM_SQL.format(c="total_sale")

CATEGORY_DETAIL_SQL = f"""
WITH g AS (
  SELECT category, count(*) AS transaction_count, {_REV} AS total_revenue,
         {MONEY_MEAN_SQL.format(c='total_sale')} AS avg_transaction_value,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(avg(quantity) AS DOUBLE) AS avg_quantity_per_transaction,
         {MONEY_MEAN_SQL.format(c='price_per_unit')} AS avg_price_per_unit,
         count(DISTINCT customer_id) AS unique_customers,
         CAST(sum({PROFIT_CENTS_SQL}) AS DOUBLE) / 100.0 AS total_profit
  FROM retail_sales GROUP BY category)
SELECT *, total_profit / nullif(total_revenue, 0) * 100 AS profit_margin_pct
FROM g ORDER BY total_revenue DESC, category NULLS LAST
"""


def category_detail(sales: DataFrame) -> DataFrame:
    """Volume, revenue, mean sale, quantities, mean unit price (per row, not
    weighted), distinct customers, profit and margin per category."""
    g = sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("total_sale").alias("total_revenue"),
        money_mean("total_sale").alias("avg_transaction_value"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.avg("quantity").alias("avg_quantity_per_transaction"),
        money_mean("price_per_unit").alias("avg_price_per_unit"),
        F.count_distinct("customer_id").alias("unique_customers"),
        from_cents(F.sum(profit_cents())).alias("total_profit"))
    return (g.withColumn("profit_margin_pct", pct(F.col("total_profit"), F.col("total_revenue")))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category")))


CATEGORY_PRICES_SQL = f"""
WITH g AS (
  SELECT category, min(price_per_unit) AS min_price, max(price_per_unit) AS max_price,
         {MONEY_MEAN_SQL.format(c='price_per_unit')} AS avg_price,
         quantile_cont(CAST(floor(price_per_unit * 100 + 0.5) AS BIGINT), [0.25, 0.5, 0.75]) AS q
  FROM retail_sales GROUP BY category)
SELECT category, min_price, max_price, avg_price, q[1] / 100.0 AS price_p25,
       q[2] / 100.0 AS price_median, q[3] / 100.0 AS price_p75
FROM g ORDER BY avg_price DESC, category NULLS LAST
"""


QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(df: DataFrame, group: str, value_cents: str,
                    qs: tuple[float, ...] = QUARTILES) -> DataFrame:
    """Exact interpolated quantiles of a whole-cent column per group.

    The rows are first counted per (group, value): a plain hash aggregation
    whose size is bounded by the number of distinct values, not by rows.  A
    running count over each group's sorted distinct values (a sorted,
    spillable window) then locates the values at the ranks around
    h = (n - 1) q + 1, which are interpolated linearly.  No task holds more
    than one group's distinct values, and memory does not grow with the rows.

    Returns the group; n, the count of non-NULL values; their min, max and
    sum; and one column ``q_<i>`` per quantile, all in cents.  A group whose
    values are all NULL gets n = 0 and NULLs.
    """
    hist = df.groupBy(group, value_cents).agg(F.count(value_cents).alias("_c"))
    part = Window.partitionBy(group)
    running = part.orderBy(F.asc_nulls_last(value_cents)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("_cum", F.sum("_c").over(running))
            .withColumn("_n", F.sum("_c").over(part)))
    counted = F.col("_c") > 0
    cols = []
    for i, q in enumerate(qs):
        h = (F.col("_n") - 1) * q + 1
        cols += [F.min(F.when(counted & (F.col("_cum") >= F.floor(h)), F.col(value_cents)))
                 .alias(f"_lo{i}"),
                 F.min(F.when(counted & (F.col("_cum") >= F.ceil(h)), F.col(value_cents)))
                 .alias(f"_hi{i}"),
                 F.max(h - F.floor(h)).alias(f"_d{i}")]
    g = hist.groupBy(group).agg(
        F.sum("_c").alias("n"),
        F.min(F.when(counted, F.col(value_cents))).alias("min"),
        F.max(F.when(counted, F.col(value_cents))).alias("max"),
        F.sum(F.col(value_cents) * F.col("_c")).alias("sum"), *cols)
    return g.select(group, "n", "min", "max", "sum", *[
        (F.col(f"_lo{i}") + F.col(f"_d{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q_{i}")
        for i in range(len(qs))])


def category_prices(sales: DataFrame) -> DataFrame:
    """Min, max, mean and exact interpolated quartiles of the unit price per
    category.  Every figure comes from one per-category price histogram in
    whole cents (see :func:`exact_quantiles`), so the quartiles are exact,
    the table is scanned once, and memory does not grow with the rows."""
    priced = sales.select("category", cents("price_per_unit").alias("_pc"))
    q = exact_quantiles(priced, "category", "_pc")
    return (q.select("category",
                     from_cents("min").alias("min_price"), from_cents("max").alias("max_price"),
                     F.try_divide(from_cents("sum"), F.col("n")).alias("avg_price"),
                     from_cents("q_0").alias("price_p25"), from_cents("q_1").alias("price_median"),
                     from_cents("q_2").alias("price_p75"))
            .orderBy(F.desc_nulls_last("avg_price"), F.asc_nulls_last("category")))


def approx_category_prices(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact min and max with approximate quartiles of the unit price.

    ``percentile_approx`` keeps a bounded sketch per category and task, so
    memory no longer grows with the number of distinct prices; each returned
    quartile is one of the observed prices and its rank is within n/accuracy
    of the exact rank.
    """
    q = F.percentile_approx("price_per_unit", [0.25, 0.5, 0.75], accuracy)
    return (sales.groupBy("category")
            .agg(F.min("price_per_unit").alias("min_price"),
                 F.max("price_per_unit").alias("max_price"), q.alias("q"))
            .select("category", "min_price", "max_price",
                    F.col("q")[0].alias("approx_p25"), F.col("q")[1].alias("approx_median"),
                    F.col("q")[2].alias("approx_p75")))


def customer_category_sets(sales: DataFrame) -> DataFrame:
    """Per customer (NULL customer is one customer) the sorted array of the
    distinct non-NULL categories bought.  The set is bounded by the category
    list, so the per-customer buffer is small."""
    return (sales.groupBy("customer_id")
            .agg(F.array_sort(F.collect_set("category")).alias("cats")))


CROSS_SELL_SQL = """
WITH s AS (SELECT customer_id, list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL))
                  AS cats
           FROM retail_sales GROUP BY customer_id)
SELECT array_to_string(cats, ', ') AS categories_bought, count(*) AS customer_count,
       CAST(len(cats) AS BIGINT) AS category_count
FROM s WHERE len(cats) >= 2 GROUP BY cats
ORDER BY customer_count DESC, categories_bought LIMIT 20
"""


def cross_sell(sales: DataFrame, k: int = 20) -> DataFrame:
    """The k most common whole lifetime category sets among customers with
    two or more categories (sets, not pairs or baskets)."""
    sets = customer_category_sets(sales).where(F.size("cats") >= 2)
    return (sets.groupBy("cats").agg(F.count(F.lit(1)).alias("customer_count"))
            .select(F.array_join("cats", ", ").alias("categories_bought"), "customer_count",
                    F.size("cats").cast("long").alias("category_count"))
            .orderBy(F.desc("customer_count"), F.asc("categories_bought"))
            .limit(k))


CATEGORY_PAIR_AFFINITY_SQL = """
WITH cc AS (SELECT DISTINCT customer_id, category FROM retail_sales
            WHERE customer_id IS NOT NULL AND category IS NOT NULL),
     n AS (SELECT count(DISTINCT customer_id) AS n FROM cc),
     share AS (SELECT category, count(*) AS c FROM cc GROUP BY category),
     pairs AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS pair_customers
               FROM cc a JOIN cc b ON a.customer_id = b.customer_id AND a.category < b.category
               GROUP BY 1, 2)
SELECT category_a, category_b, pair_customers,
       pair_customers / n.n AS support,
       (pair_customers / n.n) / ((sa.c / n.n) * (sb.c / n.n)) AS lift
FROM pairs, n, share sa, share sb
WHERE sa.category = category_a AND sb.category = category_b
"""


def category_pair_affinity(sales: DataFrame) -> DataFrame:
    """Customers who bought in both categories of each pair, with support and
    lift.

    Customers are first collapsed to their category set and identical sets
    are counted together.  Each distinct set then emits its pairs (a, b) with
    a <= b, weighted by the customers holding it: the diagonal (a, a) counts
    the buyers of a, and one (NULL, NULL) cell counts all customers.  A single
    aggregation gives every figure; the set size is bounded by the category
    list, and the windows run over the resulting cells (at most one per pair
    of categories), never over customers or sale rows.
    """
    kept = sales.where(F.col("customer_id").isNotNull() & F.col("category").isNotNull())
    sets = (customer_category_sets(kept)
            .groupBy("cats").agg(F.count(F.lit(1)).alias("holders")))
    upper = F.flatten(F.transform(
        "cats", lambda x, i: F.transform(
            F.slice("cats", i + 1, F.size("cats") - i),
            lambda y: F.struct(x.alias("a"), y.alias("b")))))
    total = F.array(F.struct(F.lit(None).cast("string").alias("a"),
                             F.lit(None).cast("string").alias("b")))
    cells = (sets.select(F.explode(F.concat(upper, total)).alias("p"), "holders")
             .groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
             .agg(F.sum("holders").alias("customers")))
    diag = F.when(F.col("category_a") == F.col("category_b"), F.col("customers"))
    n = F.max(F.when(F.col("category_a").isNull(), F.col("customers"))) \
        .over(Window.partitionBy()).cast("double")
    wide = cells.select(
        "category_a", "category_b", "customers", n.alias("n"),
        F.max(diag).over(Window.partitionBy("category_a")).alias("buyers_a"),
        F.max(diag).over(Window.partitionBy("category_b")).alias("buyers_b"))
    support = F.col("customers") / F.col("n")
    lift = support / ((F.col("buyers_a") / F.col("n")) * (F.col("buyers_b") / F.col("n")))
    return (wide.where(F.col("category_a") < F.col("category_b"))
            .select("category_a", "category_b",
                    F.col("customers").cast("long").alias("pair_customers"),
                    support.alias("support"), lift.alias("lift")))


PRODUCT_POPULARITY_SQL = """
WITH g AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS transactions,
                  count(DISTINCT customer_id) AS buyers
           FROM retail_sales WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT g.product_id, p.category, units, transactions, buyers,
       CAST(rank() OVER (PARTITION BY p.category ORDER BY units DESC) AS BIGINT) AS category_rank
FROM g LEFT JOIN products p USING (product_id)
"""


def product_popularity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units, transactions and distinct buyers per product, ranked by units
    within the product's catalogue category (equal units share a rank).

    Sales are aggregated to one row per product before the catalogue join,
    so the join never sees the fact table."""
    g = (sales.where(F.col("product_id").isNotNull())
         .groupBy("product_id")
         .agg(F.sum("quantity").cast("long").alias("units"),
              F.count(F.lit(1)).alias("transactions"),
              F.count_distinct("customer_id").alias("buyers")))
    cat = bounded_broadcast(products.select("product_id", "category"))
    w = Window.partitionBy("category").orderBy(F.desc("units"))
    return (g.join(cat, "product_id", "left")
            .select("product_id", "category", "units", "transactions", "buyers",
                    F.rank().over(w).cast("long").alias("category_rank")))


REFUND_SUMMARY_SQL = f"""
SELECT category, count(*) AS rows,
       count(*) FILTER (WHERE quantity < 0 OR total_sale < 0) AS refund_rows,
       CAST(coalesce(sum(abs(quantity)) FILTER (WHERE quantity < 0 OR total_sale < 0), 0) AS BIGINT)
           AS refund_units,
       coalesce(CAST(sum(abs(CAST(floor(total_sale * 100 + 0.5) AS BIGINT)))
                FILTER (WHERE quantity < 0 OR total_sale < 0) AS DOUBLE) / 100.0, 0.0)
           AS refund_amount,
       (count(*) FILTER (WHERE quantity < 0 OR total_sale < 0)) / count(*) AS refund_rate
FROM retail_sales GROUP BY category
"""


def refund_summary(sales: DataFrame) -> DataFrame:
    """Refunded rows, units and amount per category against all its rows; a
    refund is a row with a negative quantity or total."""
    refund = is_refund()
    g = sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(refund).alias("refund_rows"),
        F.coalesce(F.sum(F.when(refund, F.abs("quantity"))), F.lit(0)).cast("long")
        .alias("refund_units"),
        F.coalesce(from_cents(F.sum(F.when(refund, F.abs(cents("total_sale"))))), F.lit(0.0))
        .alias("refund_amount"))
    return g.withColumn("refund_rate", F.col("refund_rows") / F.col("rows"))


PRODUCT_PRICE_CHANGES_SQL = """
WITH pm AS (SELECT product_id, strftime(sale_date, '%Y-%m') AS month, price_per_unit, count(*) AS n
            FROM retail_sales
            WHERE product_id IS NOT NULL AND sale_date IS NOT NULL AND quantity > 0
              AND price_per_unit > 0
            GROUP BY 1, 2, 3),
     mode AS (SELECT product_id, month, arg_max(price_per_unit, (n, -price_per_unit)) AS price,
                     sum(n) AS sales
              FROM pm GROUP BY 1, 2),
     ch AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY month) AS previous_price
            FROM mode)
SELECT ch.product_id, ch.month, ch.previous_price, ch.price, ch.sales,
       (ch.price - ch.previous_price) / ch.previous_price * 100 AS change_pct, p.list_price
FROM ch LEFT JOIN products p USING (product_id)
WHERE ch.previous_price IS NOT NULL AND ch.price <> ch.previous_price
"""


def product_price_changes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Months in which a product's usual selling price moved.

    A product's price in a month is the unit price most of its paid sales
    used that month (ties to the lower price); refunds and free items are
    left out.  One row per product and month whose price differs from the
    previous month with sales: previous_price, price, sales that month,
    change_pct and the catalogue list price.  The window runs per product
    over its months, at most one row per calendar month.
    """
    paid = sales.where(F.col("product_id").isNotNull() & F.col("sale_date").isNotNull()
                       & (F.col("quantity") > 0) & (F.col("price_per_unit") > 0))
    pm = (paid.groupBy("product_id", F.date_format("sale_date", "yyyy-MM").alias("month"),
                       "price_per_unit")
          .agg(F.count(F.lit(1)).alias("n")))
    mode = (pm.groupBy("product_id", "month")
            .agg(F.max_by("price_per_unit", F.struct("n", -F.col("price_per_unit")))
                 .alias("price"), F.sum("n").alias("sales")))
    prev = F.lag("price").over(Window.partitionBy("product_id").orderBy("month"))
    ch = mode.withColumn("previous_price", prev)
    cat = bounded_broadcast(products.select("product_id", "list_price"))
    return (ch.where(F.col("previous_price").isNotNull()
                     & (F.col("price") != F.col("previous_price")))
            .join(cat, "product_id", "left")
            .select("product_id", "month", "previous_price", "price", "sales",
                    ((F.col("price") - F.col("previous_price")) / F.col("previous_price") * 100)
                    .alias("change_pct"), "list_price"))
