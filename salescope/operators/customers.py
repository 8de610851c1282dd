"""Customer analyses: demographics, RFM scoring and segments, lifetime value,
cohorts, new versus returning buyers, geography and the customer 360 view.

Sales are always rolled up to one row per customer (or per customer and
month) before anything else happens; partial aggregation makes the hot guest
card cost no more than other customers, and every later join sees customer
rows, not sale rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import bands
from salescope.functions.dates import month_index, month_key
from salescope.functions.money import (MONEY_SUM_SQL, PROFIT_CENTS_SQL, cents, from_cents,
                                       pct, profit_cents)
from salescope.operators.profiles import current_cities, current_contacts
from salescope.session import checkpoint_root

AS_OF = "2024-12-31"
_CENTS = "CAST(floor(total_sale * 100 + 0.5) AS BIGINT)"


def _date(value: str | dt.date | Column | None) -> Column:
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


DEMOGRAPHIC_SEGMENTS_SQL = f"""
WITH c AS (SELECT customer_id, gender, age, sum({_CENTS}) AS s, count(*) AS n,
                  count(DISTINCT category) AS cats
           FROM retail_sales GROUP BY customer_id, gender, age)
SELECT {bands.age_group_sql('age')} AS age_group, gender, count(*) AS customer_count,
       CAST(sum(s) AS DOUBLE) / 100.0 / count(*) AS avg_total_spent,
       CAST(avg(n) AS DOUBLE) AS avg_transactions,
       avg((CAST(s AS DOUBLE) / 100.0) / n) AS avg_transaction_value,
       CAST(avg(cats) AS DOUBLE) AS avg_categories_per_customer
FROM c GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""


def demographic_segments(sales: DataFrame) -> DataFrame:
    """Spend, frequency, mean sale and category breadth per age group and
    gender, averaged over (customer_id, gender, age) groups as recorded on
    the rows (a customer typed with two ages is two groups)."""
    c = (sales.groupBy("customer_id", "gender", "age")
         .agg(F.sum(cents("total_sale")).alias("s"), F.count(F.lit(1)).alias("n"),
              F.count_distinct("category").alias("cats")))
    return (c.groupBy(bands.age_group(F.col("age")).alias("age_group"), "gender")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 (from_cents(F.sum("s")) / F.count(F.lit(1))).alias("avg_total_spent"),
                 F.avg("n").alias("avg_transactions"),
                 F.avg(from_cents("s") / F.col("n")).alias("avg_transaction_value"),
                 F.avg("cats").alias("avg_categories_per_customer"))
            .orderBy("age_group", F.asc_nulls_last("gender")))


def customer_rollup(sales: DataFrame) -> DataFrame:
    """One row per customer_id (NULL is one customer): rows, revenue in cents,
    first and last non-NULL sale dates."""
    return (sales.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("frequency"),
                 F.sum(cents("total_sale")).alias("monetary_cents"),
                 F.min("sale_date").alias("first_date"),
                 F.max("sale_date").alias("last_date")))


def score_customers(rollup: DataFrame, as_of: str | dt.date | Column | None = AS_OF,
                    last: str = "last_date", frequency: str = "frequency",
                    monetary_cents: str = "monetary_cents") -> DataFrame:
    """Add recency, frequency and monetary scores, their total and the
    segment to a per-customer rollup."""
    recency = F.datediff(_date(as_of), F.col(last)).cast("long")
    monetary = from_cents(monetary_cents)
    r = bands.recency_score(recency)
    f = bands.frequency_score(F.col(frequency))
    m = bands.monetary_score(monetary)
    total = r + f + m
    return rollup.select(
        "*", recency.alias("recency_days"), monetary.alias("monetary"),
        r.alias("recency_score"), f.alias("frequency_score"), m.alias("monetary_score"),
        total.alias("rfm_total"),
        bands.rfm_segment(total, r, m).alias("customer_segment"))


RFM_CUSTOMER_SCORES_SQL = f"""
WITH c AS (SELECT customer_id, CAST(date_diff('day', max(sale_date), DATE '{AS_OF}') AS BIGINT)
                  AS recency_days, count(*) AS frequency,
                  {MONEY_SUM_SQL.format(c='total_sale')} AS monetary
           FROM retail_sales GROUP BY customer_id),
     s AS (SELECT *, CAST({bands.recency_score_sql('recency_days')} AS BIGINT) AS recency_score,
                  CAST({bands.frequency_score_sql('frequency')} AS BIGINT) AS frequency_score,
                  CAST({bands.monetary_score_sql('monetary')} AS BIGINT) AS monetary_score
           FROM c)
SELECT *, recency_score + frequency_score + monetary_score AS rfm_total,
       {bands.rfm_segment_sql('(recency_score + frequency_score + monetary_score)',
                              'recency_score', 'monetary_score')} AS customer_segment
FROM s
"""


def rfm_customer_scores(sales: DataFrame, as_of: str | dt.date | None = AS_OF) -> DataFrame:
    """Recency (days from the last purchase to ``as_of``), frequency (rows),
    monetary (revenue), their 1-5 scores, total and segment per customer.
    ``as_of=None`` scores against today's date."""
    return score_customers(customer_rollup(sales), as_of).select(
        "customer_id", "recency_days", "frequency", "monetary", "recency_score",
        "frequency_score", "monetary_score", "rfm_total", "customer_segment")


RFM_SEGMENTS_SQL = f"""
WITH s AS ({RFM_CUSTOMER_SCORES_SQL})
SELECT customer_segment, count(*) AS customer_count, CAST(avg(recency_days) AS DOUBLE) AS avg_recency,
       CAST(avg(frequency) AS DOUBLE) AS avg_frequency,
       CAST(sum(CAST(round(monetary * 100) AS BIGINT)) AS DOUBLE) / 100.0 / count(*) AS avg_monetary,
       CAST(avg(recency_score) AS DOUBLE) AS avg_recency_score,
       CAST(avg(frequency_score) AS DOUBLE) AS avg_frequency_score,
       CAST(avg(monetary_score) AS DOUBLE) AS avg_monetary_score
FROM s GROUP BY 1 ORDER BY avg_monetary DESC, 1
"""


def rfm_segments(sales: DataFrame, as_of: str | dt.date | None = AS_OF) -> DataFrame:
    """Customer count and mean recency, frequency, spend and scores per RFM
    segment, highest mean spend first.  The 'At Risk' rule sits after rules
    that already take every total of 7 or more, so it never matches."""
    s = score_customers(customer_rollup(sales), as_of)
    return (s.groupBy("customer_segment")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.avg("recency_days").alias("avg_recency"),
                 F.avg("frequency").alias("avg_frequency"),
                 (from_cents(F.sum("monetary_cents")) / F.count(F.lit(1))).alias("avg_monetary"),
                 F.avg("recency_score").alias("avg_recency_score"),
                 F.avg("frequency_score").alias("avg_frequency_score"),
                 F.avg("monetary_score").alias("avg_monetary_score"))
            .orderBy(F.desc("avg_monetary"), "customer_segment"))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH c AS (SELECT customer_id, sum({_CENTS}) AS s, count(*) AS n,
                  CAST(date_diff('day', min(sale_date), max(sale_date)) AS BIGINT) AS lifespan
           FROM retail_sales GROUP BY customer_id),
     v AS (SELECT customer_id, CAST(s AS DOUBLE) / 100.0 AS total_revenue,
                  (CAST(s AS DOUBLE) / 100.0) / n AS avg_transaction_value, n AS total_transactions,
                  lifespan AS customer_lifespan_days,
                  CASE WHEN lifespan > 0 THEN CAST(n AS DOUBLE) / (lifespan + 1)
                       ELSE CAST(n AS DOUBLE) END AS purchase_frequency_per_day
           FROM c)
SELECT *, avg_transaction_value * purchase_frequency_per_day * 365 AS estimated_annual_value,
       {bands.value_segment_sql('total_revenue')} AS value_segment
FROM v ORDER BY total_revenue DESC, customer_id NULLS LAST
"""


def customer_lifetime_value(sales: DataFrame, ordered: bool = True) -> DataFrame:
    """Revenue, mean sale, transactions, lifespan, purchases per day, a naive
    annual projection (mean sale x daily rate x 365) and value segment per
    customer.  ``ordered=False`` skips the global sort by revenue, which
    costs a range shuffle of all customers."""
    c = customer_rollup(sales)
    revenue = from_cents("monetary_cents")
    lifespan = F.datediff("last_date", "first_date").cast("long")
    n = F.col("frequency")
    rate = F.when(lifespan > 0, n / (lifespan + 1)).otherwise(n.cast("double"))
    out = c.select(
        "customer_id", revenue.alias("total_revenue"),
        (revenue / n).alias("avg_transaction_value"), n.alias("total_transactions"),
        lifespan.alias("customer_lifespan_days"), rate.alias("purchase_frequency_per_day"))
    out = out.select(
        "*", (F.col("avg_transaction_value") * F.col("purchase_frequency_per_day") * 365)
        .alias("estimated_annual_value"),
        bands.value_segment(F.col("total_revenue")).alias("value_segment"))
    if ordered:
        out = out.orderBy(F.desc("total_revenue"), F.asc_nulls_last("customer_id"))
    return out


VALUE_SEGMENTS_SQL = f"""
WITH c AS (SELECT customer_id, sum({_CENTS}) AS s, count(*) AS n FROM retail_sales
           GROUP BY customer_id)
SELECT {bands.value_segment_sql('(CAST(s AS DOUBLE) / 100.0)')} AS value_segment,
       count(*) AS customer_count, CAST(sum(s) AS DOUBLE) / 100.0 AS segment_revenue,
       CAST(sum(s) AS DOUBLE) / 100.0 / count(*) AS avg_customer_value,
       CAST(avg(n) AS DOUBLE) AS avg_transactions_per_customer
FROM c GROUP BY 1 ORDER BY avg_customer_value DESC
"""


def value_segments(sales: DataFrame) -> DataFrame:
    """Customers, revenue, mean customer value and mean transactions per
    value segment (High, Medium, Low, Very Low by total spend)."""
    c = customer_rollup(sales)
    return (c.groupBy(bands.value_segment(from_cents("monetary_cents")).alias("value_segment"))
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 from_cents(F.sum("monetary_cents")).alias("segment_revenue"),
                 (from_cents(F.sum("monetary_cents")) / F.count(F.lit(1)))
                 .alias("avg_customer_value"),
                 F.avg("frequency").alias("avg_transactions_per_customer"))
            .orderBy(F.desc("avg_customer_value")))


def _segment_at_sql(d: str) -> str:
    return f"""SELECT customer_id, max(sale_date) AS last, count(*) AS n, sum({_CENTS}) AS s
               FROM retail_sales WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL
               AND sale_date <= DATE '{d}' GROUP BY customer_id"""


def _seg_sql(alias: str, d: str) -> str:
    r = bands.recency_score_sql(f"date_diff('day', {alias}.last, DATE '{d}')")
    f = bands.frequency_score_sql(f"{alias}.n")
    m = bands.monetary_score_sql(f"(CAST({alias}.s AS DOUBLE) / 100.0)")
    return bands.rfm_segment_sql(f"({r} + {f} + {m})", r, m)


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH a AS ({_segment_at_sql('2023-12-31')}), b AS ({_segment_at_sql('2024-12-31')})
SELECT CASE WHEN a.customer_id IS NULL THEN NULL ELSE {_seg_sql('a', '2023-12-31')} END
           AS from_segment,
       {_seg_sql('b', '2024-12-31')} AS to_segment, count(*) AS customers
FROM b LEFT JOIN a USING (customer_id) GROUP BY 1, 2
"""


def rfm_segment_migration(sales: DataFrame, first: str = "2023-12-31",
                          second: str = "2024-12-31") -> DataFrame:
    """How customers moved between RFM segments from one snapshot date to the
    next.  Both snapshots come from one scan: conditional aggregates give each
    customer's figures up to either date."""
    d1, d2 = _date(first), _date(second)
    rows = sales.where(F.col("sale_date").isNotNull() & F.col("customer_id").isNotNull())
    c = (rows.groupBy("customer_id")
         .agg(F.max(F.when(F.col("sale_date") <= d1, F.col("sale_date"))).alias("last1"),
              F.count_if(F.col("sale_date") <= d1).alias("n1"),
              F.sum(F.when(F.col("sale_date") <= d1, cents("total_sale"))).alias("s1"),
              F.max(F.when(F.col("sale_date") <= d2, F.col("sale_date"))).alias("last2"),
              F.count_if(F.col("sale_date") <= d2).alias("n2"),
              F.sum(F.when(F.col("sale_date") <= d2, cents("total_sale"))).alias("s2"))
         .where(F.col("n2") > 0))
    a = score_customers(c, d1, last="last1", frequency="n1", monetary_cents="s1")
    a = a.select("customer_id", "n1", "last2", "n2", "s2",
                 F.when(F.col("n1") > 0, F.col("customer_segment")).alias("from_segment"))
    b = score_customers(a, d2, last="last2", frequency="n2", monetary_cents="s2")
    return (b.groupBy("from_segment", F.col("customer_segment").alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("customers")))


def _customer_months(sales: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with the month's revenue in cents and
    the customer's first month.  Partial aggregation shrinks the sale rows to
    at most one row per customer, month and task before the shuffle; the
    window then runs over a customer's months only."""
    rows = sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    cm = (rows.groupBy("customer_id", F.trunc("sale_date", "month").alias("month_start"))
          .agg(F.sum(cents("total_sale")).alias("c")))
    return cm.withColumn("first_month",
                         F.min("month_start").over(Window.partitionBy("customer_id")))


COHORT_RETENTION_SQL = """
WITH cm AS (SELECT DISTINCT customer_id, date_trunc('month', sale_date) AS m FROM retail_sales
            WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
     f AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS cohort FROM cm),
     g AS (SELECT strftime(cohort, '%Y-%m') AS cohort_month,
                  CAST(date_diff('month', cohort, m) AS BIGINT) AS month_offset,
                  count(*) AS active_customers
           FROM f GROUP BY 1, 2)
SELECT cohort_month, month_offset,
       max(active_customers) FILTER (WHERE month_offset = 0) OVER (PARTITION BY cohort_month)
           AS cohort_size,
       active_customers,
       active_customers / max(active_customers) FILTER (WHERE month_offset = 0)
           OVER (PARTITION BY cohort_month) AS retention
FROM g ORDER BY 1, 2
"""


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month (the cohort), how many
    bought in each later month, by month offset."""
    cm = _customer_months(sales)
    g = (cm.groupBy(month_key("first_month").alias("cohort_month"),
                    (month_index(F.col("month_start")) - month_index(F.col("first_month")))
                    .cast("long").alias("month_offset"))
         .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (g.select("cohort_month", "month_offset", size.alias("cohort_size"),
                     "active_customers")
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
            .orderBy("cohort_month", "month_offset"))


NEW_VS_RETURNING_MONTHLY_SQL = f"""
WITH cm AS (SELECT customer_id, date_trunc('month', sale_date) AS m, sum({_CENTS}) AS c
            FROM retail_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2),
     f AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS first FROM cm)
SELECT strftime(m, '%Y-%m') AS month, count(*) AS active_customers,
       count(*) FILTER (WHERE m = first) AS new_customers,
       count(*) FILTER (WHERE m <> first) AS returning_customers,
       coalesce(CAST(sum(c) FILTER (WHERE m = first) AS DOUBLE) / 100.0, 0.0) AS new_revenue,
       coalesce(CAST(sum(c) FILTER (WHERE m <> first) AS DOUBLE) / 100.0, 0.0) AS returning_revenue
FROM f GROUP BY 1 ORDER BY 1
"""


def new_vs_returning_monthly(sales: DataFrame) -> DataFrame:
    """Per month, active customers split into new (first purchase that month)
    and returning, with each group's revenue."""
    cm = _customer_months(sales)
    new = F.col("month_start") == F.col("first_month")
    return (cm.groupBy(month_key("month_start").alias("month"))
            .agg(F.count(F.lit(1)).alias("active_customers"),
                 F.count_if(new).alias("new_customers"),
                 F.count_if(~new).alias("returning_customers"),
                 F.coalesce(from_cents(F.sum(F.when(new, F.col("c")))), F.lit(0.0))
                 .alias("new_revenue"),
                 F.coalesce(from_cents(F.sum(F.when(~new, F.col("c")))), F.lit(0.0))
                 .alias("returning_revenue"))
            .orderBy("month"))


_CURRENT_CITY_SQL = """
(SELECT customer_id, lower(trim(nfc_normalize(city))) AS city FROM (
   SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
   FROM customer_profiles) t WHERE rn = 1)
"""

GEOGRAPHIC_SALES_SQL = f"""
WITH c AS (SELECT customer_id, count(*) AS n, sum({_CENTS}) AS s FROM retail_sales
           GROUP BY customer_id),
     j AS (SELECT p.city, c.customer_id, n, s FROM c LEFT JOIN {_CURRENT_CITY_SQL} p
           ON c.customer_id = p.customer_id)
SELECT city, CAST(sum(n) AS BIGINT) AS transactions, count(customer_id) AS buyers,
       CAST(sum(s) AS DOUBLE) / 100.0 AS revenue,
       CAST(sum(s) AS DOUBLE) / nullif(CAST(sum(sum(s)) OVER () AS DOUBLE), 0) AS revenue_share
FROM j GROUP BY city ORDER BY revenue DESC
"""


def geographic_sales(sales: DataFrame, profiles: DataFrame) -> DataFrame:
    """Transactions, buyers, revenue and revenue share per city of the
    customer's current profile (normalized: NFC, trimmed, lower case).

    Sales are rolled up per customer first, so the join to the profiles is
    one row per customer on each side and the hot guest card is one row.
    The share's total is a window over the city rows, whose number is bounded
    by geography."""
    c = (sales.groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("n"), F.sum(cents("total_sale")).alias("s")))
    j = c.join(current_cities(profiles), "customer_id", "left")
    g = (j.groupBy("city")
         .agg(F.sum("n").cast("long").alias("transactions"),
              F.count("customer_id").alias("buyers"), F.sum("s").alias("s")))
    total = F.sum("s").over(Window.partitionBy()).cast("double")
    return (g.select("city", "transactions", "buyers", from_cents("s").alias("revenue"),
                     F.try_divide(F.col("s").cast("double"), F.nullif(total, F.lit(0.0)))
                     .alias("revenue_share"))
            .orderBy(F.desc_nulls_last("revenue")))


CITY_CATEGORY_PROFIT_SQL = f"""
WITH c AS (SELECT customer_id, category, count(*) AS n, sum({_CENTS}) AS s,
                  sum({PROFIT_CENTS_SQL}) AS p
           FROM retail_sales GROUP BY customer_id, category),
     j AS (SELECT p2.city, c.* FROM c LEFT JOIN {_CURRENT_CITY_SQL} p2
           ON c.customer_id = p2.customer_id)
SELECT city, category, CAST(sum(n) AS BIGINT) AS transactions,
       CAST(sum(s) AS DOUBLE) / 100.0 AS revenue, CAST(sum(p) AS DOUBLE) / 100.0 AS profit,
       (CAST(sum(p) AS DOUBLE) / 100.0) / nullif(CAST(sum(s) AS DOUBLE) / 100.0, 0) * 100
           AS margin_pct
FROM j GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def city_category_profit(sales: DataFrame, profiles: DataFrame) -> DataFrame:
    """Revenue, profit and margin for every (current customer city, category).

    Rolled up per (customer, category) before the join to the profiles."""
    c = (sales.groupBy("customer_id", "category")
         .agg(F.count(F.lit(1)).alias("n"), F.sum(cents("total_sale")).alias("s"),
              F.sum(profit_cents()).alias("p")))
    j = c.join(current_cities(profiles), "customer_id", "left")
    g = (j.groupBy("city", "category")
         .agg(F.sum("n").cast("long").alias("transactions"),
              from_cents(F.sum("s")).alias("revenue"), from_cents(F.sum("p")).alias("profit")))
    return (g.withColumn("margin_pct", pct(F.col("profit"), F.col("revenue")))
            .orderBy(F.asc_nulls_last("city"), F.asc_nulls_last("category")))


CUSTOMER_360_SQL = f"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                    ORDER BY updated_at DESC) AS rn FROM customer_profiles) t
             WHERE rn = 1),
     s AS ({RFM_CUSTOMER_SCORES_SQL}),
     cat AS (SELECT customer_id, category, sum({_CENTS}) AS c FROM retail_sales
             WHERE category IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
     top AS (SELECT customer_id, arg_min(category, (-c, category)) AS top_category FROM cat
             GROUP BY 1),
     last AS (SELECT customer_id, max(sale_date) AS last_purchase FROM retail_sales
              WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT cur.customer_id, lower(trim(nfc_normalize(cur.city))) AS city,
       lower(trim(cur.email)) AS email, cur.signup_date,
       coalesce(s.frequency, 0) AS transactions, coalesce(s.monetary, 0.0) AS total_revenue,
       last.last_purchase, s.customer_segment,
       CASE WHEN s.customer_id IS NOT NULL THEN {bands.value_segment_sql('s.monetary')} END
           AS value_segment,
       top.top_category
FROM cur LEFT JOIN s ON cur.customer_id = s.customer_id
         LEFT JOIN top ON cur.customer_id = top.customer_id
         LEFT JOIN last ON cur.customer_id = last.customer_id
"""


def customer_360(sales: DataFrame, profiles: DataFrame,
                 as_of: str | dt.date | None = AS_OF) -> DataFrame:
    """One row per profiled customer: normalized city and email, signup date,
    purchase totals, last purchase, RFM segment, value segment and favourite
    category (largest spend, ties by name).  Sales of customers without a
    profile are ignored.

    The sales are scanned once, rolled up per (customer, category); customer
    totals and the favourite category both come from that rollup.
    """
    cc = (sales.where(F.col("customer_id").isNotNull())
          .groupBy("customer_id", "category")
          .agg(F.count(F.lit(1)).alias("n"), F.sum(cents("total_sale")).alias("c"),
               F.max("sale_date").alias("last")))
    per_customer = (cc.groupBy("customer_id")
                    .agg(F.sum("n").cast("long").alias("frequency"),
                         F.sum("c").alias("monetary_cents"),
                         F.max("last").alias("last_date"),
                         F.min_by("category", F.when(F.col("category").isNotNull(),
                                                     F.struct(-F.col("c"), F.col("category"))))
                         .alias("top_category")))
    scored = score_customers(per_customer, as_of)
    base = current_contacts(profiles)
    j = base.join(scored, "customer_id", "left")
    has_sales = F.col("frequency").isNotNull()
    return j.select(
        "customer_id", "city", "email", "signup_date",
        F.coalesce("frequency", F.lit(0)).cast("long").alias("transactions"),
        F.coalesce("monetary", F.lit(0.0)).alias("total_revenue"),
        F.col("last_date").alias("last_purchase"),
        F.when(has_sales, F.col("customer_segment")).alias("customer_segment"),
        F.when(has_sales, bands.value_segment(F.col("monetary"))).alias("value_segment"),
        "top_category")


HEADLINE_INSIGHTS_SQL = f"""
WITH cat AS (SELECT category, {MONEY_SUM_SQL.format(c='total_sale')} AS revenue
             FROM retail_sales GROUP BY category
             ORDER BY revenue DESC, category NULLS LAST LIMIT 1),
     s AS ({RFM_CUSTOMER_SCORES_SQL})
SELECT (SELECT category FROM cat) AS best_category,
       (SELECT revenue FROM cat) AS best_category_revenue,
       (SELECT count(*) FROM s WHERE customer_segment = 'Champions') AS champions_count
"""


def headline_insights(sales: DataFrame, as_of: str | dt.date | None = AS_OF) -> DataFrame:
    """One row: best category by revenue, its revenue, and how many customers
    are Champions.  The two one-row results are combined by a union and a
    global aggregate, not a join."""
    best = (sales.groupBy("category").agg(F.sum(cents("total_sale")).alias("c"))
            .orderBy(F.desc_nulls_last("c"), F.asc_nulls_last("category")).limit(1)
            .select(F.col("category").alias("best_category"), F.col("c").alias("best_cents"),
                    F.lit(None).cast("long").alias("champions")))
    champs = (rfm_customer_scores(sales, as_of)
              .agg(F.count_if(F.col("customer_segment") == "Champions").alias("champions"))
              .select(F.lit(None).cast("string").alias("best_category"),
                      F.lit(None).cast("long").alias("best_cents"), "champions"))
    both = best.unionByName(champs)
    return both.agg(F.max("best_category").alias("best_category"),
                    from_cents(F.max("best_cents")).alias("best_category_revenue"),
                    F.coalesce(F.max("champions"), F.lit(0)).cast("long").alias("champions_count"))


# Months whose estimate falls below this are recounted exactly; above it the
# sketch's relative standard error (about 0.4 % at lg_k 16) stays far inside 3 %.
EXACT_BELOW = 1000
SKETCH_LG_K = 16


def approx_monthly_customers(sales: DataFrame, lg_k: int = SKETCH_LG_K,
                             exact_below: int = EXACT_BELOW) -> DataFrame:
    """Rows and an estimate of distinct customers per month.

    A HyperLogLog sketch (Apache DataSketches, a compact binary buffer) per
    month is built in each task and merged, so customer ids are never
    shuffled.  Months whose estimate is small are recounted exactly in a
    second, filtered pass; they are small by definition, so the pass is
    cheap.  The list of such months is bounded by the calendar and is
    broadcast.
    """
    rows = sales.where(F.col("sale_date").isNotNull()).withColumn("month", month_key("sale_date"))
    checkpoint_root(sales.sparkSession)
    # One row per month: checkpointed so the sketch pass runs once.
    est = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("est")).checkpoint()
    small = est.where(F.col("est") < exact_below).select("month")
    exact = (rows.join(F.broadcast(small), "month", "left_semi")
             .groupBy("month").agg(F.count_distinct("customer_id").alias("exact")))
    return (est.join(exact, "month", "left")
            .select("month", "rows",
                    F.coalesce(F.col("exact"), F.col("est")).cast("double")
                    .alias("approx_customers"))
            .orderBy("month"))


HEAVY_HITTER_CUSTOMERS_SQL = """
WITH n AS (SELECT count(*) AS n FROM retail_sales)
SELECT customer_id, CAST(count(*) AS DOUBLE) AS estimated_rows
FROM retail_sales, n WHERE customer_id IS NOT NULL
GROUP BY customer_id, n.n HAVING count(*) > n.n * 0.01
"""


def heavy_hitter_customers(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer ids holding more than ``share`` of all sale rows, with their
    row counts.

    Counts come from one partially aggregated pass (exact, which is within
    any error bound); the total row count is a scalar subquery, so no row is
    ever moved to a single task."""
    n = sales.agg(F.count(F.lit(1))).scalar()
    counts = (sales.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows")))
    return (counts.where(F.col("rows") > n * share)
            .select("customer_id", F.col("rows").cast("double").alias("estimated_rows")))


CUSTOMER_PURCHASE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, sale_date FROM retail_sales
           WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
     g AS (SELECT customer_id, sale_date,
                  date_diff('day', lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date),
                            sale_date) AS gap FROM d)
SELECT customer_id, count(*) AS purchase_days, min(sale_date) AS first_purchase,
       max(sale_date) AS last_purchase, CAST(avg(gap) AS DOUBLE) AS mean_gap_days,
       CAST(max(gap) AS BIGINT) AS max_gap_days,
       CAST(date_diff('day', max(sale_date), DATE '{AS_OF}') AS BIGINT) AS days_since_last
FROM g GROUP BY customer_id
"""


def customer_purchase_gaps(sales: DataFrame, as_of: str | dt.date | None = AS_OF) -> DataFrame:
    """Per known customer: purchase days, first and last purchase, mean and
    longest gap in days between consecutive purchase days, and days since
    the last purchase (at ``as_of``), for churn warnings.

    Sales are first reduced to distinct (customer, day) pairs with partial
    aggregation, so the window per customer holds at most one row per
    calendar day, however many sales the customer has."""
    d = (sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
         .select("customer_id", "sale_date").distinct())
    gap = F.datediff("sale_date", F.lag("sale_date").over(
        Window.partitionBy("customer_id").orderBy("sale_date")))
    g = d.withColumn("gap", gap)
    return (g.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("purchase_days"),
                 F.min("sale_date").alias("first_purchase"),
                 F.max("sale_date").alias("last_purchase"),
                 F.avg("gap").alias("mean_gap_days"),
                 F.max("gap").cast("long").alias("max_gap_days"))
            .withColumn("days_since_last",
                        F.datediff(_date(as_of), F.col("last_purchase")).cast("long")))
