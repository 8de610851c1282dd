"""Sales over time: months, weekdays, hours, days and seasons.

Every function first aggregates the fact table by a calendar key (partial
aggregation, one shuffle of at most one row per key and task).  Windows run
only over the aggregated rows, whose number is bounded by the calendar
(days, months, weekday-hour cells), never over the raw sale rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.bands import WEEKDAY_NAMES, weekday_name
from salescope.functions.dates import hour_key, month_key, weekday_num
from salescope.functions.money import (MONEY_MEAN_SQL, MONEY_SUM_SQL, PROFIT_CENTS_SQL,
                                       cents, from_cents, money_mean, money_sum,
                                       profit_cents)

_REV = MONEY_SUM_SQL.format(c="total_sale")
_AVG = MONEY_MEAN_SQL.format(c="total_sale")
_CENTS = "CAST(floor(total_sale * 100 + 0.5) AS BIGINT)"


def _measures(units: bool = True):
    cols = [F.count(F.lit(1)).alias("transactions"),
            money_sum("total_sale").alias("revenue"),
            money_mean("total_sale").alias("avg_transaction")]
    if units:
        cols.append(F.sum("quantity").cast("long").alias("items_sold"))
    return cols


MONTHLY_TREND_SQL = f"""
SELECT strftime(sale_date, '%Y-%m') AS month, count(*) AS transactions, {_REV} AS revenue,
       {_AVG} AS avg_transaction, CAST(sum(quantity) AS BIGINT) AS items_sold
FROM retail_sales GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Transactions, revenue, mean sale and units per calendar month."""
    return (sales.groupBy(month_key("sale_date").alias("month")).agg(*_measures())
            .orderBy(F.asc_nulls_last("month")))


WEEKDAY_TREND_SQL = f"""
SELECT CAST(dayofweek(sale_date) AS VARCHAR) AS weekday_num,
       ['{"', '".join(WEEKDAY_NAMES)}'][dayofweek(sale_date) + 1] AS weekday_name,
       count(*) AS transactions, {_REV} AS revenue, {_AVG} AS avg_transaction
FROM retail_sales GROUP BY 1, 2 ORDER BY 1 NULLS LAST
"""


def weekday_trend(sales: DataFrame, names: Sequence[str] = WEEKDAY_NAMES) -> DataFrame:
    """Transactions, revenue and mean sale per day of the week, '0' = Sunday,
    with the day's name from ``names``."""
    num = weekday_num("sale_date")
    return (sales.groupBy(num.alias("weekday_num"))
            .agg(*_measures(units=False))
            .select("weekday_num",
                    weekday_name(F.col("weekday_num").cast("int"), names).alias("weekday_name"),
                    "transactions", "revenue", "avg_transaction")
            .orderBy(F.asc_nulls_last("weekday_num")))


HOURLY_TREND_SQL = f"""
SELECT substr(sale_time, 1, 2) AS hour, count(*) AS transactions, {_REV} AS revenue,
       {_AVG} AS avg_transaction
FROM retail_sales GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def hourly_trend(sales: DataFrame) -> DataFrame:
    """Transactions, revenue and mean sale per hour of the day ('00'..'23')."""
    return (sales.groupBy(hour_key("sale_time").alias("hour")).agg(*_measures(units=False))
            .orderBy(F.asc_nulls_last("hour")))


DAILY_GROWTH_SQL = f"""
WITH d AS (SELECT sale_date, sum({_CENTS}) AS c, count(*) AS n FROM retail_sales GROUP BY 1)
SELECT sale_date, CAST(c AS DOUBLE) / 100.0 AS daily_revenue, n AS daily_transactions,
       CAST(sum(c) OVER (ORDER BY sale_date NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
            AS DOUBLE) / 100.0 / 7.0 AS revenue_7day_avg,
       CAST(lag(c, 7) OVER (ORDER BY sale_date NULLS LAST) AS DOUBLE) / 100.0
            AS revenue_week_ago
FROM d ORDER BY sale_date NULLS LAST
"""


def _daily(sales: DataFrame) -> DataFrame:
    return sales.groupBy("sale_date").agg(F.sum(cents("total_sale")).alias("cents"),
                                          F.count(F.lit(1)).alias("daily_transactions"))


def daily_growth(sales: DataFrame, window: int = 7, fill_gaps: bool = False) -> DataFrame:
    """Daily revenue with a trailing average over the current and previous
    ``window - 1`` day rows, always divided by ``window``, and the revenue
    ``window`` rows earlier.  Positions count rows, not calendar days, and the
    NULL-date group sorts last.  The window runs over one row per day.

    ``fill_gaps=True`` first puts every calendar day in place (see
    :func:`daily_growth_filled`), so positions become calendar days."""
    if fill_gaps:
        return daily_growth_filled(sales, window)
    w = Window.orderBy(F.asc_nulls_last("sale_date"))
    return (_daily(sales)
            .select("sale_date",
                    from_cents("cents").alias("daily_revenue"),
                    "daily_transactions",
                    (from_cents(F.sum("cents").over(w.rowsBetween(-(window - 1), 0)))
                     / float(window)).alias("revenue_7day_avg"),
                    from_cents(F.lag("cents", window).over(w)).alias("revenue_week_ago"))
            .orderBy(F.asc_nulls_last("sale_date")))


DAILY_GROWTH_FILLED_SQL = f"""
WITH d AS (SELECT sale_date, sum({_CENTS}) AS c, count(*) AS n FROM retail_sales
           WHERE sale_date IS NOT NULL GROUP BY 1),
     s AS (SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))
                       AS DATE) AS sale_date FROM d),
     f AS (SELECT s.sale_date, coalesce(d.c, 0) AS c, coalesce(d.n, 0) AS n
           FROM s LEFT JOIN d USING (sale_date))
SELECT sale_date, CAST(c AS DOUBLE) / 100.0 AS daily_revenue, n AS daily_transactions,
       CAST(sum(c) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
            AS DOUBLE) / 100.0 / 7.0 AS revenue_7day_avg,
       CAST(lag(c, 7) OVER (ORDER BY sale_date) AS DOUBLE) / 100.0 AS revenue_week_ago
FROM f ORDER BY sale_date
"""


def daily_growth_filled(sales: DataFrame, window: int = 7) -> DataFrame:
    """Daily revenue on a gap-free calendar from the first to the last sale
    date: missing days count 0, so the trailing average is a true
    ``window``-day average and the lag a true ``window``-day lag.

    One pass: the day rows learn the first and last date from a window over
    the (calendar-bounded) day rows, the first day also emits a zero row for
    every date of the span, and a second aggregation merges them.
    """
    daily = _daily(sales.where(F.col("sale_date").isNotNull()))
    span = Window.partitionBy()
    d = daily.select("*", F.min("sale_date").over(span).alias("lo"),
                     F.max("sale_date").over(span).alias("hi"))
    dates = F.when(F.col("sale_date") == F.col("lo"),
                   F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).otherwise(F.array("sale_date"))
    e = d.select(F.explode(dates).alias("day"), "sale_date", "cents", "daily_transactions")
    own = F.col("day") == F.col("sale_date")
    filled = (e.groupBy(F.col("day").alias("sale_date"))
              .agg(F.sum(F.when(own, F.col("cents")).otherwise(F.lit(0))).alias("cents"),
                   F.sum(F.when(own, F.col("daily_transactions")).otherwise(F.lit(0)))
                   .cast("long").alias("daily_transactions")))
    w = Window.orderBy("sale_date")
    return (filled.select(
        "sale_date", from_cents("cents").alias("daily_revenue"), "daily_transactions",
        (from_cents(F.sum("cents").over(w.rowsBetween(-(window - 1), 0))) / float(window))
        .alias("revenue_7day_avg"),
        from_cents(F.lag("cents", window).over(w)).alias("revenue_week_ago"))
        .orderBy("sale_date"))


PERIOD_UNITS = ("day", "week", "month", "quarter", "year")

PERIOD_SALES_SQL = f"""
SELECT period, period_start, count(*) AS transactions, {_REV} AS revenue, {_AVG} AS avg_transaction,
       CAST(sum(quantity) AS BIGINT) AS items_sold
FROM (SELECT u.period, CAST(CASE WHEN u.period = 'day' THEN sale_date
                                 ELSE date_trunc(u.period, sale_date) END AS DATE) AS period_start,
             total_sale, quantity
      FROM retail_sales, (SELECT unnest(['day','week','month','quarter','year']) AS period) u) t
GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""


def period_sales(sales: DataFrame, units: Sequence[str] = PERIOD_UNITS) -> DataFrame:
    """A5's measures per day, week (from Monday), month, quarter and year.

    Each row is expanded once per unit before the aggregation; partial
    aggregation collapses the copies inside each task, so the shuffle carries
    one row per (unit, period) and task.
    """
    def start(unit: str):
        return F.col("sale_date") if unit == "day" else F.trunc("sale_date", unit)

    expanded = sales.select(
        F.explode(F.array(*[F.struct(F.lit(u).alias("period"), start(u).alias("period_start"))
                            for u in units])).alias("p"),
        "total_sale", "quantity")
    return (expanded.groupBy(F.col("p.period").alias("period"),
                             F.col("p.period_start").alias("period_start"))
            .agg(*_measures())
            .orderBy("period", F.asc_nulls_last("period_start")))


SEASONAL_TRENDS_SQL = f"""
WITH ym AS (SELECT year(sale_date) AS y, month(sale_date) AS m, sum({_CENTS}) AS c
            FROM retail_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2),
     mo AS (SELECT CAST(m AS BIGINT) AS month_of_year, count(*) AS years,
                   CAST(sum(c) AS DOUBLE) / 100.0 / count(*) AS avg_monthly_revenue
            FROM ym GROUP BY 1)
SELECT month_of_year, years, avg_monthly_revenue,
       avg_monthly_revenue / nullif(avg(avg_monthly_revenue) OVER (), 0) AS seasonal_index
FROM mo ORDER BY 1
"""


def seasonal_trends(sales: DataFrame) -> DataFrame:
    """Mean revenue of each calendar month across years, and its ratio to
    the mean over all months present (the seasonal index)."""
    ym = (sales.where(F.col("sale_date").isNotNull())
          .groupBy(F.year("sale_date").alias("y"), F.month("sale_date").alias("m"))
          .agg(F.sum(cents("total_sale")).alias("c")))
    mo = (ym.groupBy(F.col("m").cast("long").alias("month_of_year"))
          .agg(F.count(F.lit(1)).alias("years"), F.sum("c").alias("c")))
    avg = from_cents("c") / F.col("years")
    return (mo.select("month_of_year", "years", avg.alias("avg_monthly_revenue"))
            .withColumn("seasonal_index",
                        F.try_divide(F.col("avg_monthly_revenue"),
                                     F.nullif(F.avg("avg_monthly_revenue").over(Window.partitionBy()),
                                              F.lit(0.0))))
            .orderBy("month_of_year"))


CATEGORY_MONTH_REVENUE_SQL = f"""
WITH g AS (SELECT strftime(sale_date, '%Y-%m') AS month, category, count(*) AS transactions,
                  sum({_CENTS}) AS c, sum({PROFIT_CENTS_SQL}) AS p
           FROM retail_sales GROUP BY 1, 2)
SELECT month, category, transactions, CAST(c AS DOUBLE) / 100.0 AS revenue,
       CAST(p AS DOUBLE) / 100.0 AS profit,
       CAST(c AS DOUBLE) / nullif(CAST(sum(c) OVER (PARTITION BY month) AS DOUBLE), 0)
           AS month_share
FROM g ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def category_month_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, profit and share of the month's revenue per (month, category).

    The share's window is partitioned by month over the aggregated cells."""
    g = (sales.groupBy(month_key("sale_date").alias("month"), "category")
         .agg(F.count(F.lit(1)).alias("transactions"),
              F.sum(cents("total_sale")).alias("c"),
              F.sum(profit_cents()).alias("p")))
    month_total = F.sum("c").over(Window.partitionBy("month")).cast("double")
    return (g.select("month", "category", "transactions",
                     from_cents("c").alias("revenue"), from_cents("p").alias("profit"),
                     F.try_divide(F.col("c").cast("double"), F.nullif(month_total, F.lit(0.0)))
                     .alias("month_share"))
            .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("category")))


WEEKDAY_HOUR_HEATMAP_SQL = f"""
WITH g AS (SELECT CAST(dayofweek(sale_date) AS VARCHAR) AS weekday_num,
                  substr(sale_time, 1, 2) AS hour, count(*) AS transactions,
                  {_REV} AS revenue, {_AVG} AS avg_transaction
           FROM retail_sales WHERE sale_date IS NOT NULL AND sale_time IS NOT NULL GROUP BY 1, 2)
SELECT *, transactions / sum(transactions) OVER () AS share FROM g ORDER BY 1, 2
"""


def weekday_hour_heatmap(sales: DataFrame) -> DataFrame:
    """Transactions, revenue, mean sale and share of rows per (weekday, hour)
    cell, for staffing and opening hours.  At most 7 x 24 cells."""
    g = (sales.where(F.col("sale_date").isNotNull() & F.col("sale_time").isNotNull())
         .groupBy(weekday_num("sale_date").alias("weekday_num"),
                  hour_key("sale_time").alias("hour"))
         .agg(*_measures(units=False)))
    return (g.withColumn("share", F.col("transactions")
                         / F.sum("transactions").over(Window.partitionBy()))
            .orderBy("weekday_num", "hour"))

