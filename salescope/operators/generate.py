"""Seeded synthetic sales data of any size, generated in parallel.

Every random draw is a hash of (seed, field, row id), so a row's values
depend only on its id: the same n and seed give the same table whatever the
number of partitions or executors, and no task needs to see another's rows.
The category catalogue (a small dimension, size-checked) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.joins import bounded_broadcast

# Age bands (low, high, cumulative share): 18-24 15%, 25-34 25%, 35-44 25%,
# 45-54 20%, 55-65 10%, 66-80 5%.
AGE_BANDS = [(18, 24, 0.15), (25, 34, 0.40), (35, 44, 0.65), (45, 54, 0.85), (55, 65, 0.95),
             (66, 80, 1.00)]

OPEN_SECONDS = 8 * 3600          # 08:00:00
CLOSE_SECONDS = 22 * 3600        # 22:00:00, exclusive
FIRST_CUSTOMER, LAST_CUSTOMER = 1001, 9999

_TWO_53 = float(2 ** 53)


def uniform(seed: int, field: str, id_col: str = "id") -> Column:
    """A uniform draw in [0, 1) from the hash of (seed, field, row id)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), F.col(id_col))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / _TWO_53


def _int_between(u: Column, lo, hi) -> Column:
    """An integer uniform in [lo, hi] from a draw u in [0, 1)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.floor(u * (hi_c - lo_c + 1))).cast("long")


def generate_sales(spark: SparkSession, catalog: DataFrame, n: int = 10000, seed: int = 42,
                   start: str = "2023-01-01", end: str = "2024-12-31",
                   partitions: int | None = None) -> DataFrame:
    """``n`` sale rows with ids 1..n drawn from the category ``catalog``
    (category, margin_rate, min_price, max_price, min_qty, max_qty).

    Dates are uniform from ``start`` to the day before ``end``, times
    uniform in opening hours, customers uniform in 1001..9999, gender even,
    age by the band shares, category uniform over the catalogue, quantity and
    price uniform in the category's ranges (price in whole cents), unit cost
    = price x (1 - margin) rounded half up to cents, total = quantity x price.
    """
    cat = (catalog.select("category", "margin_rate", "min_price", "max_price", "min_qty",
                          "max_qty")
           .withColumn("cat_idx", (F.row_number().over(Window.orderBy("category")) - 1)
                       .cast("long")))
    k = catalog.agg(F.count(F.lit(1))).scalar()
    ids = spark.range(1, n + 1, numPartitions=partitions)
    start_d = F.lit(start).cast("date")
    days = F.datediff(F.lit(end).cast("date"), start_d)
    secs = _int_between(uniform(seed, "time"), OPEN_SECONDS, CLOSE_SECONDS - 1)
    band_u = uniform(seed, "age_band")
    age_u = uniform(seed, "age")
    age = None
    for lo, hi, cum in AGE_BANDS:
        draw = _int_between(age_u, lo, hi)
        age = F.when(band_u < cum, draw) if age is None else age.when(band_u < cum, draw)
    age = age.otherwise(_int_between(age_u, AGE_BANDS[-1][0], AGE_BANDS[-1][1]))
    rows = ids.select(
        "id",
        F.date_add(start_d, F.floor(uniform(seed, "date") * days).cast("int")).alias("sale_date"),
        F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                        ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))
        .alias("sale_time"),
        _int_between(uniform(seed, "customer"), FIRST_CUSTOMER, LAST_CUSTOMER).alias("customer_id"),
        F.when(uniform(seed, "gender") < 0.5, F.lit("Male")).otherwise(F.lit("Female"))
        .alias("gender"),
        age.alias("age"),
        F.floor(uniform(seed, "category") * F.lit(k)).cast("long").alias("cat_idx"),
        uniform(seed, "quantity").alias("u_qty"),
        uniform(seed, "price").alias("u_price"))
    j = rows.join(bounded_broadcast(cat), "cat_idx")
    price_cents = F.round((F.col("min_price") + F.col("u_price")
                           * (F.col("max_price") - F.col("min_price"))) * 100).cast("long")
    price = (price_cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    quantity = _int_between(F.col("u_qty"), F.col("min_qty"), F.col("max_qty"))
    margin = F.col("margin_rate").cast("decimal(18,6)")
    cogs = F.round(price * (F.lit(1).cast("decimal(18,6)") - margin), 2)
    return j.select(
        "id", "sale_date", "sale_time", "customer_id", "gender", "age", "category",
        quantity.alias("quantity"), price.cast("double").alias("price_per_unit"),
        cogs.cast("double").alias("cogs"),
        (price * quantity.cast("decimal(20,0)")).cast("double").alias("total_sale"))
