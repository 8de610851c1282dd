"""Data preparation and quality: current rows, conforming, validation,
cost recomputation and load lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.dates import month_key
from salescope.functions.joins import bounded_broadcast
from salescope.functions.money import is_refund
from salescope.functions.text import lower_trim, normalize_nfc
from salescope.operators.profiles import latest_per_key
from salescope.schema import EXPORT_COLUMNS, SALES_COLUMNS

# Gross margin used for categories without a row in the margin table.
DEFAULT_MARGIN = 0.35

_COLS = ", ".join(SALES_COLUMNS)

SALES_CURRENT_ROWS_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM retail_sales) t
WHERE rn = 1
"""


def sales_current_rows(sales: DataFrame) -> DataFrame:
    """One current row per sale id: the version with the latest loaded_at
    (re-sent copies collapse, corrections replace).  Nothing else changes."""
    return latest_per_key(sales.select(*SALES_COLUMNS), "id", "loaded_at")


def merge_sales(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of sale rows into a current-rows table by id: a later
    loaded_at wins, an equal or older one changes nothing."""
    return sales_current_rows(current.select(*SALES_COLUMNS)
                              .unionByName(batch.select(*SALES_COLUMNS)))


def _canonical_categories(products: DataFrame) -> DataFrame:
    """Lower-cased, trimmed key -> canonical category, from the catalogue."""
    return (products.where(F.col("category").isNotNull())
            .groupBy(lower_trim("category").alias("_key"))
            .agg(F.min("category").alias("_canonical")))


def _conform_gender(c):
    g = lower_trim(c)
    return (F.when(g.isin("male", "m"), F.lit("Male"))
            .when(g.isin("female", "f"), F.lit("Female")))


def conform_sales(sales: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conform current sale rows; returns (conformed, quarantined).

    Categories are matched to the catalogue ignoring case and padding and
    replaced by the canonical spelling; genders become Male/Female or NULL;
    ages outside 1..120 become NULL.  Rows without a date or with a category
    the catalogue does not know are quarantined unchanged.
    """
    return _conform(sales_current_rows(sales), products)


def _conform(current: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    canon = bounded_broadcast(_canonical_categories(products))
    j = current.join(canon, lower_trim("category") == F.col("_key"), "left")
    bad = F.col("id").isNull() | F.col("sale_date").isNull() | F.col("_canonical").isNull()
    quarantined = j.where(bad).select(*current.columns)
    conformed = j.where(~bad).select(*[
        F.col("_canonical").alias("category") if c == "category"
        else _conform_gender("gender").alias("gender") if c == "gender"
        else F.when(F.col("age").between(1, 120), F.col("age")).alias("age") if c == "age"
        else F.col(c) for c in current.columns])
    return conformed, quarantined


def all_sources(sales: DataFrame, exported: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One clean sales table from the system feed and the store export files; returns (conformed,
    quarantined), both with a ``source`` of 'feed' or 'files'.

    ``exported`` holds parsed export lines with their file_name and line_no.  The feed wins over
    the files.  Of several lines with one id the one in the latest file counts, by the date in the
    file's name, then its name and the line number; so a file that came twice changes nothing.
    Values are conformed as in :func:`conform_sales`; rows without an id are quarantined too.
    """
    feed = sales_current_rows(sales).select(*EXPORT_COLUMNS, "product_id", F.lit("feed").alias("source"))
    new = exported.join(sales.select("id").distinct(), "id", "left_anti")
    latest = F.struct(F.regexp_extract("file_name", r"sales_(\d{8})_[^/]*$", 1), "file_name", "line_no")
    files = latest_per_key(new.where("id IS NOT NULL").withColumn("_latest", latest), "id", "_latest") \
        .select(*EXPORT_COLUMNS).union(new.where("id IS NULL").select(*EXPORT_COLUMNS)) \
        .select("*", F.lit(None).cast("long").alias("product_id"), F.lit("files").alias("source"))
    return _conform(feed.unionByName(files), products)


def sales_conform(sales: DataFrame, products: DataFrame) -> DataFrame:
    """The conformed rows of :func:`conform_sales`."""
    return conform_sales(sales, products)[0]


SALES_CONFORM_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC)
                                AS rn FROM retail_sales) t WHERE rn = 1),
     canon AS (SELECT lower(trim(category)) AS k, min(category) AS c FROM products
               WHERE category IS NOT NULL GROUP BY 1)
SELECT id, sale_date, sale_time, customer_id,
       CASE WHEN lower(trim(gender)) IN ('male', 'm') THEN 'Male'
            WHEN lower(trim(gender)) IN ('female', 'f') THEN 'Female' END AS gender,
       CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age,
       canon.c AS category, quantity, price_per_unit, cogs, total_sale, product_id, loaded_at
FROM cur JOIN canon ON lower(trim(cur.category)) = canon.k
WHERE sale_date IS NOT NULL
"""

VALIDATION_RULES = ["null_sale_date", "null_sale_time", "null_customer_id", "null_category",
                    "null_cogs", "null_product_id", "refund", "zero_price", "total_mismatch",
                    "age_out_of_range", "unlisted_category", "repeated_id"]

SALES_VALIDATION_SQL = """
WITH m AS (SELECT DISTINCT lower(trim(category)) AS k FROM category_margins),
     r AS (SELECT s.*, m.k FROM retail_sales s LEFT JOIN m ON lower(trim(s.category)) = m.k),
     rep AS (SELECT coalesce(sum(c), 0) AS n FROM (SELECT count(*) AS c FROM retail_sales
                                                    GROUP BY id HAVING count(*) > 1) t),
     c AS (SELECT count(*) AS total,
                  count(*) FILTER (WHERE sale_date IS NULL) AS null_sale_date,
                  count(*) FILTER (WHERE sale_time IS NULL) AS null_sale_time,
                  count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
                  count(*) FILTER (WHERE category IS NULL) AS null_category,
                  count(*) FILTER (WHERE cogs IS NULL) AS null_cogs,
                  count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
                  count(*) FILTER (WHERE quantity < 0 OR total_sale < 0) AS refund,
                  count(*) FILTER (WHERE price_per_unit = 0) AS zero_price,
                  count(*) FILTER (WHERE abs(quantity * price_per_unit - total_sale) > 0.005)
                      AS total_mismatch,
                  count(*) FILTER (WHERE age IS NOT NULL AND (age < 16 OR age > 100))
                      AS age_out_of_range,
                  count(*) FILTER (WHERE category IS NOT NULL AND k IS NULL) AS unlisted_category
           FROM r)
SELECT rule, CAST(failed_rows AS BIGINT) AS failed_rows,
       failed_rows / nullif(total, 0) AS failed_share
FROM (SELECT total, null_sale_date, null_sale_time, null_customer_id, null_category, null_cogs,
             null_product_id, refund, zero_price, total_mismatch, age_out_of_range,
             unlisted_category, (SELECT n FROM rep) AS repeated_id FROM c)
UNPIVOT (failed_rows FOR rule IN (null_sale_date, null_sale_time, null_customer_id, null_category,
         null_cogs, null_product_id, refund, zero_price, total_mismatch, age_out_of_range,
         unlisted_category, repeated_id))
"""


def sales_validation(sales: DataFrame, margins: DataFrame) -> DataFrame:
    """How many rows break each data rule, and their share of all rows.

    The row rules are counted in one scan; repeated ids need a count per id,
    whose total comes back as a scalar subquery."""
    keys = bounded_broadcast(margins.select(lower_trim("category").alias("_k")).distinct())
    r = sales.join(keys, lower_trim("category") == F.col("_k"), "left")
    rules = {
        "null_sale_date": F.col("sale_date").isNull(),
        "null_sale_time": F.col("sale_time").isNull(),
        "null_customer_id": F.col("customer_id").isNull(),
        "null_category": F.col("category").isNull(),
        "null_cogs": F.col("cogs").isNull(),
        "null_product_id": F.col("product_id").isNull(),
        "refund": is_refund(),
        "zero_price": F.col("price_per_unit") == 0,
        "total_mismatch": F.abs(F.col("quantity") * F.col("price_per_unit")
                                - F.col("total_sale")) > 0.005,
        "age_out_of_range": F.col("age").isNotNull() & ((F.col("age") < 16) | (F.col("age") > 100)),
        "unlisted_category": F.col("category").isNotNull() & F.col("_k").isNull(),
    }
    repeated = (sales.groupBy("id").agg(F.count(F.lit(1)).alias("c"))
                .where(F.col("c") > 1).agg(F.coalesce(F.sum("c"), F.lit(0))).scalar())
    counts = r.agg(F.count(F.lit(1)).alias("_total"),
                   *[F.count_if(cond).alias(name) for name, cond in rules.items()])
    counts = counts.withColumn("repeated_id", repeated.cast("long"))
    long = counts.unpivot("_total", VALIDATION_RULES, "rule", "failed_rows")
    return long.select("rule", F.col("failed_rows").cast("long"),
                       F.try_divide(F.col("failed_rows"), F.col("_total")).cast("double")
                       .alias("failed_share"))


APPLY_COSTS_SQL = """
SELECT s.id, s.sale_date, s.sale_time, s.customer_id, s.gender, s.age, s.category, s.quantity,
       s.price_per_unit,
       CAST(round(CAST(s.price_per_unit AS DECIMAL(18,2))
                  * (1 - CAST(coalesce(m.margin_rate, 0.35) AS DECIMAL(18,6))), 2) AS DOUBLE) AS cogs,
       CAST(CAST(s.price_per_unit AS DECIMAL(18,2)) * s.quantity AS DOUBLE) AS total_sale,
       s.product_id, s.loaded_at
FROM retail_sales s LEFT JOIN category_margins m ON s.category = m.category
"""


def apply_costs(sales: DataFrame, margins: DataFrame,
                default_margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Recompute unit cost = price x (1 - category margin), rounded half up
    to cents, and line total = quantity x price, in exact decimals.

    The margin table is a small dimension (checked before it is broadcast);
    categories match exactly as stored, and unknown or NULL categories take
    ``default_margin``."""
    m = bounded_broadcast(margins.select(F.col("category").alias("_cat"),
                                         F.col("margin_rate").alias("_margin")))
    j = sales.join(m, F.col("category") == F.col("_cat"), "left")
    price = F.col("price_per_unit").cast("decimal(18,2)")
    margin = F.coalesce(F.col("_margin"), F.lit(default_margin)).cast("decimal(18,6)")
    cogs = F.round(price * (F.lit(1).cast("decimal(18,6)") - margin), 2).cast("double")
    total = (price * F.col("quantity").cast("decimal(20,0)")).cast("double")
    return j.select(*[cogs.alias("cogs") if c == "cogs"
                      else total.alias("total_sale") if c == "total_sale"
                      else F.col(c) for c in SALES_COLUMNS])


SALES_LOAD_LATENESS_SQL = """
WITH d AS (SELECT strftime(sale_date, '%Y-%m') AS month,
                  CAST(date_diff('day', sale_date, CAST(loaded_at AS DATE)) AS BIGINT) AS delay
           FROM retail_sales WHERE sale_date IS NOT NULL)
SELECT month, count(*) AS rows, count(*) FILTER (WHERE delay > 2) AS late_rows,
       (count(*) FILTER (WHERE delay > 2)) / count(*) AS late_share, max(delay) AS max_delay_days
FROM d GROUP BY 1 ORDER BY 1
"""


def sales_load_lateness(sales: DataFrame, late_days: int = 2) -> DataFrame:
    """Per sale month: rows, rows loaded more than ``late_days`` days after
    the sale, their share and the largest delay in days."""
    delay = F.datediff(F.to_date("loaded_at"), F.col("sale_date")).cast("long")
    d = (sales.where(F.col("sale_date").isNotNull())
         .select(month_key("sale_date").alias("month"), delay.alias("delay")))
    return (d.groupBy("month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("delay") > late_days).alias("late_rows"),
                 F.max("delay").alias("max_delay_days"))
            .select("month", "rows", "late_rows",
                    (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_delay_days")
            .orderBy("month"))


PROFILE_RULES = ["null_email", "long_email", "null_city", "untidy_city", "null_gender",
                 "nonstandard_gender", "unknown_gender", "null_age", "age_out_of_range",
                 "signup_after_update", "repeated_version"]

PROFILE_VALIDATION_SQL = """
WITH p AS (SELECT *,
             nfc_normalize(city) AS nfc_city,
             lower(trim(gender)) AS g FROM customer_profiles),
     rep AS (SELECT coalesce(sum(c), 0) AS n FROM (SELECT count(*) AS c FROM customer_profiles
                                                    GROUP BY customer_id, updated_at
                                                    HAVING count(*) > 1) t),
     c AS (SELECT count(*) AS total,
                  count(*) FILTER (WHERE email IS NULL) AS null_email,
                  count(*) FILTER (WHERE length(email) > 150) AS long_email,
                  count(*) FILTER (WHERE city IS NULL) AS null_city,
                  count(*) FILTER (WHERE city <> trim(city) OR city <> nfc_city
                                   OR (city = upper(city) AND city <> lower(city))
                                   OR (city = lower(city) AND city <> upper(city))) AS untidy_city,
                  count(*) FILTER (WHERE gender IS NULL) AS null_gender,
                  count(*) FILTER (WHERE g IN ('male', 'female', 'm', 'f')
                                   AND gender NOT IN ('Male', 'Female')) AS nonstandard_gender,
                  count(*) FILTER (WHERE gender IS NOT NULL
                                   AND g NOT IN ('male', 'female', 'm', 'f')) AS unknown_gender,
                  count(*) FILTER (WHERE age IS NULL) AS null_age,
                  count(*) FILTER (WHERE age IS NOT NULL AND (age < 16 OR age > 100))
                      AS age_out_of_range,
                  count(*) FILTER (WHERE signup_date > CAST(updated_at AS DATE))
                      AS signup_after_update
           FROM p)
SELECT rule, CAST(failed_rows AS BIGINT) AS failed_rows,
       failed_rows / nullif(total, 0) AS failed_share
FROM (SELECT total, null_email, long_email, null_city, untidy_city, null_gender,
             nonstandard_gender, unknown_gender, null_age, age_out_of_range, signup_after_update,
             (SELECT n FROM rep) AS repeated_version FROM c)
UNPIVOT (failed_rows FOR rule IN (null_email, long_email, null_city, untidy_city, null_gender,
         nonstandard_gender, unknown_gender, null_age, age_out_of_range, signup_after_update,
         repeated_version))
"""


def profile_validation(profiles: DataFrame) -> DataFrame:
    """How many customer profile rows break each data rule, and their share.

    Rules: missing or over-long (over 150 characters) email; missing city,
    or a city that is padded, not in Unicode NFC, or written all in upper or
    all in lower case; missing gender, a recognisable but non-standard
    gender code (male, F, ...), or an unknown one; missing or implausible
    age (outside 16..100); a signup date after the version's update time;
    and repeated versions (rows whose customer and update time occur more
    than once, counting all of them).  One scan for the row rules; the
    repeated versions come back as a scalar subquery."""
    g = lower_trim("gender")
    city = F.col("city")
    nfc_city = normalize_nfc(city)
    rules = {
        "null_email": F.col("email").isNull(),
        "long_email": F.length("email") > 150,
        "null_city": city.isNull(),
        "untidy_city": (city != F.trim(city)) | (city != nfc_city)
        | ((city == F.upper(city)) & (city != F.lower(city)))
        | ((city == F.lower(city)) & (city != F.upper(city))),
        "null_gender": F.col("gender").isNull(),
        "nonstandard_gender": g.isin("male", "female", "m", "f")
        & ~F.col("gender").isin("Male", "Female"),
        "unknown_gender": F.col("gender").isNotNull() & ~g.isin("male", "female", "m", "f"),
        "null_age": F.col("age").isNull(),
        "age_out_of_range": F.col("age").isNotNull()
        & ((F.col("age") < 16) | (F.col("age") > 100)),
        "signup_after_update": F.col("signup_date") > F.to_date("updated_at"),
    }
    repeated = (profiles.groupBy("customer_id", "updated_at").agg(F.count(F.lit(1)).alias("c"))
                .where(F.col("c") > 1).agg(F.coalesce(F.sum("c"), F.lit(0))).scalar())
    counts = profiles.agg(F.count(F.lit(1)).alias("_total"),
                          *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                            for name, cond in rules.items()])
    counts = counts.withColumn("repeated_version", repeated.cast("long"))
    long = counts.unpivot("_total", PROFILE_RULES, "rule", "failed_rows")
    return long.select("rule", F.col("failed_rows").cast("long"),
                       F.try_divide(F.col("failed_rows"), F.col("_total")).cast("double")
                       .alias("failed_share"))
