"""Customer master records: current profile and slowly changing history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.components import connected_components
from salescope.functions.text import lower_trim, normalize_city

PROFILE_COLUMNS = ["customer_id", "email", "city", "gender", "age", "signup_date", "updated_at"]

CUSTOMER_PROFILE_CURRENT_SQL = """
SELECT customer_id, email, city, gender, age, signup_date, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
  FROM customer_profiles) t WHERE rn = 1
"""


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str,
                   earliest: bool = False) -> DataFrame:
    """One row per key: the row with the largest ``order_col`` (the smallest
    with ``earliest=True``).

    ``row_number() ... = 1`` lets Spark insert a per-task group limit before
    the shuffle, so repeated copies of a key are dropped map-side.  Rows tied
    on (key, order_col) are assumed identical, so the pick among them does
    not matter.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = F.col(order_col).asc() if earliest else F.col(order_col).desc()
    w = Window.partitionBy(*keys).orderBy(order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def customer_profile_current(profiles: DataFrame) -> DataFrame:
    """The current version of each customer's profile, as stored."""
    return latest_per_key(profiles.select(*PROFILE_COLUMNS), "customer_id", "updated_at")


def merge_profiles(current: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert a batch of profile versions into a current-profile table: the
    later ``updated_at`` wins, an equal or older one changes nothing.  Any
    order of batches gives the same table."""
    return customer_profile_current(current.select(*PROFILE_COLUMNS)
                                    .unionByName(versions.select(*PROFILE_COLUMNS)))


CUSTOMER_PROFILE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM customer_profiles)
SELECT customer_id, email, city, gender, age, signup_date, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current
FROM d
"""


def customer_profile_history(profiles: DataFrame) -> DataFrame:
    """Every profile version with its validity interval [valid_from, valid_to);
    the latest version is open-ended and current.  Exact copies collapse."""
    # Versions with equal customer_id and updated_at are identical rows.
    versions = profiles.select(*PROFILE_COLUMNS).distinct()
    return _with_validity(versions)


def _with_validity(versions: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return versions.select("customer_id", "email", "city", "gender", "age", "signup_date",
                           F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"),
                           nxt.isNull().alias("is_current"))


def merge_profile_history(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Merge new profile versions into a history table.

    Only customers that appear in the batch are rebuilt: their stored
    versions and the new ones are re-chained, which closes the previous
    current row.  Other customers' rows pass through untouched.
    """
    new = versions.select(*PROFILE_COLUMNS)
    touched = new.select("customer_id").distinct()
    keep = history.join(touched, "customer_id", "left_anti")
    old = (history.join(touched, "customer_id", "left_semi")
           .select("customer_id", "email", "city", "gender", "age", "signup_date",
                   F.col("valid_from").alias("updated_at")))
    rebuilt = _with_validity(old.unionByName(new).distinct())
    return keep.unionByName(rebuilt)


def current_cities(profiles: DataFrame) -> DataFrame:
    """customer_id and the normalized city of the current profile."""
    return (customer_profile_current(profiles)
            .select("customer_id", normalize_city("city").alias("city")))


def current_contacts(profiles: DataFrame) -> DataFrame:
    """Current profile with normalized city and email."""
    return (customer_profile_current(profiles)
            .select("customer_id", normalize_city("city").alias("city"),
                    lower_trim("email").alias("email"), "signup_date"))


CUSTOMER_MASTER_SQL = """
WITH RECURSIVE v AS (SELECT DISTINCT customer_id, nullif(lower(trim(email, ' \t\n\r\v\f')), '') AS email,
                  nullif(lower(trim(nfc_normalize(city), ' \t\n\r\v\f')), '') AS city, signup_date, updated_at FROM customer_profiles),
  links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM v a JOIN v b USING (email)),
  reach AS (SELECT DISTINCT customer_id AS a, customer_id AS b FROM v
            UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
  person AS (SELECT a AS customer_id, min(b) AS person_id FROM reach GROUP BY a)
SELECT person_id, count(DISTINCT customer_id) AS accounts,
       arg_max(email, (updated_at, customer_id)) FILTER (WHERE email IS NOT NULL) AS email,
       arg_max(city, (updated_at, customer_id)) FILTER (WHERE city IS NOT NULL) AS city, min(signup_date) AS signup_date
FROM v JOIN person USING (customer_id) GROUP BY person_id
"""


def customer_persons(profiles: DataFrame) -> DataFrame:
    """Each customer_id with its person_id, the smallest id among accounts linked by emails.

    Any version's email links accounts, also through chains of any length.  An email ties its
    accounts to the smallest of them, so an email that very many share makes no pairs.
    """
    held = profiles.select("customer_id", F.nullif(lower_trim("email"), F.lit("")).alias("email")).distinct()
    least = held.where("email IS NOT NULL").groupBy("email").agg(F.min("customer_id").alias("b"))
    found = connected_components(held.join(least, "email").select(F.col("customer_id").alias("a"), "b"))
    return held.select("customer_id").distinct() \
        .join(found.withColumnRenamed("node", "customer_id"), "customer_id", "left") \
        .select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))


def customer_master(profiles: DataFrame, persons: DataFrame) -> DataFrame:
    """One record per person, from the accounts that :func:`customer_persons` joins.

    Email and city are the latest known ones over all accounts (ties: the larger customer_id).
    """
    def newest(column: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("updated_at")))

    return profiles.select("customer_id", "signup_date", "updated_at", F.nullif(lower_trim("email"), F.lit("")).alias("email"),
                           F.nullif(normalize_city("city"), F.lit("")).alias("city")) \
        .groupBy("customer_id").agg(
            newest("email").alias("email"), F.max(F.when(F.col("email").isNotNull(), F.col("updated_at"))).alias("email_at"),
            newest("city").alias("city"), F.max(F.when(F.col("city").isNotNull(), F.col("updated_at"))).alias("city_at"),
            F.min("signup_date").alias("signup_date")) \
        .join(persons, "customer_id").groupBy("person_id").agg(
            F.count("*").alias("accounts"),
            F.max_by("email", F.when(F.col("email").isNotNull(), F.struct("email_at", "customer_id"))).alias("email"),
            F.max_by("city", F.when(F.col("city").isNotNull(), F.struct("city_at", "customer_id"))).alias("city"),
            F.min("signup_date").alias("signup_date"))
