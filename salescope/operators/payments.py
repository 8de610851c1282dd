"""Batch analyses of the till payment messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.money import cents, from_cents
from salescope.functions.text import lower_trim
from salescope.operators.profiles import latest_per_key
from salescope.schema import PAYMENT_COLUMNS


def first_messages(payments: DataFrame) -> DataFrame:
    """One row per payment: its first-arriving message."""
    return latest_per_key(payments.select(*PAYMENT_COLUMNS), "transaction_id", "received_at",
                          earliest=True)


PAYMENT_METHOD_MIX_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY received_at) AS rn FROM pos_transactions) t WHERE rn = 1),
     g AS (SELECT store_code, lower(trim(payment_method)) AS payment_method, count(*) AS payments,
                  CAST(sum(CAST(floor(total_amount * 100 + 0.5) AS BIGINT)) AS DOUBLE) / 100.0 AS amount
           FROM p GROUP BY 1, 2)
SELECT store_code, payment_method, payments, amount,
       payments / sum(payments) OVER (PARTITION BY store_code) AS payment_share
FROM g ORDER BY store_code NULLS LAST, payment_method
"""


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments and amount per store and payment method (case and padding
    of the method ignored), with the method's share of the store's payments.

    Re-delivered messages count once.  The share's window is partitioned by
    store over the aggregated (store, method) cells."""
    g = (first_messages(payments)
         .groupBy("store_code", lower_trim("payment_method").alias("payment_method"))
         .agg(F.count(F.lit(1)).alias("payments"),
              from_cents(F.sum(cents("total_amount"))).alias("amount")))
    share = F.col("payments") / F.sum("payments").over(Window.partitionBy("store_code"))
    return (g.withColumn("payment_share", share)
            .orderBy(F.asc_nulls_last("store_code"), "payment_method"))


def store_sales_reconciliation(export_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per store and day: sales in the store's export files against till
    payments, to spot missing export files or missing payments.

    The store of an export line is the folder of its file
    (``exports/<store>/...``); its day is the sale date of the row.  Payments
    count once (first message) on the day of their event time.  Both sides
    are aggregated per (store, day) before a full outer join, so the join
    sees at most one row per store and day on each side.

    Output: store_code, day, export_rows, export_revenue, payments,
    payment_amount and difference (export revenue minus payment amount, a
    missing side counting as 0).
    """
    from salescope.sources.exports import load_exports

    rows, _ = load_exports(export_lines)
    store = F.nullif(F.regexp_extract("file_name", r"^exports/([^/]+)/", 1), F.lit(""))
    ex = (rows.where(F.col("sale_date").isNotNull())
          .groupBy(store.alias("store_code"), F.col("sale_date").alias("day"))
          .agg(F.count(F.lit(1)).alias("export_rows"),
               F.sum(cents("total_sale")).alias("export_cents")))
    pay = (first_messages(payments)
           .groupBy("store_code", F.to_date("transaction_date").alias("day"))
           .agg(F.count(F.lit(1)).alias("payments"),
                F.sum(cents("total_amount")).alias("payment_cents")))
    e, p = ex.alias("e"), pay.alias("p")
    cond = (F.col("e.store_code").eqNullSafe(F.col("p.store_code"))
            & F.col("e.day").eqNullSafe(F.col("p.day")))
    j = e.join(p, cond, "full_outer")
    diff = F.coalesce(F.col("export_cents"), F.lit(0)) - F.coalesce(F.col("payment_cents"), F.lit(0))
    return j.select(
        F.when(F.col("e.day").isNotNull(), F.col("e.store_code")).otherwise(F.col("p.store_code"))
        .alias("store_code"),
        F.coalesce(F.col("e.day"), F.col("p.day")).alias("day"),
        F.coalesce(F.col("export_rows"), F.lit(0)).cast("long").alias("export_rows"),
        F.coalesce(from_cents("export_cents"), F.lit(0.0)).alias("export_revenue"),
        F.coalesce(F.col("payments"), F.lit(0)).cast("long").alias("payments"),
        F.coalesce(from_cents("payment_cents"), F.lit(0.0)).alias("payment_amount"),
        from_cents(diff).alias("difference"))


STORE_PAYMENT_ANOMALIES_SQL = """
WITH p AS (SELECT * FROM pos_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1),
  days AS (SELECT store_code, CAST(transaction_date AS DATE) AS day, count(*) AS payments,
                  CAST(sum(CAST(floor(total_amount * 100 + 0.5) AS BIGINT)) AS BIGINT) AS c FROM p GROUP BY ALL),
  usual AS (SELECT *, median(c) OVER (PARTITION BY store_code, dayofweek(day)) AS u FROM days WHERE c IS NOT NULL),
  typical AS (SELECT *, median(abs(c - u)) OVER (PARTITION BY store_code, dayofweek(day)) AS t FROM usual)
SELECT store_code, day, payments, c / 100 AS amount, u / 100 AS usual_amount, (c - u) / 100 AS deviation, t / 100 AS typical_deviation
FROM typical WHERE abs(c - u) > 5 * t
"""


def store_payment_anomalies(payments: DataFrame, factor: int = 5) -> DataFrame:
    """Store days whose amount is far from what the store usually takes on that weekday.

    Usual is the median amount; a day is reported if it lies more than ``factor`` times the
    median deviation away.  Amounts are whole cents, whose medians are exact in steps of half and
    quarter cents, so a day exactly at the limit is never reported.  The windows run over days.
    """
    days = first_messages(payments).groupBy("store_code", F.to_date("transaction_date").alias("day")) \
        .agg(F.count("*").alias("payments"), F.sum(cents("total_amount")).alias("amount")).where("amount IS NOT NULL")
    weekday = Window.partitionBy("store_code", F.dayofweek("day"))
    return days.withColumn("usual_amount", F.median("amount").over(weekday)) \
        .withColumn("deviation", F.col("amount") - F.col("usual_amount")) \
        .withColumn("typical_deviation", F.median(F.abs("deviation")).over(weekday)) \
        .where(F.abs("deviation") > factor * F.col("typical_deviation")) \
        .select("store_code", "day", "payments",
                *((F.col(c) / 100).alias(c) for c in ("amount", "usual_amount", "deviation", "typical_deviation")))


SHARED_LOYALTY_CARDS_SQL = """
WITH p AS (SELECT * FROM (SELECT * FROM pos_transactions
                          QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1) t
           WHERE customer_id IS NOT NULL AND store_code IS NOT NULL),
  clash AS (SELECT * FROM p SEMI JOIN p q ON q.customer_id = p.customer_id AND q.store_code <> p.store_code
            AND q.transaction_date BETWEEN p.transaction_date - INTERVAL 10 MINUTE AND p.transaction_date + INTERVAL 10 MINUTE)
SELECT customer_id, any_value(n.payments) AS payments, count(*) AS clashing_payments, count(DISTINCT store_code) AS stores,
       min(transaction_date) AS first_clash_at, max(transaction_date) AS last_clash_at
FROM clash JOIN (SELECT customer_id, count(*) AS payments FROM p GROUP BY customer_id) n USING (customer_id) GROUP BY customer_id
"""


def shared_loyalty_cards(payments: DataFrame, minutes: int = 10) -> DataFrame:
    """Cards used in different stores within ``minutes``, with the payments that clash.

    Time is cut into slots as long as the window.  Payments of one slot are always close enough,
    and of the neighbouring slots only each store's last or first payment matters.  So payments
    are compared with a few figures per slot, never with each other, however busy a card is.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("transaction_date"))
    window = minutes * 60_000_000
    kept = first_messages(payments).where("customer_id IS NOT NULL AND store_code IS NOT NULL") \
        .select("customer_id", "store_code", "transaction_date", micros.alias("at")) \
        .withColumn("slot", F.floor(F.col("at") / window))
    slots = kept.groupBy("customer_id", "slot", "store_code").agg(F.min("at").alias("first"), F.max("at").alias("last")) \
        .groupBy("customer_id", "slot").agg(F.collect_list(F.struct("store_code", "first", "last")).alias("stores"))
    card = Window.partitionBy("customer_id").orderBy("slot")

    def beside(step: int) -> Column:
        """The stores of the slot before (-1) or after (1), if the card was used in it."""
        there = F.lag if step < 0 else F.lead
        return F.when(there("slot").over(card) == F.col("slot") + step, there("stores").over(card))

    def other(stores: str, field: str) -> Column:
        return F.transform(F.filter(stores, lambda s: s["store_code"] != F.col("store_code")), lambda s: s[field])

    clashes = (F.size("stores") > 1) | (F.array_max(other("before", "last")) >= F.col("at") - window) \
        | (F.array_min(other("after", "first")) <= F.col("at") + window)
    used = kept.join(slots.withColumns({"before": beside(-1), "after": beside(1)}), ["customer_id", "slot"]) \
        .select("customer_id", "store_code", "transaction_date", F.coalesce(clashes, F.lit(False)).alias("clash"))
    when = F.when(F.col("clash"), F.col("transaction_date"))
    return used.groupBy("customer_id").agg(
        F.count("*").alias("payments"), F.count_if("clash").alias("clashing_payments"),
        F.size(F.collect_set(F.when(F.col("clash"), F.col("store_code")))).cast("long").alias("stores"),
        F.min(when).alias("first_clash_at"), F.max(when).alias("last_clash_at")).where("clashing_payments > 0")
