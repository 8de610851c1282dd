"""Structured Streaming jobs over the till payment messages.

Messages arrive in ``received_at`` order and may be re-delivered (the same
payment again, possibly later).  A payment is a ``transaction_id``; its copy
is the message that arrived first.  Every job survives restarts: progress and
state live in the checkpoint folder, and each micro-batch is written to its
result table idempotently, so a replayed batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.money import cents, from_cents
from salescope.schema import PAYMENT_COLUMNS, PAYMENT_SCHEMA
from salescope.session import checkpoint_root
from salescope.streaming.tables import newest, read_or_empty, run_available, write_batch


def payment_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment messages as a stream of Parquet files landing in ``path``."""
    reader = spark.readStream.schema(PAYMENT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# --- ingest: one row per payment -------------------------------------------

_LEDGER_SCHEMA = T.StructType(PAYMENT_SCHEMA.fields + [T.StructField("txn_month", T.DateType())])


def _first_messages(batch: DataFrame) -> DataFrame:
    w = Window.partitionBy("transaction_id").orderBy("received_at")
    return (batch.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
            .withColumn("txn_month", F.trunc(F.to_date("transaction_date"), "month")))


def _ingest_batch(table_path: str):
    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        first = _first_messages(batch.select(*PAYMENT_COLUMNS)).checkpoint()
        months = first.select("txn_month").distinct()
        stored = read_or_empty(spark, table_path, _LEDGER_SCHEMA).select("txn_month",
                                                                         "transaction_id")
        # Re-deliveries carry the payment's own event time, so only the
        # partitions of the months in the batch are read to find payments
        # that are already stored (the month list is bounded by the calendar).
        stored = stored.join(F.broadcast(months), "txn_month", "left_semi")
        new = first.join(stored, ["txn_month", "transaction_id"], "left_anti")
        # Small months become one file a batch; a large one is split over several tasks.
        (new.hint("rebalance", "txn_month").write.mode("append")
         .partitionBy("txn_month").parquet(table_path))
    return run


def ingest_payments(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append each payment once to the payments table at ``table_path``.

    Within a micro-batch the earliest message per payment wins; across
    batches a payment already stored (looked up in its day's partition) is
    dropped.  A replayed batch finds its own rows already stored, so the
    table never holds a payment twice.
    """
    run_available(stream.writeStream.foreachBatch(_ingest_batch(table_path))
                  .option("checkpointLocation", checkpoint))


def read_payments(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, _LEDGER_SCHEMA).select(*PAYMENT_COLUMNS)


# --- aggregates kept up to date from the stream -----------------------------

def _run_update(agg: DataFrame, table_path: str, checkpoint: str) -> None:
    """Each batch adds the new totals of the groups that it changed."""
    run_available(agg.writeStream.outputMode("update")
                  .foreachBatch(lambda batch, epoch: write_batch(batch, table_path, epoch))
                  .option("checkpointLocation", checkpoint))


def daily_store_revenue(payments_stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Running payments and revenue per (store, event day).

    Reads the ingested payments table as a stream, so each payment arrives
    once, as its first message; late payments update the day they belong to."""
    agg = (payments_stream
           .groupBy("store_code", F.to_date("transaction_date").alias("day"))
           .agg(F.count(F.lit(1)).alias("payments"),
                F.sum(cents("total_amount")).alias("revenue_cents")))
    _run_update(agg, table_path, checkpoint)


def read_daily_store_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    schema = "store_code string, day date, payments long, revenue_cents long, batch long"
    return (newest(spark.read.schema(schema).parquet(table_path), "store_code", "day")
            .select("store_code", "day", "payments", from_cents("revenue_cents").alias("revenue")))


def hourly_windows(payments_stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Payments and amount per store in tumbling one-hour event-time windows
    over the ingested payments stream.

    Every late payment still counts, so windows are never closed by a
    watermark; the window rows stay in state and are written again when changed."""
    w = F.window("transaction_date", "1 hour")
    agg = (payments_stream
           .groupBy("store_code", w.alias("w"))
           .agg(F.count(F.lit(1)).alias("payments"),
                F.sum(cents("total_amount")).alias("amount_cents"))
           .select("store_code", F.col("w.start").alias("window_start"),
                   F.col("w.end").alias("window_end"), "payments", "amount_cents"))
    _run_update(agg, table_path, checkpoint)


def read_hourly_windows(spark: SparkSession, table_path: str) -> DataFrame:
    schema = ("store_code string, window_start timestamp_ntz, window_end timestamp_ntz, "
              "payments long, amount_cents long, batch long")
    return (newest(spark.read.schema(schema).parquet(table_path), "store_code", "window_start")
            .select("store_code", "window_start", "window_end", "payments",
                    from_cents("amount_cents").alias("amount")))


def customer_running_spend(payments_stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Running payments, spend and first/last payment time per loyalty
    customer from the ingested payments stream."""
    agg = (payments_stream.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("payments"),
                F.sum(cents("total_amount")).alias("spent_cents"),
                F.min("transaction_date").alias("first_payment_at"),
                F.max("transaction_date").alias("last_payment_at")))
    _run_update(agg, table_path, checkpoint)


def read_customer_running_spend(spark: SparkSession, table_path: str) -> DataFrame:
    schema = ("customer_id long, payments long, spent_cents long, "
              "first_payment_at timestamp_ntz, last_payment_at timestamp_ntz, batch long")
    return (newest(spark.read.schema(schema).parquet(table_path), "customer_id")
            .select("customer_id", "payments", from_cents("spent_cents").alias("total_spent"),
                    "first_payment_at", "last_payment_at"))


def delay_seconds(received: str = "received_at", happened: str = "transaction_date"):
    """Whole seconds from event to arrival, rounded down."""
    return F.floor((F.col(received) - F.col(happened)).cast("decimal(18,6)")).cast("long")


def late_arrivals(payments_stream: DataFrame, table_path: str, checkpoint: str,
                  threshold_seconds: int = 600) -> None:
    """Per store: payments, payments that arrived more than
    ``threshold_seconds`` after they happened, and the worst delay.

    Reads the ingested payments table as a stream, where each payment
    already appears once with its first arrival time."""
    d = delay_seconds()
    agg = (payments_stream.groupBy("store_code")
           .agg(F.count(F.lit(1)).alias("payments"),
                F.count_if(d > threshold_seconds).alias("late_payments"),
                F.max(d).alias("max_delay_seconds")))
    _run_update(agg, table_path, checkpoint)


def read_late_arrivals(spark: SparkSession, table_path: str) -> DataFrame:
    schema = "store_code string, payments long, late_payments long, max_delay_seconds long, batch long"
    return (newest(spark.read.schema(schema).parquet(table_path), "store_code")
            .select("store_code", "payments", "late_payments",
                    (F.col("late_payments") / F.col("payments")).alias("late_share"),
                    "max_delay_seconds"))


def ingested_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """The payments table written by :func:`ingest_payments`, as a stream."""
    return (spark.readStream.schema(_LEDGER_SCHEMA).parquet(table_path)
            .select(*PAYMENT_COLUMNS))


def paths(root: str) -> dict[str, str]:
    return {name: os.path.join(root, name) for name in
            ("payments", "daily", "hourly", "customers", "late", "checkpoints")}


# Batch statements of the final results, over the deduplicated payments.
_FIRST_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                  ORDER BY received_at) AS rn FROM pos_transactions) t WHERE rn = 1)"""
_AMOUNT = "CAST(sum(CAST(floor(total_amount * 100 + 0.5) AS BIGINT)) AS DOUBLE) / 100.0"

POS_STREAM_INGEST_SQL = f"""
SELECT transaction_id, customer_id, store_code, payment_method, total_amount, transaction_date,
       received_at FROM {_FIRST_SQL}
"""
POS_DAILY_STORE_REVENUE_STREAM_SQL = f"""
SELECT store_code, CAST(transaction_date AS DATE) AS day, count(*) AS payments, {_AMOUNT} AS revenue
FROM {_FIRST_SQL} GROUP BY 1, 2
"""
POS_HOURLY_WINDOWS_SQL = f"""
SELECT store_code, date_trunc('hour', transaction_date) AS window_start,
       date_trunc('hour', transaction_date) + INTERVAL 1 HOUR AS window_end,
       count(*) AS payments, {_AMOUNT} AS amount
FROM {_FIRST_SQL} GROUP BY 1, 2, 3
"""
POS_CUSTOMER_RUNNING_SPEND_SQL = f"""
SELECT customer_id, count(*) AS payments, {_AMOUNT} AS total_spent,
       min(transaction_date) AS first_payment_at, max(transaction_date) AS last_payment_at
FROM {_FIRST_SQL} WHERE customer_id IS NOT NULL GROUP BY 1
"""
POS_LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT store_code,
                  CAST(floor(date_diff('microsecond', transaction_date, received_at) / 1000000.0)
                       AS BIGINT) AS delay FROM {_FIRST_SQL})
SELECT store_code, count(*) AS payments, count(*) FILTER (WHERE delay > 600) AS late_payments,
       (count(*) FILTER (WHERE delay > 600)) / count(*) AS late_share, max(delay) AS max_delay_seconds
FROM d GROUP BY 1
"""
