"""Streaming jobs over the sale-row load stream, with corrections.

Rows arrive in ``loaded_at`` order.  A row whose id was seen before replaces the earlier version
when its loaded_at is later (a correction); an exact repeat changes nothing.  So each batch adds
signed changes: plus the versions that became current, minus those they replaced.  Results are
sums over these changes.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.dates import month_key
from salescope.functions.money import cents, from_cents, profit_cents
from salescope.operators.customers import AS_OF, score_customers
from salescope.operators.profiles import latest_per_key
from salescope.schema import SALES_COLUMNS, SALES_SCHEMA
from salescope.session import checkpoint_root
from salescope.streaming.tables import read_or_empty, run_available, write_batch

# Ids per partition of the version table.  New sale ids arrive close together, so a batch
# meets few of these partitions, and Spark prunes the others from the join.
ID_BLOCK = 1_000_000
VERSION_SCHEMA = T.StructType(SALES_SCHEMA.fields + [T.StructField("batch", T.LongType()),
                                                     T.StructField("id_block", T.LongType())])


def sales_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Sale rows as a stream of Parquet files landing in ``path``."""
    reader = spark.readStream.schema(SALES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def current_rows(spark: SparkSession, versions_path: str) -> DataFrame:
    """The current version of every sale in the version table."""
    return latest_per_key(read_or_empty(spark, versions_path, VERSION_SCHEMA).select(*SALES_COLUMNS), "id", "loaded_at")


def signed_versions(rows: DataFrame, versions_path: str, batch: int) -> DataFrame:
    """Add a batch's new current versions to the version table.

    Returns them with ``sign`` 1, and the versions that they replace with -1.  Only what earlier
    batches wrote is looked up, so a repeated batch gives the same changes.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    latest = latest_per_key(rows.select(*SALES_COLUMNS), "id", "loaded_at") \
        .withColumn("id_block", F.floor(F.col("id") / ID_BLOCK).cast("long")).checkpoint()
    before = read_or_empty(spark, versions_path, VERSION_SCHEMA).where(F.col("batch") < batch)
    before = latest_per_key(before.join(latest.select("id_block", "id"), ["id_block", "id"], "left_semi"), "id", "loaded_at") \
        .select("id", F.struct(*SALES_COLUMNS).alias("before"))
    new = latest.join(before, "id", "left") \
        .where(F.col("before").isNull() | (F.col("loaded_at") > F.col("before.loaded_at"))).checkpoint()
    write_batch(new.drop("before").hint("rebalance", "id_block"), versions_path, batch, "id_block")
    return new.select(*SALES_COLUMNS, F.lit(1).alias("sign")) \
        .union(new.where("before IS NOT NULL").select("before.*", F.lit(-1)))


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    run_available(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))


# --- monthly revenue and profit ---------------------------------------------

_MONTHLY = ("transaction_count", "revenue_cents", "profit_cents", "profit_rows")


def _monthly_batch(root: str) -> Callable[[DataFrame, int], None]:
    def run(rows: DataFrame, batch: int) -> None:
        sign, profit = F.col("sign"), profit_cents()
        changes = signed_versions(rows, os.path.join(root, "versions"), batch) \
            .groupBy(month_key("sale_date").alias("month")).agg(
                F.sum(sign).alias("transaction_count"), F.sum(sign * cents("total_sale")).alias("revenue_cents"),
                F.sum(sign * profit).alias("profit_cents"), F.sum(F.when(profit.isNotNull(), sign)).alias("profit_rows"))
        write_batch(changes, os.path.join(root, "monthly"), batch)
    return run


def current_monthly(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Keep monthly transactions, revenue and profit over the current rows."""
    _run(stream, _monthly_batch(root), checkpoint)


def read_current_monthly(spark: SparkSession, root: str) -> DataFrame:
    schema = f"month string, {', '.join(f'{name} long' for name in _MONTHLY)}"
    return spark.read.schema(schema).parquet(os.path.join(root, "monthly")).groupBy("month") \
        .agg(*(F.sum(name).alias(name) for name in _MONTHLY)).where("transaction_count > 0") \
        .select("month", "transaction_count", from_cents("revenue_cents").alias("revenue"),
                F.when(F.col("profit_rows") > 0, from_cents("profit_cents")).alias("profit")) \
        .orderBy(F.asc_nulls_last("month"))


# --- customer RFM kept current ------------------------------------------------

def _rfm_batch(root: str) -> Callable[[DataFrame, int], None]:
    def run(rows: DataFrame, batch: int) -> None:
        changes = signed_versions(rows, os.path.join(root, "versions"), batch).groupBy("customer_id", "sale_date") \
            .agg(F.sum("sign").alias("sales"), F.sum(F.col("sign") * cents("total_sale")).alias("cents"))
        write_batch(changes, os.path.join(root, "customer_days"), batch)
    return run


def customer_rfm(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Keep each customer's frequency, spend and last purchase current.

    A batch adds changes per customer and day of sale, of the customers that it touches.  With
    days kept apart, a last purchase that is taken back uncovers the one before it.
    """
    _run(stream, _rfm_batch(root), checkpoint)


def read_customer_rfm(spark: SparkSession, root: str,
                      as_of: str | dt.date | None = AS_OF) -> DataFrame:
    days = spark.read.schema("customer_id long, sale_date date, sales long, cents long") \
        .parquet(os.path.join(root, "customer_days")).groupBy("customer_id", "sale_date") \
        .agg(F.sum("sales").alias("sales"), F.sum("cents").alias("cents")).where("sales > 0")
    customers = days.groupBy("customer_id").agg(
        F.sum("sales").alias("frequency"), F.sum("cents").alias("monetary_cents"), F.max("sale_date").alias("last_date"))
    return score_customers(customers, as_of).select(
        "customer_id", "recency_days", "frequency", "monetary", "recency_score",
        "frequency_score", "monetary_score", "rfm_total", "customer_segment")


_CURRENT_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC)
                    AS rn FROM retail_sales) t WHERE rn = 1)"""

# Batch statements of the final results: the same figures over the current rows.
SALES_CURRENT_MONTHLY_STREAM_SQL = f"""
SELECT strftime(sale_date, '%Y-%m') AS month, count(*) AS transaction_count,
       CAST(sum(CAST(floor(total_sale * 100 + 0.5) AS BIGINT)) AS DOUBLE) / 100.0 AS revenue,
       CAST(sum(CAST(floor(total_sale * 100 + 0.5) AS BIGINT)
                - CAST(floor(cogs * 100 + 0.5) AS BIGINT) * quantity) AS DOUBLE) / 100.0 AS profit
FROM {_CURRENT_SQL} GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def _rfm_sql() -> str:
    from salescope.operators.customers import RFM_CUSTOMER_SCORES_SQL
    return RFM_CUSTOMER_SCORES_SQL.replace("FROM retail_sales", "FROM " + _CURRENT_SQL)


CUSTOMER_RFM_INCREMENTAL_SQL = _rfm_sql()
