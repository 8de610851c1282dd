"""Column layouts of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The sale-line fact table as the store system delivers it.
SALES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("sale_time", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price_per_unit", T.DoubleType()),
    T.StructField("cogs", T.DoubleType()),
    T.StructField("total_sale", T.DoubleType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

# The eleven columns of a store export file, in header order.
EXPORT_COLUMNS = SALES_COLUMNS[:11]
EXPORT_SCHEMA = T.StructType(SALES_SCHEMA.fields[:11])
# A loaded export line: the sale columns plus where the line came from.
LOADED_EXPORT_SCHEMA = T.StructType(
    EXPORT_SCHEMA.fields
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

PAYMENT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])
PAYMENT_COLUMNS = [f.name for f in PAYMENT_SCHEMA.fields]
