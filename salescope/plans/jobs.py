"""Jobs: read a folder of input tables and run one analysis.

Each job takes the SparkSession and the folder holding the ``<table>.parquet``
inputs and returns the lazy result DataFrame; nothing is collected.  The
folder is always an argument, so the same job runs on a laptop sample or a
cluster's shared storage.  Jobs that write (exports, loads, streams, the
report) write below a new folder under the session's checkpoint root.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import (baskets, categories, customers, generate, history, models, overview,
                                 payments, pricing, profiles, profit, quality, trends)
from salescope.plans import report
from salescope.schema import PAYMENT_SCHEMA, PROFILE_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from salescope.session import work_dir
from salescope.sources import exports, files, incremental, sql
from salescope.sources.tables import read_sales, read_table, stream_table
from salescope.streaming import payments as payment_streams
from salescope.streaming import sales as sale_streams
from salescope.streaming.tables import write_batch

log = logging.getLogger(__name__)


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_sales(spark, base_dir)


# Overview
def overview_stats(spark, base_dir):
    return overview.overview_stats(_sales(spark, base_dir))


def category_breakdown(spark, base_dir):
    return overview.category_breakdown(_sales(spark, base_dir))


def gender_breakdown(spark, base_dir):
    return overview.gender_breakdown(_sales(spark, base_dir))


def top_customers(spark, base_dir):
    return overview.top_customers(_sales(spark, base_dir))


def dataset_summary(spark, base_dir):
    return overview.dataset_summary(_sales(spark, base_dir))


def value_counts(spark, base_dir):
    return overview.value_counts(_sales(spark, base_dir))


def top_categories(spark, base_dir):
    return overview.top_categories(_sales(spark, base_dir))


def filter_transactions(spark, base_dir):
    return overview.filter_transactions(_sales(spark, base_dir))


def headline_insights(spark, base_dir):
    return customers.headline_insights(_sales(spark, base_dir))


# Trends
def monthly_trend(spark, base_dir):
    return trends.monthly_trend(_sales(spark, base_dir))


def weekday_trend(spark, base_dir):
    return trends.weekday_trend(_sales(spark, base_dir))


def hourly_trend(spark, base_dir):
    return trends.hourly_trend(_sales(spark, base_dir))


def daily_growth(spark, base_dir):
    return trends.daily_growth(_sales(spark, base_dir))


def daily_growth_filled(spark, base_dir):
    return trends.daily_growth_filled(_sales(spark, base_dir))


def period_sales(spark, base_dir):
    return trends.period_sales(_sales(spark, base_dir))


def seasonal_trends(spark, base_dir):
    return trends.seasonal_trends(_sales(spark, base_dir))


def category_month_revenue(spark, base_dir):
    return trends.category_month_revenue(_sales(spark, base_dir))


def weekday_hour_heatmap(spark, base_dir):
    return trends.weekday_hour_heatmap(_sales(spark, base_dir))


# Categories and products
def category_detail(spark, base_dir):
    return categories.category_detail(_sales(spark, base_dir))


def category_prices(spark, base_dir):
    return categories.category_prices(_sales(spark, base_dir))


def approx_category_prices(spark, base_dir):
    return categories.approx_category_prices(_sales(spark, base_dir))


def cross_sell(spark, base_dir):
    return categories.cross_sell(_sales(spark, base_dir))


def category_pair_affinity(spark, base_dir):
    return categories.category_pair_affinity(_sales(spark, base_dir))


def product_popularity(spark, base_dir):
    return categories.product_popularity(_sales(spark, base_dir),
                                         read_table(spark, base_dir, "products"))


def refund_summary(spark, base_dir):
    return categories.refund_summary(_sales(spark, base_dir))


# Customers
def demographic_segments(spark, base_dir):
    return customers.demographic_segments(_sales(spark, base_dir))


def rfm_customer_scores(spark, base_dir):
    return customers.rfm_customer_scores(_sales(spark, base_dir))


def rfm_segments(spark, base_dir):
    return customers.rfm_segments(_sales(spark, base_dir))


def customer_lifetime_value(spark, base_dir):
    return customers.customer_lifetime_value(_sales(spark, base_dir))


def value_segments(spark, base_dir):
    return customers.value_segments(_sales(spark, base_dir))


def rfm_segment_migration(spark, base_dir):
    return customers.rfm_segment_migration(_sales(spark, base_dir))


def cohort_retention(spark, base_dir):
    return customers.cohort_retention(_sales(spark, base_dir))


def new_vs_returning_monthly(spark, base_dir):
    return customers.new_vs_returning_monthly(_sales(spark, base_dir))


def geographic_sales(spark, base_dir):
    return customers.geographic_sales(_sales(spark, base_dir),
                                      read_table(spark, base_dir, "customer_profiles"))


def city_category_profit(spark, base_dir):
    return customers.city_category_profit(_sales(spark, base_dir),
                                          read_table(spark, base_dir, "customer_profiles"))


def customer_360(spark, base_dir):
    return customers.customer_360(_sales(spark, base_dir),
                                  read_table(spark, base_dir, "customer_profiles"))


def approx_monthly_customers(spark, base_dir):
    return customers.approx_monthly_customers(_sales(spark, base_dir))


def heavy_hitter_customers(spark, base_dir):
    return customers.heavy_hitter_customers(_sales(spark, base_dir))


# Profit
def profit_overall(spark, base_dir):
    return profit.profit_overall(_sales(spark, base_dir))


def profit_by_category(spark, base_dir):
    return profit.profit_by_category(_sales(spark, base_dir))


def profit_by_month(spark, base_dir):
    return profit.profit_by_month(_sales(spark, base_dir))


def top_products(spark, base_dir):
    return profit.top_products(_sales(spark, base_dir))


def profit_by_segment(spark, base_dir):
    return profit.profit_by_segment(_sales(spark, base_dir))


def product_profitability(spark, base_dir):
    return profit.product_profitability(_sales(spark, base_dir),
                                        read_table(spark, base_dir, "products"))


# Preparation and quality
def _two_loads(df, column):
    """The rows in arrival order as two loads: up to the median of
    ``column`` and after it; every row is in exactly one load."""
    cut = df.select(F.percentile_approx(column, 0.5)).scalar()
    return df.where(F.col(column) <= cut), df.where(~(F.col(column) <= cut) | F.col(column).isNull())


def sales_current_rows(spark, base_dir):
    """Add the sale rows to a table in two arrival-ordered loads, and return the
    current row per id (latest loaded_at wins)."""
    path = _out(spark, "sales_versions")
    for i, load in enumerate(_two_loads(_sales(spark, base_dir).select(*SALES_COLUMNS), "loaded_at")):
        write_batch(quality.sales_current_rows(load), path, i)
    return quality.sales_current_rows(spark.read.schema(SALES_SCHEMA).parquet(path))


def sales_conform(spark, base_dir):
    """Conform the current sale rows, write the conformed table and the
    quarantined rows, and return the conformed table."""
    conformed, quarantined = quality.conform_sales(_sales(spark, base_dir),
                                                   read_table(spark, base_dir, "products"))
    out = _out(spark, "sales_conform")
    quarantined.write.parquet(out + "/quarantine")
    conformed.write.parquet(out + "/conformed")
    return spark.read.schema(SALES_SCHEMA).parquet(out + "/conformed")


def sales_validation(spark, base_dir):
    return quality.sales_validation(_sales(spark, base_dir),
                                    read_table(spark, base_dir, "category_margins"))


def apply_costs(spark, base_dir):
    return quality.apply_costs(_sales(spark, base_dir),
                               read_table(spark, base_dir, "category_margins"))


def sales_load_lateness(spark, base_dir):
    return quality.sales_load_lateness(_sales(spark, base_dir))


def customer_profile_current(spark, base_dir):
    """Add the profile versions to a table in two arrival-ordered loads, and return
    the current one per customer (latest updated_at wins)."""
    path = _out(spark, "profile_versions")
    versions = read_table(spark, base_dir, "customer_profiles").select(*PROFILE_SCHEMA.names)
    for i, load in enumerate(_two_loads(versions, "updated_at")):
        write_batch(profiles.customer_profile_current(load), path, i)
    return profiles.customer_profile_current(spark.read.schema(PROFILE_SCHEMA).parquet(path))


def customer_profile_history(spark, base_dir):
    """Merge the profile versions, in two arrival-ordered loads, into a
    history table (closing the previous current rows) and return it."""
    versions = read_table(spark, base_dir, "customer_profiles")
    path = _out(spark, "profiles_history")
    first, second = _two_loads(versions, "updated_at")
    profiles.customer_profile_history(first).write.parquet(path + "/v1")
    history = spark.read.parquet(path + "/v1")
    profiles.merge_profile_history(history, second).write.parquet(path + "/v2")
    return spark.read.parquet(path + "/v2")


# Sources, sinks and SQL
def _out(spark, name):
    return work_dir(spark, name)


def sales_table_register(spark, base_dir):
    return files.table_register(spark, _sales(spark, base_dir), "retail_sales")


def csv_write(spark, base_dir):
    out = _out(spark, "csv_export")
    files.csv_write(_sales(spark, base_dir), out)
    return files.csv_load(spark, out)


def json_write(spark, base_dir):
    out = _out(spark, "json_export")
    files.json_write(_sales(spark, base_dir), out)
    return files.json_load(spark, out)


def parquet_write(spark, base_dir):
    """Export the sales by month into a new folder of this run, then export
    them again over it: the second export replaces the first as a whole."""
    out = _out(spark, "parquet_export")
    sales = _sales(spark, base_dir)
    files.parquet_write(sales, out)
    files.parquet_write(sales, out, mode="overwrite")
    return files.parquet_load(spark, out, files.EXPORT_SCHEMA_WITH_MONTH)


def sql_query(spark, base_dir):
    _sales(spark, base_dir).createOrReplaceTempView("retail_sales")
    return sql.example_ad_hoc(spark)


def saved_top_customers(spark, base_dir):
    return sql.saved_top_customers(spark, read_table(spark, base_dir, "pos_transactions"))


def saved_monthly_sales(spark, base_dir):
    return sql.saved_monthly_sales(spark, read_table(spark, base_dir, "pos_transactions"))


def _load_and_store(spark, base_dir, parse, name):
    out = _out(spark, name)
    parse(read_table(spark, base_dir, "export_lines")).write.parquet(out + "/parsed")
    rows, quarantine = exports.split_valid(spark.read.parquet(out + "/parsed"))
    quarantine.write.parquet(out + "/quarantine")
    rows.write.parquet(out + "/rows")
    table = files.parquet_load(spark, out + "/rows")
    log.info("%s: %d rows, %d quarantined", name, table.count(),
             files.parquet_load(spark, out + "/quarantine").count())
    log.info("%s schema: %s", name, table.schema.simpleString())
    return table


def csv_export_load(spark, base_dir):
    return _load_and_store(spark, base_dir, exports.parse_csv, "csv_export_load")


def jsonl_export_load(spark, base_dir):
    return _load_and_store(spark, base_dir, exports.parse_jsonl, "jsonl_export_load")


def sales_incremental_load(spark, base_dir, batches: int = 4):
    """Load all export files in about ``batches`` batches, stopping and
    resuming halfway, and return the resulting sales table."""
    lines = read_table(spark, base_dir, "export_lines")
    root = _out(spark, "sales_incremental")
    n_files = lines.select("file_name").distinct().count()
    per_batch = max(1, -(-n_files // batches))
    incremental.incremental_load(spark, lines, root, per_batch, max_batches=batches // 2)
    incremental.incremental_load(spark, lines, root, per_batch)
    return incremental.loaded_rows(spark, root)


# Streaming: the input table's Parquet files are read as a stream.
def _payments(spark, base_dir):
    return stream_table(spark, base_dir, "pos_transactions", PAYMENT_SCHEMA)


def _sales_stream(spark, base_dir):
    return stream_table(spark, base_dir, "retail_sales", SALES_SCHEMA)


def pos_stream_ingest(spark, base_dir):
    root = _out(spark, "pos_ingest")
    payment_streams.ingest_payments(_payments(spark, base_dir), root + "/payments", root + "/checkpoint")
    return payment_streams.read_payments(spark, root + "/payments")


def _ingested(spark, base_dir, root):
    """Ingest the payment stream once; later stages stream from its table."""
    payment_streams.ingest_payments(_payments(spark, base_dir), root + "/payments", root + "/ck_ingest")
    return payment_streams.ingested_stream(spark, root + "/payments")


def pos_daily_store_revenue_stream(spark, base_dir):
    root = _out(spark, "pos_daily")
    payment_streams.daily_store_revenue(_ingested(spark, base_dir, root), root + "/daily", root + "/ck_daily")
    return payment_streams.read_daily_store_revenue(spark, root + "/daily")


def pos_hourly_windows(spark, base_dir):
    root = _out(spark, "pos_hourly")
    payment_streams.hourly_windows(_ingested(spark, base_dir, root), root + "/hourly", root + "/ck_hourly")
    return payment_streams.read_hourly_windows(spark, root + "/hourly")


def pos_customer_running_spend(spark, base_dir):
    root = _out(spark, "pos_customers")
    payment_streams.customer_running_spend(_ingested(spark, base_dir, root), root + "/customers",
                             root + "/ck_customers")
    return payment_streams.read_customer_running_spend(spark, root + "/customers")


def pos_late_arrivals(spark, base_dir):
    root = _out(spark, "pos_late")
    payment_streams.late_arrivals(_ingested(spark, base_dir, root), root + "/late", root + "/ck_late")
    return payment_streams.read_late_arrivals(spark, root + "/late")


def sales_current_monthly_stream(spark, base_dir):
    root = _out(spark, "sales_monthly")
    sale_streams.current_monthly(_sales_stream(spark, base_dir), root, root + "/checkpoint")
    return sale_streams.read_current_monthly(spark, root)


def customer_rfm_incremental(spark, base_dir):
    root = _out(spark, "sales_rfm")
    sale_streams.customer_rfm(_sales_stream(spark, base_dir), root, root + "/checkpoint")
    return sale_streams.read_customer_rfm(spark, root)


# Models, sample data and the full report
def customer_clusters(spark, base_dir):
    return models.customer_clusters(_sales(spark, base_dir))


def revenue_forecast(spark, base_dir):
    return models.revenue_forecast(_sales(spark, base_dir), read_table(spark, base_dir, "products"))


def generate_sales(spark, base_dir, n: int = 10_000, seed: int = 42):
    """Generate ``n`` sale rows from the margin catalogue; write them as CSV
    and JSON and log a summary."""
    df = generate.generate_sales(spark, read_table(spark, base_dir, "category_margins"), n=n, seed=seed)
    out = _out(spark, "generated_sales")
    df.write.parquet(out + "/parquet")
    generated = files.parquet_load(spark, out + "/parquet")
    files.csv_write(generated, out + "/csv")
    files.json_write(generated, out + "/json")
    summary = overview.dataset_summary(generated).first()
    log.info("generated sales: %s", summary.asDict())
    print(f"Generated {summary.row_count} sales from {summary.first_date} to {summary.last_date}: "
          f"{summary.unique_customers} customers, revenue {summary.total_revenue:,.2f}, "
          f"mean age {summary.mean_age:.1f}, mean sale {summary.mean_sale:,.2f}")
    return generated


def retail_report_run(spark, base_dir):
    return report.run_report(spark, _sales(spark, base_dir), read_table(spark, base_dir, "export_lines"),
                      _out(spark, "retail_report"))


# Further analyses
def payment_method_mix(spark, base_dir):
    return payments.payment_method_mix(read_table(spark, base_dir, "pos_transactions"))


def customer_purchase_gaps(spark, base_dir):
    return customers.customer_purchase_gaps(_sales(spark, base_dir))


def product_price_changes(spark, base_dir):
    return categories.product_price_changes(_sales(spark, base_dir),
                                            read_table(spark, base_dir, "products"))


def store_sales_reconciliation(spark, base_dir):
    return payments.store_sales_reconciliation(read_table(spark, base_dir, "export_lines"),
                     read_table(spark, base_dir, "pos_transactions"))


def profile_validation(spark, base_dir):
    return quality.profile_validation(read_table(spark, base_dir, "customer_profiles"))


# Baskets
def basket_category_rules(spark, base_dir):
    return baskets.basket_category_rules(read_table(spark, base_dir, "basket_lines"), read_table(spark, base_dir, "products"))


def also_bought_products(spark, base_dir):
    return baskets.also_bought_products(read_table(spark, base_dir, "basket_lines"))


def customer_product_offers(spark, base_dir):
    return baskets.customer_product_offers(read_table(spark, base_dir, "basket_lines"), read_table(spark, base_dir, "products"))


def first_purchase_products(spark, base_dir):
    return baskets.first_purchase_products(read_table(spark, base_dir, "basket_lines"))


# Sales as they were
def sales_enriched(spark, base_dir):
    """Write each sale with its product and the profile valid on its day, and return that table."""
    out = _out(spark, "sales_enriched")
    history.sales_enriched(_sales(spark, base_dir), read_table(spark, base_dir, "customer_profiles"),
                           read_table(spark, base_dir, "products")).write.parquet(out)
    return files.parquet_load(spark, out)


def revenue_restatements(spark, base_dir):
    return history.revenue_restatements(_sales(spark, base_dir))


def sales_all_sources(spark, base_dir):
    """Write the combined sales of feed and export files, and what was quarantined on the way."""
    out = _out(spark, "sales_all_sources")
    exports.parse_exports(read_table(spark, base_dir, "export_lines")).write.parquet(out + "/parsed_lines")
    exported, unparsed = exports.split_valid(spark.read.parquet(out + "/parsed_lines"))
    unparsed.write.parquet(out + "/unparsed_lines")
    conformed, quarantined = quality.all_sources(_sales(spark, base_dir), exported, read_table(spark, base_dir, "products"))
    quarantined.write.parquet(out + "/quarantine")
    conformed.write.parquet(out + "/sales")
    return files.parquet_load(spark, out + "/sales")


# Prices, refunds and payments
def revenue_change_drivers(spark, base_dir):
    return pricing.revenue_change_drivers(_sales(spark, base_dir), read_table(spark, base_dir, "products"))


def price_change_response(spark, base_dir):
    return pricing.price_change_response(_sales(spark, base_dir))


def refunds_without_purchase(spark, base_dir):
    return pricing.refunds_without_purchase(_sales(spark, base_dir))


def store_payment_anomalies(spark, base_dir):
    return payments.store_payment_anomalies(read_table(spark, base_dir, "pos_transactions"))


def shared_loyalty_cards(spark, base_dir):
    return payments.shared_loyalty_cards(read_table(spark, base_dir, "pos_transactions"))


# Customers as persons
def customer_master(spark, base_dir):
    """Write which person each customer_id belongs to and a master record per person; return the records."""
    out = _out(spark, "customer_master")
    versions = read_table(spark, base_dir, "customer_profiles")
    profiles.customer_persons(versions).write.parquet(out + "/persons")
    profiles.customer_master(versions, spark.read.parquet(out + "/persons")).write.parquet(out + "/master")
    return spark.read.parquet(out + "/master")


def customer_repurchase_scores(spark, base_dir):
    return models.customer_repurchase_scores(_sales(spark, base_dir))
