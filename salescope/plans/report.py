"""The whole analysis run: load the export files, run every analysis,
write the result tables and a short text report.

Each analysis is written as its own Parquet table below the output folder.
The text report is assembled from results that are small by construction
(one-row summaries, segment and top-k lists) and written with Spark, so the
output folder may live on any file system Spark can write to.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators import categories, customers, overview, profit, quality, trends
from salescope.schema import SALES_COLUMNS
from salescope.sources.exports import parse_exports, split_valid

log = logging.getLogger(__name__)


def with_exports(sales: DataFrame, rows: DataFrame) -> DataFrame:
    """The sales table plus the valid rows of the export files, which carry
    no product or load time."""
    extra = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c)
                          for c, t in zip(SALES_COLUMNS, [f.dataType for f in
                                                          sales.select(*SALES_COLUMNS).schema])])
    return sales.select(*SALES_COLUMNS).unionByName(extra)


def analyses(sales: DataFrame, as_of: str = customers.AS_OF) -> dict[str, DataFrame]:
    """Every analysis of the sales table, by name."""
    return {
        "overview_stats": overview.overview_stats(sales),
        "top_categories": overview.top_categories(sales),
        "headline_insights": customers.headline_insights(sales, as_of),
        "category_breakdown": overview.category_breakdown(sales),
        "gender_breakdown": overview.gender_breakdown(sales),
        "top_customers": overview.top_customers(sales),
        "monthly_trend": trends.monthly_trend(sales),
        "weekday_trend": trends.weekday_trend(sales),
        "hourly_trend": trends.hourly_trend(sales),
        "daily_growth": trends.daily_growth(sales),
        "category_detail": categories.category_detail(sales),
        "category_prices": categories.category_prices(sales),
        "cross_sell": categories.cross_sell(sales),
        "demographic_segments": customers.demographic_segments(sales),
        "rfm_segments": customers.rfm_segments(sales, as_of),
        "customer_lifetime_value": customers.customer_lifetime_value(sales, ordered=False),
        "value_segments": customers.value_segments(sales),
        "profit_overall": profit.profit_overall(sales),
        "profit_by_category": profit.profit_by_category(sales),
        "profit_by_month": profit.profit_by_month(sales),
        "top_products": profit.top_products(sales),
        "profit_by_segment": profit.profit_by_segment(sales),
        "sales_validation_refunds": categories.refund_summary(sales),
        "sales_load_lateness": quality.sales_load_lateness(sales.where(F.col("loaded_at").isNotNull())),
    }


def _fmt(v) -> str:
    return f"{v:,.2f}" if isinstance(v, float) else str(v)


def text_report(results: Callable[[str], DataFrame]) -> list[str]:
    """Report lines from small results, which ``results`` gives by name: headline figures, top
    categories, RFM segments, profitability and the conclusions."""
    lines = ["SALES ANALYSIS REPORT", "", "Overview"]
    lines += [f"  {k}: {_fmt(v)}" for k, v in results("overview_stats").first().asDict().items()]
    lines += ["", "Top categories by revenue"]
    for r in results("top_categories").orderBy("rank").collect():
        lines.append(f"  {r['rank']}. {r['category']}: {_fmt(r['revenue'])} "
                     f"({r['transactions']} transactions)")
    lines += ["", "Customer segments (RFM)"]
    for r in results("rfm_segments").orderBy(F.desc("avg_monetary"), "customer_segment").collect():
        lines.append(f"  {r['customer_segment']}: {r['customer_count']} customers, "
                     f"mean spend {_fmt(r['avg_monetary'])}")
    lines += ["", "Profitability"]
    lines += [f"  {k}: {_fmt(v)}" for k, v in results("profit_overall").first().asDict().items()]
    hi = results("headline_insights").first()
    lines += ["", "Conclusions",
              f"  Best category: {hi['best_category']} ({_fmt(hi['best_category_revenue'])})",
              f"  Champions: {hi['champions_count']} customers"]
    return lines


def run_report(spark: SparkSession, sales: DataFrame, export_lines: DataFrame, out_dir: str,
               as_of: str = customers.AS_OF, parallel_writes: int = 4) -> DataFrame:
    """Run everything and write it below ``out_dir``, which must not hold
    earlier results (nothing is overwritten); returns one row per written
    table: name, rows and path.

    The export lines are parsed once, into a table.  Each analysis reads the tables
    itself, so every scan is pruned to the columns it needs.  The independent writes
    are submitted a few at a time so that small jobs share the cluster.
    """
    parsed = os.path.join(out_dir, "parsed_export_lines")
    parse_exports(export_lines).write.parquet(parsed)
    rows, quarantine = split_valid(spark.read.parquet(parsed))
    combined = with_exports(sales, rows)
    targets = {"export_quarantine": (quarantine, os.path.join(out_dir, "export_quarantine"))}
    for name, df in analyses(combined, as_of).items():
        targets[name] = (df, os.path.join(out_dir, "tables", name))

    def write(item):
        name, (df, path) = item
        df.write.parquet(path)
        log.info("wrote %s", path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        written = list(pool.map(write, targets.items()))
    report_path = os.path.join(out_dir, "report")
    lines = text_report(lambda name: spark.read.parquet(targets[name][1]))
    (spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1)
     .write.text(report_path))
    written.append(("text_report", len(lines), report_path))
    schema = T.StructType([T.StructField("name", T.StringType()),
                           T.StructField("rows", T.LongType()),
                           T.StructField("path", T.StringType())])
    return spark.createDataFrame(written, schema)
