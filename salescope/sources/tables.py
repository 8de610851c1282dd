"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    Parquet keeps the column types, so the scan needs no inference; columns a
    query does not use are pruned from the scan by Catalyst.
    """
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, a single file or a folder of part files, as a stream.

    Spark streams a single file only when a pattern names it; the braces make the name one
    that matches nothing else.
    """
    return (spark.readStream.schema(schema).option("basePath", base_dir)
            .parquet(table_path(base_dir, f"{{{name}}}")))


def read_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "retail_sales")
