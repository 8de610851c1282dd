"""Result tables of streaming jobs: every micro-batch adds a partition of its own.

Nothing that an earlier batch wrote is ever rewritten.  A batch that stopped half-way is run
again by Spark with the same rows and replaces only its own partition, so no row is lost or
counted twice.  Readers take the newest row per key, or add up signed changes.  A table and
the checkpoint folder of its job belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_batch(rows: DataFrame, path: str, batch: int, *partition_by: str) -> None:
    """Write a micro-batch's rows as the partition ``batch`` of the table at ``path``."""
    (rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch", *partition_by).parquet(path))


def newest(rows: DataFrame, *keys: str) -> DataFrame:
    """The row that the latest batch wrote for each key; NULL is a key like any other."""
    order = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return rows.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn", "batch")


def run_available(query_builder) -> None:
    """Start a streaming query that processes everything available, then
    wait for it to finish."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
