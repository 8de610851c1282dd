"""Reading, naming and splitting tables, as the text jobs share them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import checkpoint_root, work_dir
from salescope.sources.tables import read_table

__all__ = ["checkpoint_root", "held_out", "let", "read_table", "stored", "work_dir"]

FOLDS = 5


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of rows that no model may learn from: crc32 of the id's text is
    divisible by 5.  Rows without an id are held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body uses it.

    A plain column would be copied into every use, also into functions of array elements.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    This computes an intermediate result once and cuts its lineage; the files outlive
    every executor.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
