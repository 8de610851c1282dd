"""Loading and cleaning text that is long, empty or padded in unusual ways."""

from __future__ import annotations

from pyspark.sql import functions as F

from salescope.functions.text import lower_trim, normalize_city


def test_all_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("\t New York\u00a0\n",)], "c string")
    row = df.select(lower_trim("c").alias("a"), normalize_city(F.col("c")).alias("b")).first()
    assert row["a"] == row["b"] == "new york"
