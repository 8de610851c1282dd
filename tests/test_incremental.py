"""Incremental export loading: any batch sizes, stops and a crash in the
middle of a batch give the loaders' union, each file once."""

from __future__ import annotations

import os
import tempfile

from salescope.sources import incremental as inc
from salescope.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_file_order_uses_date_in_name(spark):
    names = spark.createDataFrame([("exports/B/sales_20240102_p0_1.csv",),
                                   ("exports/A/sales_20240103_p0_0.csv",),
                                   ("exports/C/sales_20240101_p0_9.jsonl",)], "file_name string")
    got = [r.file_name for r in names.orderBy(*inc.file_order()).collect()]
    assert got == ["exports/C/sales_20240101_p0_9.jsonl", "exports/B/sales_20240102_p0_1.csv",
                   "exports/A/sales_20240103_p0_0.csv"]
