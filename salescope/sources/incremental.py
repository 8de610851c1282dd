"""Incremental, exactly-once loading of store export files.

Files are the unit of work.  Each run takes the next batch of files that no
earlier run has loaded (in order of the date in their name, then the name),
parses them with the CSV and JSON Lines loaders and writes three folders for
the batch under the table root:

* ``rows/batch=<k>``       - the valid sale rows,
* ``quarantine/batch=<k>`` - the lines that did not parse,
* ``ledger/batch=<k>``     - the names of the files in the batch.

The ledger folder is written last and is what marks batch k as committed.
A run that stops before it leaves batch k uncommitted; the next run reuses
the number k and overwrites its folders, so nothing is lost or doubled.
Readers see only committed batches.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from salescope.functions.joins import bounded_broadcast
from salescope.schema import LOADED_EXPORT_SCHEMA, QUARANTINE_SCHEMA
from salescope.session import checkpoint_root
from salescope.sources.exports import parse_exports, split_valid

log = logging.getLogger(__name__)

LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                              T.StructField("batch", T.LongType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, os.path.join(root, "ledger"), LEDGER_SCHEMA)


def file_order(name_col: str = "file_name"):
    """Arrival order of export files: the yyyymmdd date in the name, then the name."""
    return [F.regexp_extract(F.col(name_col), r"_(\d{8})_", 1), F.col(name_col)]


def load_next_batch(spark: SparkSession, lines: DataFrame, root: str,
                    batch_files: int | None = None, listed: DataFrame | None = None) -> int:
    """Load the next batch of not-yet-loaded files; returns the number of
    files in the batch (0 when nothing is left).

    ``listed`` holds the file names, if they are known; else all lines are read for them."""
    checkpoint_root(spark)
    ledger = _ledger(spark, root)
    k = ledger.agg(F.max("batch")).first()[0]
    k = 0 if k is None else k + 1
    if listed is None:
        listed = lines.select("file_name").distinct()
    pending = listed.join(ledger.select("file_name"), "file_name", "left_anti")
    if batch_files is not None:
        pending = pending.orderBy(*file_order()).limit(batch_files)
    names = pending.withColumn("batch", F.lit(k).cast("long")).checkpoint()
    n_files = names.count()
    if n_files == 0:
        return 0
    batch_lines = lines.join(bounded_broadcast(names.select("file_name")), "file_name", "left_semi")
    rows, quarantine = split_valid(parse_exports(batch_lines).checkpoint())
    part = f"batch={k}"
    quarantine.write.mode("overwrite").parquet(os.path.join(root, "quarantine", part))
    rows.write.mode("overwrite").parquet(os.path.join(root, "rows", part))
    names.select("file_name").write.mode("overwrite").parquet(os.path.join(root, "ledger", part))
    log.info("loaded batch %d: %d files", k, n_files)
    return n_files


def incremental_load(spark: SparkSession, lines: DataFrame, root: str,
                     batch_files: int | None = None, max_batches: int | None = None) -> int:
    """Load batches until no new file is left (or ``max_batches`` ran);
    returns how many batches were loaded in this call."""
    checkpoint_root(spark)
    listed = lines.select("file_name").distinct().checkpoint()
    done = 0
    while max_batches is None or done < max_batches:
        if load_next_batch(spark, lines, root, batch_files, listed) == 0:
            break
        done += 1
    return done


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """The sales table: valid rows of committed batches only."""
    committed = _ledger(spark, root).select("batch").distinct()
    rows = _read(spark, os.path.join(root, "rows"),
                 T.StructType(LOADED_EXPORT_SCHEMA.fields + [T.StructField("batch", T.LongType())]))
    return (rows.join(committed, "batch", "left_semi")
            .select(*[f.name for f in LOADED_EXPORT_SCHEMA.fields]))


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    committed = _ledger(spark, root).select("batch").distinct()
    q = _read(spark, os.path.join(root, "quarantine"),
              T.StructType(QUARANTINE_SCHEMA.fields + [T.StructField("batch", T.LongType())]))
    return (q.join(committed, "batch", "left_semi")
            .select(*[f.name for f in QUARANTINE_SCHEMA.fields]))
