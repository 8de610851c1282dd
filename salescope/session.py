"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job benefits from: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
# Shuffle partitions are sized by bytes, not by the number of cores: start
# from many partitions and let adaptive execution merge them to ~128 MB, so
# that partitions fit in executor memory whatever the data volume.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "salescope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults.

    On a cluster leave ``master`` unset so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and result tables below it, and ``checkpoint()``
    uses it to cut lineage.  On a cluster the setting must name a shared
    file system.  Only when it is unset and Spark runs in local mode is a
    fresh local folder chosen, as tests and single-machine runs need.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # A Spark Connect client has no local SparkContext: the server's
        # setting is the only source, and it must be set there.
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set on the Spark Connect server")
        return root
    if not root:
        current = context._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="salescope-")
        log.warning("spark.checkpoint.dir unset in local mode; using %s", root)
        spark.conf.set("spark.checkpoint.dir", root)
    context.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "salescope", f"{name}-{uuid.uuid4().hex[:12]}")
