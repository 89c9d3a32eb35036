"""Shared work folders and table loading.

Jobs that stage data, cut lineage or write results need a folder every executor
can reach. It is the cluster's ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a fresh private folder, as tests do; on a
cluster a missing setting is an error rather than a silent machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from . import schemas


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder for staging and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="tickvault-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique (not yet existing) folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/tickvault-work/{label}-{uuid.uuid4().hex[:12]}"


def target_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the default parallelism when it is not a number."""
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_SCHEMAS = {
    "quote_ticks": schemas.QUOTE_TICKS,
    "tick_history": schemas.TICK_HISTORY,
    "hour_blobs": schemas.HOUR_BLOBS,
    "hour_refetches": schemas.HOUR_REFETCHES,
    "prior_manifest": schemas.PRIOR_MANIFEST,
    "prior_report": schemas.PRIOR_REPORT,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))
