"""Session helpers: a work area for staged tables, sinks and stream checkpoints.

Jobs that write (results, collections, landed files, checkpoints) place their folders under
the cluster's shared checkpoint folder, read from the session's ``spark.checkpoint.dir``.
Only a local session without that setting gets a private temporary folder, so a cluster job
never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's staged data."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF, None) or sc.getCheckpointDir()
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="tarmac-")
        spark.conf.set(_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job (never reused, so never overwritten)."""
    return f"{work_root(spark)}/tarmac/{name}-{uuid.uuid4().hex[:12]}"


def stage_sorted(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sort ``df`` globally by ``keys`` and checkpoint it into the session's checkpoint folder.

    The checkpoint keeps the range partitioning and the order, so the result can be saved
    in key order and returned in key order without sorting again, and the work behind it
    runs once.  Lineage is cut, so a lost executor re-reads the checkpoint instead of
    recomputing the job.
    """
    work_root(df.sparkSession)
    return df.orderBy(*keys).checkpoint(eager=True)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and return it read back (cuts lineage; computed once)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
