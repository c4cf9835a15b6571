"""Where the audit keeps what it materializes.

Stored tables go to the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor can read it and it survives executor loss), or to an output location
the caller passes. Each run takes a fresh sub-folder, so a rerun never reads a
half-written table from an earlier one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without one (a laptop or a test) gets a fresh temporary folder;
    on a cluster a missing setting is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="dqaudit-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's stored tables, under the shared folder."""
    return f"{shared_dir(spark)}/dqaudit-runs/{label}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at the new path ``path`` and read it back.

    Reading back cuts the lineage: later jobs start from the stored files, so a lost
    executor costs a re-read, not a re-run of the whole plan. An existing path is an
    error: stored tables are never overwritten (see :mod:`dqaudit.sources.versions`
    for replacing a result).
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
