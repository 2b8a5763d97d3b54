"""Working folders for jobs that write tables.

Jobs write under the session's checkpoint directory, which on a cluster
names a shared file system every executor can reach. A machine-local
folder is only chosen when the session runs in local mode and no
checkpoint directory was set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running daybook jobs")
        configured = tempfile.mkdtemp(prefix="daybook-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one job run."""
    return os.path.join(checkpoint_root(spark), "daybook", f"{name}-{uuid.uuid4().hex[:12]}")


def remove_workspace(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run got from new_workspace and no longer needs."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
