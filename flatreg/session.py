"""Where jobs keep the tables and checkpoints they write.

Jobs that write (index folders, loaded tables, stream checkpoints) put them
under the shared folder the cluster names in ``spark.checkpoint.dir``. When
that setting is absent and Spark runs in local mode, a fresh local folder is
made and set, so tests and single-machine runs work without configuration.
On a cluster the setting must be present.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use in local mode."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        root = os.path.dirname(current) if current else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="flatreg-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "flatreg", f"{name}-{uuid.uuid4().hex[:12]}")


def staged(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once to a work table and read back, for jobs that use them more than once."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
