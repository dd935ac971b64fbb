"""Where jobs keep the tables and checkpoints they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when the session has none (a local run or a
test) is a folder created and set as the session's checkpoint folder; on a
cluster its executors would not share that folder, so the job stops.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints; ``checkpoint()`` writes there too."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="ledgerline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/ledgerline/{job}/{uuid.uuid4().hex}"
