"""Session-level settings the jobs rely on.

Jobs that cut lineage or keep intermediate tables write them below the
folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared storage visible to every executor, so the tables survive the loss
of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    On a cluster, raises when neither ``spark.checkpoint.dir`` nor a
    SparkContext checkpoint folder is set: writing scratch tables to a
    machine-local folder would lose them with the executor that wrote them.
    A local-mode session runs every task on this machine, so there a fresh
    folder of its own is created and registered once.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        try:
            root = sc.getCheckpointDir()
        except Exception:
            root = None
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pubflow-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder "
            "(for example on HDFS or object storage) for job tables"
        )
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder below the checkpoint root for table ``name``."""
    return f"{checkpoint_root(spark)}/pubflow/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the configured checkpoint folder.

    ``DataFrame.checkpoint()`` uses the SparkContext setting, which is
    not filled from the SQL conf by itself.
    """
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    try:
        current = sc.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        sc.setCheckpointDir(root)
