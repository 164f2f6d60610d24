"""Where the jobs keep their state: the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the ``spark.checkpoint.dir`` setting, else from the folder set
    on the context with ``setCheckpointDir``. Jobs that must survive lost
    executors or restarts (streams, landed tables, incremental loads) keep
    their state below it. Raises when neither is set: a machine-local folder
    would not survive on a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
