"""Where jobs may write: the folder the cluster shares for checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session (`spark.checkpoint.dir`), shared by all executors."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder the cluster shares")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` inside the shared folder."""
    return f"{shared_folder(spark)}/medianfold-runs/{job}-{uuid.uuid4().hex}"
