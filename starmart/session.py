"""Where jobs keep their outputs and checkpoints.

Jobs never invent a machine-local folder: published tables, intermediate
tables that cut lineage, and streaming checkpoints all live below the shared
folder the cluster names in ``spark.checkpoint.dir``. Each run takes a fresh
sub-folder, so a stopped run can never leave a half-written table where a
finished one is expected.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, or the session's warehouse folder where none is set."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job below the shared folder."""
    return "/".join([shared_dir(spark), "starmart", *parts])


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, never used folder for one run of a job."""
    return "/".join([job_dir(spark, *parts), "runs", uuid.uuid4().hex])


def source_tag(folder: str) -> str:
    """A folder-name-safe tag of a source folder's full path, so outputs of different inputs never mix."""
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:32]
