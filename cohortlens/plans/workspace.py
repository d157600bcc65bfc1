"""Where jobs write: a folder every executor can reach.

The cluster names its shared folder in ``spark.checkpoint.dir``; jobs that
need a place for output tables, lineage cuts or streaming checkpoints put it
under that folder. A job never falls back to a machine-local folder, because
on a cluster each executor would see a different one.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A stable, readable folder name for a dataset path."""
    # A URI names the same place from every working directory; a plain path doesn't.
    path = data_dir.rstrip("/") if ":" in data_dir.split("/")[0] else os.path.abspath(data_dir)
    digest = hashlib.sha1(path.encode()).hexdigest()[:10]
    return f"{os.path.basename(path) or 'data'}-{digest}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Fixed output folder of ``job`` for a dataset; a rerun writes to the same place."""
    return f"{shared_root(spark)}/cohortlens/{job}/{dataset_tag(data_dir)}"


def fresh_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A new, unused folder for one run of ``job`` (state that must start empty)."""
    return f"{job_dir(spark, job, data_dir)}/run-{uuid.uuid4().hex[:12]}"
