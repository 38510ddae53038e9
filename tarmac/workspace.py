"""Shared work folders for written tables, sinks, checkpoints and models.

Jobs that materialise intermediate tables, stream checkpoints or model files
put them under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir`` or the context's checkpoint directory). Every run
gets a fresh sub-folder, so no job ever overwrites or deletes another run's
output.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

_ROOT_NAME = "tarmac"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session.

    The folder must be configured (``spark.checkpoint.dir``, or the context's
    checkpoint folder); its absence is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A new, unique folder path for one run of ``job`` (not created until written)."""
    root = base.rstrip("/") if base else f"{shared_root(spark)}/{_ROOT_NAME}"
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def store_folder(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A stable folder path under the shared root, e.g. for a model store."""
    root = base.rstrip("/") if base else f"{shared_root(spark)}/{_ROOT_NAME}"
    return f"{root}/{name}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
