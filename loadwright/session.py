"""Session-level helpers: shared scratch locations and unique names.

Work that has to outlive one task (checkpoints, staged tables, saved models,
embedded databases used in local runs) goes under the folder the session names
in ``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; it is only filled in here for a local session that lacks it.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def is_local(spark: SparkSession) -> bool:
    """True when the session runs in local mode (driver-only executors)."""
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged data.

    Read from ``spark.checkpoint.dir``.  A local session without it gets a fresh
    folder of its own; a cluster session without it is an error, because a
    machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadwright-"))
        root = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/loadwright/{purpose}-{unique_suffix()}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that in-process libraries can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_local_folder(path: str) -> str:
    p = local_path(path)
    os.makedirs(p, exist_ok=True)
    return p


_shared_with: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, as `--py-files` does.

    Jobs with Python functions call it, so they run whether or not the package is
    installed on the executors.  Spark hands the archive to them once per application.
    """
    context = spark.sparkContext
    if context.applicationId not in _shared_with:
        package = os.path.dirname(os.path.abspath(__file__))
        name = os.path.join(tempfile.mkdtemp(prefix="loadwright-"), "loadwright")
        archive = shutil.make_archive(name, "zip", os.path.dirname(package), os.path.basename(package))
        context.addPyFile(archive)
        _shared_with.add(context.applicationId)
