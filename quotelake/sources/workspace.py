"""Scratch space for tables, staged data and stream progress.

Everything a job writes for itself goes under the session's checkpoint directory,
which on a cluster must be a shared file system. A local session without one gets a
new temporary folder, so tests and single-machine runs work out of the box.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a fresh temporary folder only for a
    local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="quotelake-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/quotelake/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog identifier that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
