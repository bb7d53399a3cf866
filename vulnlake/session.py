"""Session settings every job relies on, and where jobs may write."""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Run time used by the published jobs when the caller gives none. Jobs never
# read the wall clock, so reruns and comparisons are deterministic.
DEFAULT_AS_OF = _dt.datetime(2024, 10, 5, 0, 0, 0)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on.

    Timestamps in the feed are UTC wall times without zone, so the session
    zone is UTC. Adaptive execution (runtime join choice, partition
    coalescing and skew-join splitting) is left on; it is what keeps the
    hot advisory from landing in one task of a shuffle join.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only in local mode.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a machine-local folder would lose checkpoints
    with the executor that wrote them, so we refuse to invent one there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs "
            "that cut lineage"
        )
    folder = tempfile.mkdtemp(prefix="vulnlake-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no target is given.

    It lies in the session's warehouse, which on a cluster is shared storage,
    and stays the same from call to call: a repeated job replaces what it
    wrote, and a stopped one finds what it had finished.
    """
    base = spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise RuntimeError("spark.sql.warehouse.dir is not set")
    return os.path.join(base.removeprefix("file:"), "vulnlake")


def input_identity(records: DataFrame) -> str:
    """A short name for the set of files that a table is read from."""
    return hashlib.sha256("\n".join(sorted(records.inputFiles())).encode()).hexdigest()[:16]
