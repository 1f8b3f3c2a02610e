"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; a cluster's own values take precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs cut lineage with reliable checkpoints and keep their work files
    under this folder, so it must be on storage every executor can reach.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return d


def work_folder(spark: SparkSession, name: str, scope: str | None = None) -> str:
    """A fresh folder path for one step's files.

    Under ``scope`` (a run's own scratch folder) when given, otherwise under
    the checkpoint folder.
    """
    base = scope.rstrip("/") if scope else f"{checkpoint_dir(spark).rstrip('/')}/roadstar"
    return f"{base}/{name}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> bool:
    """Delete a scratch folder this run created (any Hadoop file system).

    Returns False, leaving the folder, where the session gives no access to
    the file system (Spark Connect); the folder is only scratch space.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return False
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return bool(folder.getFileSystem(conf).delete(folder, True))


def remove_at_session_end(spark: SparkSession, path: str) -> None:
    """Have a scratch folder of this run deleted when the session's JVM ends.

    For tables that are read lazily after the run.  Without access to the file
    system (Spark Connect) the folder stays.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(conf).deleteOnExit(folder)
