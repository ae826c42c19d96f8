"""Versioned datasets: each write goes to a new folder, then becomes current.

A writer never touches an earlier version.  It writes the new data into a
folder of its own and, only after that write has committed, appends one row to
the dataset's version log.  Readers follow the log to the newest committed
version, so a run that stops half way leaves nothing visible, and a rerun
simply publishes a newer complete version.  This gives atomic replacement on
any Hadoop-compatible store (HDFS, S3, local files) without deleting files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.workspace import run_id

_LOG = "_versions"


def publish(spark: SparkSession, base: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` into a new version folder of ``base`` and make it current.

    Returns the folder that was written.
    """
    version = run_id()
    path = f"{base}/data/{version}"
    write(path)
    entry = spark.createDataFrame([(version, path)], "version string, path string")
    entry.coalesce(1).write.mode("append").parquet(f"{base}/{_LOG}")
    return path


def current_path(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest committed version of ``base``, or None if there is none."""
    try:
        log = spark.read.parquet(f"{base}/{_LOG}")
    except Exception as exc:  # no version has been committed yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    row = log.orderBy(F.col("version").desc()).select("path").first()
    return None if row is None else row["path"]


def read_current(spark: SparkSession, base: str, reader: Callable[[str], DataFrame]) -> DataFrame:
    """Read the current version of ``base`` with ``reader(path)``."""
    path = current_path(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed version under {base}")
    return reader(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Parquet data at ``path``, or None when nothing has been committed there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
