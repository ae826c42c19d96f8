"""Where jobs keep the files they write.

Jobs write staged datasets, star tables and streaming checkpoints under one
shared folder.  On a cluster that folder is the one the cluster names in
``spark.checkpoint.dir`` (reachable by every executor, e.g. HDFS or S3).  Only
when the session names none and Spark runs in local mode does the library
pick a fresh local folder for itself, as unit tests do.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}
#: Makes Spark delete the shuffle files of a query when the query ends.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by the session, as a URI or path."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor "
            "can reach (for example an HDFS or S3 URI)"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="fareflow-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def area(spark: SparkSession, *parts: str) -> str:
    """A stable sub-folder of the shared root, e.g. ``area(spark, 'star', 'payments')``."""
    return "/".join([shared_root(spark), "fareflow", *parts])


def run_id() -> str:
    """A sortable, unique id for one run: UTC time then a random suffix."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def fresh_area(spark: SparkSession, *parts: str) -> str:
    """A new, never used sub-folder for one run."""
    return area(spark, *parts, run_id())


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, which must be new, and return it as read from there.

    This cuts the lineage like a checkpoint.  Unlike one, the table is compressed,
    its size is known to later joins, and small files are read many to a task.
    The shuffle files behind it go at once, so a job of many steps needs disk for
    its largest step only.
    """
    conf = df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP, None)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if before is None:
            conf.unset(_SHUFFLE_CLEANUP)
        else:
            conf.set(_SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StepTables:
    """Tables that one job hands from step to step; leaving the ``with`` block removes them.

    What the job returns must not read them: store that outside with :func:`stored`.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._base = fresh_area(spark, job)
        self._count = 0

    def path(self) -> str:
        """A new folder for a table that the caller writes."""
        self._count += 1
        return f"{self._base}/{self._count}"

    def store(self, df: DataFrame) -> DataFrame:
        return stored(df, self.path())

    def __enter__(self) -> StepTables:
        return self

    def __exit__(self, *_) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._base)
        folder.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
