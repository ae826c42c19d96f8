"""Named input tables stored as Parquet, one dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the session has cores.

    A large table arrives in many splits and is returned unchanged.  A table
    stored as one or two large row groups would otherwise run its scan and
    every map-side step after it in a single task; redistributing it once
    lets all cores share heavy per-row work (parsing, wide groupings).  Light
    aggregations are cheaper without it, so callers apply it where the work
    per row justifies one extra exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<tables_dir>/<name>.parquet``).

    Parquet keeps filters and column selections pushed into the scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
