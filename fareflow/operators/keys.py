"""Dense, reproducible surrogate keys without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_ff_pid"
_MID = "_ff_mid"
_OFF = "_ff_off"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def add_surrogate_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[str | Column],
    stage_dir: str,
    partitions: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``name``: the zero-based position of each row in ``order_by`` order.

    The key runs from 0 to n-1 without gaps and depends only on the data, not
    on file order or partitioning.  Rows equal in every ``order_by`` column
    get consecutive keys in some order, so order by all columns when the key
    must be fully reproducible.  With ``distinct`` one of each set of
    identical rows is kept; ``order_by`` must then be columns of ``df``.

    How it scales: the rows are range-partitioned on the sort key (Spark
    samples split points, so even one busy day is spread over many tasks),
    sorted within each partition and written once to ``stage_dir`` together
    with their partition number and position in it.  The only data that is
    gathered is one count per partition, whose running totals are broadcast
    back as offsets.  Writing the ranked rows cuts the lineage, so a lost
    executor cannot make the two passes disagree.
    """
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    keys = [c.asc_nulls_first() for c in cols]
    n = _partitions(df, partitions)
    dealt = df.repartitionByRange(n, *keys)
    # Identical rows have equal sort keys, so they are in one partition already: this needs no other shuffle.
    ranked = (
        (dealt.dropDuplicates() if distinct else dealt)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    ranked.write.mode("errorifexists").parquet(stage_dir, compression="zstd")
    stored = spark.read.parquet(stage_dir)
    counts = stored.groupBy(_PID).agg(F.count(F.lit(1)).alias("_ff_n"))
    # One row per range partition: a bounded table, safe to order globally.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_ff_n").over(before), F.lit(0)).alias(_OFF))
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    keyed = stored.join(F.broadcast(offsets), _PID).withColumn(name, (F.col(_OFF) + local).cast("bigint"))
    return keyed.select(name, *df.columns)
