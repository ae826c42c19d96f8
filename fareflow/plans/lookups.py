"""Small lookups joined onto trip-sized data: zones and code labels.

Both are tiny dimensions.  They are broadcast behind a row-count check
(:func:`fareflow.operators.relational.bounded_broadcast`), so the trip side is
never shuffled for them, and a dimension that grows beyond the limit falls
back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.relational import bounded_broadcast
from fareflow.sources.tables import read_table

CODE_TABLE = "code_labels"


def zone_attribute(df: DataFrame, zones: DataFrame, key: str, attribute: str, alias: str) -> DataFrame:
    """Left-join one attribute of the clean zone whose ``LocationID`` equals ``df[key]``.

    Null where no clean zone has that id.  Zone ids are unique in the lookup,
    so no row fans out.
    """
    side = bounded_broadcast(
        zones.select(F.col("LocationID").alias(f"_zk_{alias}"), F.col(attribute).alias(alias)).distinct(), base=zones
    )
    return df.join(side, df[key] == side[f"_zk_{alias}"], "left").drop(f"_zk_{alias}")


def known_zone_flag(df: DataFrame, zones: DataFrame, key: str, alias: str) -> DataFrame:
    """Add boolean ``alias``: whether ``df[key]`` is the id of a clean zone."""
    ids = bounded_broadcast(zones.select(F.col("LocationID").alias(f"_zf_{alias}")).distinct(), base=zones)
    joined = df.join(ids, df[key] == ids[f"_zf_{alias}"], "left")
    return joined.withColumn(alias, F.col(f"_zf_{alias}").isNotNull()).drop(f"_zf_{alias}")


def code_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CODE_TABLE)


def label_of(df: DataFrame, labels: DataFrame, code_set: str, code: Column | str, alias: str) -> DataFrame:
    """Left-join the label of ``code`` in ``code_set``; null when the code has none."""
    code_col = F.col(code) if isinstance(code, str) else code
    side = bounded_broadcast(
        labels.where(F.col("code_set") == code_set)
        .groupBy("code")
        .agg(F.min("label").alias(alias))
        .select(F.col("code").alias(f"_lc_{alias}"), alias),
        base=labels,
    )
    joined = df.join(side, code_col.cast("bigint") == side[f"_lc_{alias}"], "left")
    return joined.drop(f"_lc_{alias}")
