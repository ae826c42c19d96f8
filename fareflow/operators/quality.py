"""Data-quality checks that return report rows instead of printing.

Every check yields rows of the check report: ``check_name``, ``table_name``,
``column_name``, ``observed`` (violations, or the row count for
``not_empty``) and ``passed``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "check_name string, table_name string, column_name string, observed bigint, passed boolean"


class QualityCheckFailed(AssertionError):
    """Raised by :func:`enforce` when a check did not pass."""


def check_required_columns(spark: SparkSession, df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per required column; names are case-sensitive.  No data is read."""
    present = set(df.columns)
    rows = [("required_column", table, c, 0 if c in present else 1, c in present) for c in columns]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Passes when no value repeats; null counts as one value (two nulls fail)."""
    observed = (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(column)))).cast("bigint")
    return df.agg(
        F.lit("unique").alias("check_name"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        observed.alias("observed"),
        (observed == 0).alias("passed"),
    )


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column with its null count, all from one aggregation."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"n{i}").alias("n")) for i, c in enumerate(columns)])
    return wide.select(F.explode(rows).alias("r")).select(
        F.lit("not_null").alias("check_name"),
        F.lit(table).alias("table_name"),
        F.col("r.c").alias("column_name"),
        F.col("r.n").cast("bigint").alias("observed"),
        (F.col("r.n") == 0).alias("passed"),
    )


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count; passes when it has rows."""
    parts = [
        df.agg(
            F.lit("not_empty").alias("check_name"),
            F.lit(name).alias("table_name"),
            F.lit(None).cast("string").alias("column_name"),
            F.count(F.lit(1)).cast("bigint").alias("observed"),
            (F.count(F.lit(1)) > 0).alias("passed"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    """Concatenate check reports."""
    reports = list(reports)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityCheckFailed` if any check in ``report`` failed."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        details = ", ".join(f"{r.check_name}:{r.table_name}.{r.column_name}={r.observed}" for r in failed)
        raise QualityCheckFailed(f"data-quality checks failed: {details}")
    return report
