"""Cleaning operators: duplicates, empty columns, missing rows, renames, types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.columns import ISO_SECONDS_PATTERN, is_missing, parse_wallclock, to_int_truncating


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of identical rows; nulls compare equal.

    Spark plans this as a hash aggregation with a map-side partial step, so
    copies are collapsed before the shuffle and a hot group of copies costs
    no more than one row per map task.
    """
    return df.dropDuplicates()


def missing_columns(df: DataFrame) -> tuple[list[str], int]:
    """Names of the columns in which every value is null (or NaN), and the number of rows.

    One aggregation pass; only one count per column reaches the driver.  A
    table without rows has no empty columns, so its schema is kept.
    """
    counts = [F.count_if(~is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    row = df.agg(F.count(F.lit(1)).alias("rows"), *counts).first()
    return [c for i, c in enumerate(df.columns) if row["rows"] and row[f"c{i}"] == 0], row["rows"]


def empty_columns(df: DataFrame) -> list[str]:
    """The columns that :func:`missing_columns` names."""
    return missing_columns(df)[0]


def drop_empty_columns(df: DataFrame, empty: Iterable[str] | None = None) -> DataFrame:
    """Remove the columns in which every value is missing.

    ``empty`` may be passed when it was computed on an equivalent input (for
    instance before deduplication, which cannot change it).
    """
    names = list(empty_columns(df) if empty is None else empty)
    return df.drop(*names) if names else df


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Remove rows with a null, or NaN in a floating-point column, anywhere."""
    return df.na.drop(how="any")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact name; names that are absent are ignored."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def parse_timestamps(
    df: DataFrame, columns: Iterable[str], fmt: str = ISO_SECONDS_PATTERN, strict: bool = True
) -> DataFrame:
    """Parse text columns to zone-less timestamps; bad text fails unless lenient."""
    return df.withColumns({c: parse_wallclock(F.col(c), fmt, strict) for c in columns if c in df.columns})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; integer targets truncate fractions.  Absent names are ignored."""
    out = {}
    for name, target in types.items():
        if name not in df.columns:
            continue
        if target in ("int", "bigint", "smallint", "tinyint"):
            out[name] = to_int_truncating(df, name, target)
        else:
            out[name] = F.col(name).cast(target)
    return df.withColumns(out) if out else df
