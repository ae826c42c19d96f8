"""Profiles: shape, missing values, repeated rows and a data dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fareflow.functions.columns import double_text, is_missing, row_digest
from fareflow.sources.tables import spread

PROFILE_SCHEMA = "dataset string, rows bigint, columns int, any_null boolean, any_repeated boolean"


def profile_dataset(df: DataFrame, dataset: str) -> DataFrame:
    """One row: shape, whether any cell is missing, whether any row repeats.

    Shape and missing cells come from one aggregation; repeats compare the
    row count with the number of distinct rows (nulls equal), told apart by
    their digests so that only 16 bytes of each row are shuffled.
    """
    missing_any = F.lit(False)
    for c in df.columns:
        missing_any = missing_any | is_missing(df, c)
    return df.agg(
        F.lit(dataset).alias("dataset"),
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.coalesce(F.max(missing_any), F.lit(False)).alias("any_null"),
        (F.count(F.lit(1)) > F.count_distinct(*row_digest(df.columns))).alias("any_repeated"),
    )


def profile_columns(df: DataFrame, dataset: str) -> DataFrame:
    """One row per column with its missing cells, beside the row count and whether any whole row repeats.

    One pass over the table answers all of it: of each distinct row only the digest, the missing
    cells and the number of copies are shuffled. A table without rows still has a row per column.
    """
    one, two = row_digest(df.columns)
    distinct = df.select(one.alias("one"), two.alias("two"), F.array(*(is_missing(df, c) for c in df.columns)).alias("gaps")) \
        .groupBy("one", "two", "gaps").agg(F.count("*").alias("copies"))

    def copies(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("copies"))), F.lit(0))

    found = distinct.agg(
        copies(F.lit(True)).alias("rows"), (copies(F.lit(True)) > F.count("*")).alias("repeated"),
        F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(at).alias("position"), copies(F.col("gaps")[at - 1]).alias("missing"))
                  for at, c in enumerate(df.columns, 1))).alias("columns"),
    )
    return found.select("rows", "repeated", F.inline("columns")).select(
        F.lit(dataset).alias("dataset"), "column_name", "position", "rows", "missing",
        (F.col("missing") > 0).alias("has_missing"), F.col("repeated").alias("any_repeated"))


def profile_nulls(df: DataFrame, table: str) -> DataFrame:
    """One row per column: ``missing`` cells, ``has_missing``, ``all_missing``.

    A single aggregation over the table, unpivoted into rows.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.col("_rows"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
                      for i, c in enumerate(df.columns)])
        ).alias("m"),
    )
    return stacked.select(
        F.lit(table).alias("table_name"),
        F.col("m.column_name").alias("column_name"),
        F.col("m.missing").cast("bigint").alias("missing"),
        (F.col("m.missing") > 0).alias("has_missing"),
        ((F.col("m.missing") == F.col("_rows")) & (F.col("_rows") > 0)).alias("all_missing"),
    )


def _present(df: DataFrame, name: str):
    """The value, with NaN turned into null so that both count as missing."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def _cells(df: DataFrame) -> DataFrame:
    """Every non-missing cell as a narrow ``(column_name, value)`` row, the value as text.

    Text is exact for strings and integers, and doubles print their shortest
    round-trip form after ``-0.0`` is folded into ``0.0``, so equal values and
    equal texts coincide.
    """
    cells = []
    for c in df.columns:
        v = _present(df, c)
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            v = double_text(v + F.lit(0.0))
        cells.append(F.struct(F.lit(c).alias("column_name"), v.cast("string").alias("value")))
    return spread(df).select(F.explode(F.array(*cells)).alias("c")).select("c.*").where(F.col("value").isNotNull())


def _distinct_counts(df: DataFrame, approximate: bool, rsd: float) -> DataFrame:
    """Distinct non-missing values per column: ``column_name, distinct``.

    Exact: one grouping removes repeated cells (combining inside each task
    first) and a second counts per column.  Approximate: one HyperLogLog++
    sketch per column, merged across tasks.  Grouping by column keeps each
    sketch in its own small buffer.
    """
    cells = _cells(df)
    if approximate:
        return cells.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("distinct"))
    return cells.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))


def data_dictionary(df: DataFrame, table: str, approximate: bool = False, rsd: float = 0.015) -> DataFrame:
    """One row per column: type, distinct values, missing cells, min and max as text.

    ``distinct_values`` counts null and NaN together as one value.  With
    ``approximate`` the distinct count is a HyperLogLog++ estimate (relative
    standard deviation ``rsd``) of the non-missing values, computed in one
    pass with mergeable sketches instead of exact distinct values.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        v = _present(df, c)
        aggs.append(F.count_if(is_missing(df, c)).alias(f"m{i}"))
        if not approximate:
            aggs.append(F.min(v).alias(f"lo{i}"))
            aggs.append(F.max(v).alias(f"hi{i}"))
    wide = df.agg(*aggs)

    def text(name: str, col):
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
            return double_text(col)
        return col.cast("string")

    rows = []
    for i, c in enumerate(df.columns):
        fields = [
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"m{i}").cast("bigint").alias("missing"),
        ]
        if not approximate:
            fields.append(text(c, F.col(f"lo{i}")).alias("min_value"))
            fields.append(text(c, F.col(f"hi{i}")).alias("max_value"))
        rows.append(F.struct(*fields))
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    counts = _distinct_counts(df, approximate, rsd)
    # Both sides have one row per column: a tiny join.
    joined = out.join(F.broadcast(counts), "column_name", "left")
    if approximate:
        return joined.select("column_name", "missing",
                             F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"))
    distinct = (F.coalesce(F.col("distinct"), F.lit(0)) + F.when(F.col("missing") > 0, 1).otherwise(0)).cast("bigint")
    return joined.select(
        F.lit(table).alias("table_name"), "column_name", "data_type", distinct.alias("distinct_values"), "missing",
        "min_value", "max_value",
    )
