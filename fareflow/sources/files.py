"""CSV and JSON readers and writers.

Written datasets are folders of part files, written in parallel by the
executors; any Hadoop URI works (``file:``, ``hdfs:``, ``s3a:``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

from fareflow.functions.columns import ISO_SECONDS_PATTERN

# Cells that mean "missing" in delivered CSV files.
NA_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# Options that make Spark's CSV writer and reader lossless for text:
# quotes are doubled rather than backslash-escaped, outer spaces are kept and
# timestamps keep whole seconds.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": ISO_SECONDS_PATTERN,
    "timestampFormat": ISO_SECONDS_PATTERN,
}


# Files that the library writes and reads back tell null from empty text by a
# token of its own, and hold a bounded number of rows each.
_STAGED_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\\N"}
ROWS_PER_FILE = 1_000_000


def read_csv_strings(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """CSV with a header, every column as text.

    ``multiline`` lets quoted fields span lines, at the cost of reading each
    file in one task; leave it off for large single files.
    """
    return spark.read.options(**_CSV_OPTIONS).option("multiLine", multiline).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """CSV with a header, read against a fixed schema; malformed rows fail the read.

    Reads what :func:`write_csv` writes: a cell ``\\N`` is null, an empty one empty text, and text that begins
    with a backslash has one more in the file.
    """
    found = (
        spark.read.options(**_STAGED_OPTIONS)
        .option("multiLine", multiline)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    return found.withColumns({name: F.regexp_replace(f"`{name}`", r"^\\\\", r"\\") for name in _text_columns(found)})


def _text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def null_tokens(df: DataFrame, tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Replace missing-value tokens in every text column by null."""
    toks = list(tokens)
    return df.select(
        *[
            F.when(F.col(c).isin(toks), F.lit(None)).otherwise(F.col(c)).alias(c)
            if isinstance(df.schema[c].dataType, StringType)
            else F.col(c)
            for c in df.columns
        ]
    )


_INT_RE = r"^[+-]?\d+$"
_DEC_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_TS_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Candidate types in the order they are tried; the first that holds every
# non-missing cell wins, string always holds.
TYPE_ORDER = ("int", "bigint", "double", "timestamp", "string")


def _fits(c, kind: str):
    if kind == "int":
        return c.rlike(_INT_RE) & c.try_cast("int").isNotNull()
    if kind == "bigint":
        return c.rlike(_INT_RE) & c.try_cast("bigint").isNotNull()
    if kind == "double":
        return c.rlike(_DEC_RE) & c.try_cast("double").isNotNull()
    if kind == "timestamp":
        return c.rlike(_TS_RE) & c.try_cast("timestamp_ntz").isNotNull()
    raise ValueError(kind)


def infer_types(strings: DataFrame) -> list[tuple[str, str, int]]:
    """Choose a type for each text column in one aggregation pass.

    Returns ``(column, type, missing_cells)`` per column, where missing cells
    are nulls (tokens must already be nulled).  Only one row per column comes
    back to the driver.
    """
    aggs = []
    for i, name in enumerate(strings.columns):
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"m{i}"))
        aggs.append(F.count_if(c.isNotNull()).alias(f"n{i}"))
        for kind in TYPE_ORDER[:-1]:
            aggs.append(F.count_if(c.isNotNull() & ~_fits(c, kind)).alias(f"{kind}{i}"))
    row = strings.agg(*aggs).first()
    result = []
    for i, name in enumerate(strings.columns):
        nonmissing_ok = [k for k in TYPE_ORDER[:-1] if row[f"{k}{i}"] == 0]
        missing = int(row[f"m{i}"])
        if row[f"n{i}"] == 0 or not nonmissing_ok:
            chosen = "string"
        else:
            chosen = nonmissing_ok[0]
        result.append((name, chosen, missing))
    return result


_SPARK_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}


def read_csv_inferred(spark: SparkSession, path: str, tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """CSV with a header; numeric and time columns typed, NA tokens missing.

    Spark's own ``inferSchema`` takes a single null token and turns a column
    with a stray ``NA`` into text, so the file is read as text, the tokens are
    nulled and the types chosen in one aggregation.
    """
    strings = null_tokens(read_csv_strings(spark, path), tokens)
    types = infer_types(strings)
    return strings.select(
        *[F.col(n).try_cast(_SPARK_TYPES[t]).alias(n) if t != "string" else F.col(n) for n, t, _ in types]
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write CSV part files of bounded size with a header; text round-trips exactly and null is ``\\N``.

    Text that begins with a backslash gets another one, so that none can pass for null.
    """
    df = df.withColumns({name: F.regexp_replace(f"`{name}`", r"^\\", r"\\\\") for name in _text_columns(df)})
    df.write.mode(mode).options(**_STAGED_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path, compression=compression)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON records (JSON Lines or one array) against a fixed schema.

    Absent fields are null and fields outside the schema are ignored.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per row and line, keeping null fields."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


_COLUMNAR = MapType(StringType(), MapType(StringType(), StringType()))


def columnar_json_rows(files: DataFrame, schema: StructType, file_col: str = "file_name",
                       body_col: str = "body") -> DataFrame:
    """Turn column-oriented JSON bodies ``{column: {row_label: value}}`` into rows.

    One row per (file, row label) that occurs in any column of that file;
    labels restart per file.  A label missing from a column gives null there,
    as does JSON null.  Values are decoded JSON text (escapes resolved) cast
    to the ``schema`` type (integral types through double, so ``1.0`` reads
    as 1); columns outside ``schema`` are ignored.  Returns ``file_name``,
    ``row_label`` (int) and the schema's columns.  Each body is parsed inside
    one task, so this scales with the number of files.
    """
    names = [f.name for f in schema.fields]
    cells = (
        files.select(F.col(file_col).alias("file_name"), F.from_json(F.col(body_col), _COLUMNAR).alias("_doc"))
        .select("file_name", F.explode("_doc").alias("_column", "_cells"))
        .where(F.col("_column").isin(*names))
        .select("file_name", "_column", F.explode("_cells").alias("_label", "_value"))
    )
    wide = cells.groupBy("file_name", "_label").pivot("_column", names).agg(F.max("_value"))
    for c in names:
        if c not in wide.columns:
            wide = wide.withColumn(c, F.lit(None).cast("string"))

    def typed(field) -> F.Column:
        kind: DataType = field.dataType
        c = F.col(field.name)
        if isinstance(kind, StringType):
            return c
        if isinstance(kind, (IntegerType, LongType)):
            return c.try_cast("double").try_cast(kind)
        return c.try_cast(kind)

    return wide.select("file_name", F.col("_label").try_cast("int").alias("row_label"),
                       *[typed(f).alias(f.name) for f in schema.fields])


def read_json_columnar(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read column-oriented JSON files (one object per file) into rows; see :func:`columnar_json_rows`.

    Each file is read whole by one task and named by its base name.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"),
        F.col("value").alias("body"),
    )
    return columnar_json_rows(files, schema)


def publish_datasets(spark: SparkSession, tables: dict[str, DataFrame], base_uri: str,
                     formats: dict[str, str] | None = None) -> dict[str, str]:
    """Write each table under ``<base_uri>/<name>`` as a new committed version.

    ``formats`` maps a table name to ``csv``, ``json`` or ``parquet``
    (default).  Executors write the part files directly to the shared store
    (any Hadoop URI); the returned dict maps each name to the folder written.
    """
    from fareflow.sources import versions

    writers = {"csv": write_csv, "json": write_json_records, "parquet": lambda df, p: df.write.parquet(p)}
    out = {}
    for name, df in tables.items():
        write = writers[(formats or {}).get(name, "parquet")]
        out[name] = versions.publish(spark, f"{base_uri.rstrip('/')}/{name}", lambda p, df=df, w=write: w(df, p))
    return out
