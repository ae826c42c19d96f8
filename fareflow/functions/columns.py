"""Column expressions used across the library.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

# Wall-clock timestamps in the trip records: four-digit year, two-digit fields.
ISO_SECONDS_PATTERN = "yyyy-MM-dd HH:mm:ss"
_ISO_SECONDS_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Mean Earth radius in miles, for great-circle distances.
EARTH_RADIUS_MILES = 3958.8


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the cell is null, or NaN in a floating-point column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def row_digest(columns: Iterable[str]) -> list[Column]:
    """Two 64-bit hashes that are equal where all ``columns`` are (nulls equal), to compare wide rows by 16 bytes.

    A null leaves a hash as it is, so which cells are null is hashed too.  The
    columns must hold plain values, not structs or maps.
    """
    cells = [F.col(f"`{c}`") for c in columns]
    nulls = F.array(*(c.isNull() for c in cells))
    return [F.xxhash64(F.lit(seed), nulls, *cells) for seed in (1, 2)]


def parse_wallclock(c: Column, fmt: str = ISO_SECONDS_PATTERN, strict: bool = True) -> Column:
    """Parse text to a zone-less timestamp (no daylight-saving shift).

    With ``strict`` an unparseable, non-null value fails the job; otherwise it
    becomes null.  The default pattern is checked with a regular expression
    and converted with ``try_cast``, so it behaves the same whatever the
    session's ANSI setting is.
    """
    if fmt == ISO_SECONDS_PATTERN:
        parsed = F.when(c.rlike(_ISO_SECONDS_REGEX), c.try_cast("timestamp_ntz"))
    else:
        parsed = F.to_timestamp_ntz(c, F.lit(fmt))
    if not strict:
        return parsed
    # One mention of ``parsed``: each further one would parse every text again.
    return F.coalesce(parsed, F.when(c.isNotNull(), F.raise_error(F.concat(F.lit("unparseable timestamp: "), c)).cast("timestamp_ntz")))


def to_int_truncating(df: DataFrame, name: str, target: str = "int") -> Column:
    """Cast to an integer type, truncating fractions (1.7 -> 1, -1.7 -> -1).

    Text such as ``'1.0'`` goes through ``double`` first, which a direct cast
    to an integer rejects in ANSI mode.
    """
    c = F.col(name)
    if isinstance(df.schema[name].dataType, IntegralType):
        return c.cast(target)
    return c.cast("double").cast(target)


def month_text(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def double_text(c: Column) -> Column:
    """A double as text in Spark's shortest decimal form (``40.6514213``)."""
    return c.cast("string")


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in miles on a sphere of radius 3958.8 miles."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def hour_floor(ts: Column) -> Column:
    """Start of the hour of a zone-less timestamp, computed from its fields (no zone shift)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
