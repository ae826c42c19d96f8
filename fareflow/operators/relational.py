"""Projections, predicates, joins, counts and limits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.  Anything
# larger is joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 2_000_000


def filter_greater(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Rows where ``column > threshold`` (strict); nulls are excluded."""
    return df.where(F.col(column) > F.lit(threshold))


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows.

    Checked anew for every use, since a table may have grown.  It only steers
    the join strategy, never the result.
    """
    return dim.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, base: DataFrame | None = None) -> DataFrame:
    """Mark ``dim`` for broadcast when it has at most ``max_rows`` rows.

    The size is checked with a count of the (small) dimension - or of
    ``base``, a table ``dim`` is derived from without adding rows - and a
    larger one is returned unmarked, so Spark joins it with a shuffle.
    """
    return F.broadcast(dim) if fits_broadcast(dim if base is None else base, max_rows) else dim


def lookup_roles(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    value: str,
    roles: Mapping[str, str],
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join one dimension once per role, e.g. pickup and drop-off zone.

    ``roles`` maps a foreign-key column of ``df`` to the name the looked-up
    ``value`` gets.  With ``how='inner'`` rows whose key has no match vanish and
    a key repeated in ``dim`` fans out, as a plain equi-join does.
    """
    small = bounded_broadcast(dim.select(key, value), max_broadcast_rows, base=dim)
    out = df
    for fk, alias in roles.items():
        side = small.select(F.col(key).alias(f"_k_{alias}"), F.col(value).alias(alias))
        out = out.join(side, out[fk] == side[f"_k_{alias}"], how).drop(f"_k_{alias}")
    return out


def join_fact_dimension(fact: DataFrame, dim: DataFrame, key: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join of two large tables on ``key``; Spark picks the strategy."""
    return fact.join(dim, key if isinstance(key, str) else list(key), how)


def limit_rows(df: DataFrame, n: int, order_by: Iterable[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by``; any ``n`` rows without it.

    With an order Spark keeps a top-``n`` per task and merges them, so no
    global sort runs.
    """
    cols = list(order_by or [])
    return (df.orderBy(*cols) if cols else df).limit(n)
