"""Stored tables that numbered batches extend, each batch exactly once.

A batch writes its tables into a folder of its own and then appends one row to the
ledger. That row makes all of them current together, so a stopped batch leaves nothing
visible and a repeated one changes nothing. Batches are applied in the order of their
numbers; a commit may cover several.

Reading joins the folders of all batches. To keep them few, the latest folders can be
merged whenever enough of them cover equally many commits, which rewrites each row only
about as often as the number of commits has digits. Superseded folders stay for readers
that still use them; removing them is left to the deployment's retention.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fareflow.sources.versions import read_if_exists
from fareflow.workspace import run_id

_SCHEMA = "first long, last long, commits long, path string"


@dataclass(frozen=True)
class Entry:
    """One folder: the batch numbers it covers and how many commits went into it."""

    first: int
    last: int
    commits: int
    path: str


class Ledger:
    """The committed batches under the folder ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self._spark = spark
        self.base = base

    def entries(self) -> list[Entry]:
        """Current folders in batch order; those covered by a merged one are left out."""
        log = read_if_exists(self._spark, f"{self.base}/ledger")
        if log is None:
            return []
        found: list[Entry] = []
        for entry in sorted((Entry(**row.asDict()) for row in log.collect()), key=lambda e: (e.first, -e.last, e.path)):
            if not found or entry.last > found[-1].last:
                found.append(entry)
        return found

    def last(self) -> int | None:
        """Number of the latest batch applied, None before the first."""
        entries = self.entries()
        return entries[-1].last if entries else None

    def commit(self, first: int, last: int, write: Callable[[str], None]) -> bool:
        """Run ``write(folder)`` for the batches ``first`` to ``last`` and make its tables current.

        Does nothing if ``last`` has been applied before. Returns whether it wrote.
        """
        applied = self.last()
        if applied is not None and last <= applied:
            return False
        self._add(first, last, 1, write)
        return True

    def _add(self, first: int, last: int, commits: int, write: Callable[[str], None]) -> None:
        path = f"{self.base}/data/{run_id()}"
        write(path)
        row = self._spark.createDataFrame([(first, last, commits, path)], _SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.base}/ledger")

    def read(self, table: str) -> DataFrame | None:
        """``table`` of all current folders together, None before the first batch."""
        return self._read(self.entries(), table)

    def read_last(self, table: str) -> DataFrame | None:
        """``table`` as the latest commit wrote it."""
        return self._read(self.entries()[-1:], table)

    def _read(self, entries: list[Entry], table: str) -> DataFrame | None:
        return self._spark.read.parquet(*(f"{entry.path}/{table}" for entry in entries)) if entries else None

    def merge(self, tables: dict[str, Callable[[DataFrame], DataFrame]], fan: int = 8) -> None:
        """Merge the latest ``fan`` folders while they cover equally many commits.

        ``tables`` maps every table to a function that reduces its joined rows.
        """
        while True:
            latest = self.entries()[-fan:]
            if len(latest) < fan or len({entry.commits for entry in latest}) > 1:
                return

            def write(path: str, latest: list[Entry] = latest) -> None:
                for table, reduce in tables.items():
                    reduce(self._read(latest, table)).write.parquet(f"{path}/{table}")

            self._add(latest[0].first, latest[-1].last, sum(entry.commits for entry in latest), write)
