"""Text helpers shared by the corpus operators.

Workers see text as numpy arrays of code points, in slices of bounded size, so
memory follows the slice and one document, never the partition. Models travel
to the workers as Spark broadcasts; they are fitted on samples of a documented
size, which bounds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_CHARS = 600_000
SPACE = 32
PADDING = 4


def slices(batch: pa.RecordBatch, column: str, chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into row ranges of about ``chars`` characters; null text reads as empty."""
    texts = [text or "" for text in batch.column(column).to_pylist()]
    start = held = 0
    for row, text in enumerate(texts):
        held += len(text)
        if held >= chars or row == len(texts) - 1:
            yield batch.slice(start, row + 1 - start), texts[start : row + 1]
            start, held = row + 1, 0


def set_apart(frame: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The frame under column names that no operator uses, and the new name of each column.

    Name the columns back with ``toDF`` at the end, so that a caller's columns never meet those of an operator.
    """
    names = {name: f"c{at}" for at, name in enumerate(frame.columns)}
    return frame.toDF(*names.values()), names


def append_columns(
    frame: DataFrame,
    column: str,
    fields: list[StructField],
    compute: Callable[[list[str]], list],
    chars: int = SLICE_CHARS,
) -> DataFrame:
    """Add columns computed from the texts of ``column``, row by row.

    ``compute`` gets texts of about ``chars`` characters and returns one sequence per field. Other
    columns pass through; one that has the name of a new field is replaced.
    """
    made = {field.name.lower() for field in fields}
    if column.lower() in made:
        raise ValueError(f"the text column {column} cannot also be a result")
    kept = frame.select(*(f"`{name}`" for name in frame.columns if name.lower() not in made))
    names = [*kept.columns, *(field.name for field in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(field.dataType) for field in fields]
        for batch in batches:
            for rows, texts in slices(batch, column, chars):
                values = compute(texts)
                arrays = [pa.array(value, type=kind) for value, kind in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *arrays], names=names)

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *fields]))


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), dtype=bool, count=0x110000)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def letter_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters of all texts in one array, other runs as one space.

    Returns the codes and, per text, the start and end of its part. Each part
    starts with a space and is followed by ``PADDING`` spaces that lie outside
    it, so an n-gram of up to ``PADDING + 1`` characters that starts in a text
    never reaches into the next one.
    """
    lowered = [text.lower() for text in texts]
    tail = " " * PADDING
    codes = code_points("".join(f" {text}{tail}" for text in lowered))
    sizes = np.fromiter(map(len, lowered), dtype=np.int64, count=len(lowered)) + 1 + PADDING
    ends = np.cumsum(sizes)
    letter = letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[ends - sizes] = True
    for back in range(1, PADDING + 1):
        keep[ends - back] = True
    before = np.cumsum(keep)
    stops = before[ends - 1]
    starts = np.concatenate(([0], stops[:-1]))
    return np.where(letter, codes, SPACE)[keep], starts, stops - PADDING


def sums_per_part(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each [start, end), in double precision."""
    edges = np.empty(2 * len(starts), dtype=np.int64)
    edges[::2], edges[1::2] = starts, ends
    return np.add.reduceat(values, edges, dtype=np.float64)[::2]


def row_hash(rows: DataFrame) -> Column:
    """Hash of all columns, so that a sample draws copies of a text one by one."""
    return F.xxhash64(*(F.col(f"`{name}`") for name in rows.columns))


def bounded_sample(rows: DataFrame, key: Column, at_most: int) -> DataFrame:
    """Rows chosen by a hash of ``key``, about ``at_most`` of them; all rows if there are no more."""
    count = rows.count()
    if count <= at_most:
        return rows
    steps = 1 << 30
    return rows.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(steps)) < int(steps * at_most / count))
