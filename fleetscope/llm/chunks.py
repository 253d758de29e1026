"""Run numpy code over texts in Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20


def utf8(column: str | Column) -> Column:
    """A text as its UTF-8 bytes; null becomes empty."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def slices(sizes: Iterable[int], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a run of texts into (first, end) pieces of about `limit` bytes; a longer text is alone."""
    first = total = end = 0
    for end, size in enumerate(sizes):
        if end > first and total + size > limit:
            yield first, end
            first, total = end, 0
        total += size
    yield first, end + 1


def give_back_memory() -> None:
    """Return freed memory to the system, since a worker lives on after its task and counts against its executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts of one Arrow column as lists of bytes, a bounded piece at a time."""
    if len(texts):
        for first, end in slices(pc.binary_length(texts).to_pylist()):
            yield texts.slice(first, end - first).to_pylist()
    give_back_memory()


def partial_rows(rows: DataFrame, start: Callable[[], object], schema: str) -> DataFrame:
    """Fold each partition of texts into a small state and emit its rows.

    ``start()`` returns an object with ``add(batch)``, ``full()`` and ``rows()``.
    ``rows()`` gives a dictionary of columns; a full state is emitted early and
    begun anew. Only these partial results are shuffled later.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start()
        for batch in batches:
            state.add(batch)
            if state.full():
                yield pa.RecordBatch.from_pydict(state.rows())
                state = start()
        yield pa.RecordBatch.from_pydict(state.rows())

    return rows.mapInArrow(fold, schema)


class Totals:
    """A state of fixed size, which is never full."""

    def full(self) -> bool:
        return False
