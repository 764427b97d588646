"""Utilities for processing Arrow text batches in size-bounded slices within Python tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from postpulse.shipping import Batches, ship_library

Arrays = Iterator[pa.Array]


def sanitize_text(column: str = "text") -> Column:
    """Sanitize operator input: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[Arrays], Arrays],
    return_type: str,
) -> Column:
    """Apply ``func`` to a column as an iterator Arrow UDF that returns one value per row."""
    ship_library(spark)

    def mapped(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(arrays)

    # Marked nondeterministic only so the optimizer won't copy it into a filter and run it twice.
    return F.arrow_udf(mapped, return_type).asNondeterministic()(column)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size up to ``limit``. An oversized row gets its own slice."""
    ends = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_spans(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices bounded by text size in bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def split_text_arrays(arrays: Iterable[pa.Array], max_bytes: int) -> Arrays:
    """Split text arrays into chunks bounded by size in bytes, preserving order."""
    for texts in arrays:
        for span in iter_text_spans(texts, max_bytes):
            yield texts[span]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, by: str = "text"
) -> Batches:
    """Split record batches into chunks bounded by text size in bytes, preserving row order."""
    for batch in batches:
        for span in iter_text_spans(batch[by], max_bytes):
            yield batch[span]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offset of each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a byte buffer and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
