"""Arrow batches of texts, cut so that a task holds a bounded amount of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with at most ``limit`` bytes in ``column``, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each with a line end after it, and where each text begins and the last one ends."""
    kind = pa.large_binary()
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(kind), b""), pa.scalar(b"\n", kind), pa.scalar(b"", kind))
    begins = np.frombuffer(closed.buffers()[1], np.int64)[: len(closed) + 1]
    return np.frombuffer(closed.buffers()[2], np.uint8)[: begins[-1]], begins


def map_text_slices(
    df: DataFrame,
    column: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to the rows of ``df``, one bounded slice at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column, limit):
                yield transform(part)

    return df.mapInArrow(run, schema)
