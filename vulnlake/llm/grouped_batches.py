"""Arrow batches that hold whole groups of a table sorted by its group key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROWS_AT_ONCE = 1 << 16


def group_starts(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """True where a row's key differs from the one before it."""
    if not len(keys):
        return np.zeros(0, bool)
    return np.append(True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = ROWS_AT_ONCE) -> Iterator[pa.Table]:
    """Consecutive parts of a task's rows, cut only between groups of equal ``key``.

    Each part has about ``rows`` rows, or one group if that is larger.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            cut = int(np.flatnonzero(group_starts(table.column(key).chunk(0)))[-1])
            if cut:
                yield table.slice(0, cut).combine_chunks()
            held, size = table.slice(cut).to_batches(), table.num_rows - cut
            rows = max(rows, 2 * size) if not cut else rows
    if size:
        yield pa.Table.from_batches(held).combine_chunks()
