"""Per-batch word tables: work on a text's words is done once for each different word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 8 << 20


def by_bytes(
    batches: Iterator[pa.RecordBatch], column: int, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the strings of one column take at most `size` bytes, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def distinct_parts(parts: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different strings in lists of strings, the number of each entry's string, and
    the bounds of each list among the entries."""
    entries = parts.flatten().dictionary_encode()
    lengths = pc.fill_null(pc.list_value_length(parts), 0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    return entries.dictionary, entries.indices.to_numpy(), bounds


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the rows of `values` between neighbouring bounds."""
    totals = np.zeros((len(values) + 1, *values.shape[1:]), values.dtype)
    np.cumsum(values, axis=0, out=totals[1:])
    return totals[bounds[1:]] - totals[bounds[:-1]]


class Ragged:
    """Lists of numbers, end to end in one array."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values, self.starts, self.lengths = values, bounds[:-1], np.diff(bounds)

    def take(self, picks: np.ndarray) -> np.ndarray:
        """The numbers of the picked lists, end to end."""
        lengths = self.lengths[picks]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        shift = np.repeat(self.starts[picks] - (ends - lengths), lengths)
        return self.values[shift + np.arange(total)]
