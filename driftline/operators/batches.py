"""Helpers for tasks that read a sorted partition as a sequence of Arrow batches."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_starts(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal values in `columns`."""
    is_start = np.zeros(batch.num_rows + 1, dtype=bool)
    is_start[0] = True
    for name in columns:
        is_start[pc.run_end_encode(batch[name]).run_ends.to_numpy()] = True
    return np.flatnonzero(is_start[:-1])


def python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Numeric arrays without nulls use NumPy, which is much faster."""
    is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    return (
        column.to_numpy().tolist()
        if is_numeric and not column.null_count
        else column.to_pylist()
    )
