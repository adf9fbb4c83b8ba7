"""Utilities for reshaping Arrow batches to keep task memory bounded."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftline.operators.batches import group_starts

_BATCH_BYTES = 2**22


def map_rows(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `partition_fn` to each partition's iterator of tuples, transferring data in Arrow batches."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            chunk_size = 1 + batch.num_rows * _BATCH_BYTES // (1 + batch.nbytes)
            for start in range(0, batch.num_rows, chunk_size):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, chunk_size).columns
                    )
                )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in partition_fn(iter_rows(batches)):
            buffer.append(row)
            n_bytes += sum(map(sys.getsizeof, row))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return rows.mapInArrow(process_partition, schema)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about `max_bytes` of `text`."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
        for start, end in pairwise([0, *split_points, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch a sorted partition so that no group spans multiple batches. Group sizes must be bounded."""
    pending_group = None
    for batch in batches:
        if not batch.num_rows:
            continue
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        last_group_start = group_starts(combined, keys)[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending_group = combined.slice(last_group_start)
    if pending_group is not None:
        yield pending_group


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    return np.append(group_starts(batch, keys), batch.num_rows)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a string array to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of `flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges 0, 1, ..., n - 1 for each run length n."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class WordCache:
    """Memoizes an expensive function of byte-string words, computing it once per distinct word.

    When the cache exceeds `max_bytes`, it evicts the newer half, since frequent words tend to appear early.
    """

    def __init__(
        self, compute_fn: Callable[[pa.Array], pa.Array], max_bytes: int = 2**25
    ):
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._results = compute_fn(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        n_cached = len(self._words)
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            n_cached //= 2
        # Dictionary encoding assigns indices in order of appearance, so cached words keep their indices.
        encoded = pa.concat_arrays([self._words[:n_cached], words]).dictionary_encode()
        self._words = encoded.dictionary
        self._results = pa.concat_arrays(
            [self._results[:n_cached], self._compute(self._words[n_cached:])]
        )
        return self._results.take(encoded.indices[n_cached:])
