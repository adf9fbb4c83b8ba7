"""Fixed-length windows, each anchored at the first event that falls outside the previous window.

Unlike a session window, an anchored window is never extended, so its start depends on all earlier
windows. Spark sorts each key's events and a task scans the windows sequentially.

A hot key is first pre-aggregated by timestamp. Each of its slices then computes a transition table
that maps every possible start of its first window to the end of its last. Chaining these small
tables gives the actual window boundaries, and slices split there can be processed independently.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from driftline.operators.batches import group_starts
from driftline.operators.timeline import SLICE, Timeline
from driftline.storage.scratch import materialize

# The sequential scan is cheap but aligning split points is expensive, so only large slices pay off.
_COARSENING_FACTOR = 8


def anchored_windows(
    events: DataFrame,
    *,
    key: str,
    time: str,
    event_id: str,
    lengths_ms: Sequence[int],
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per window of each length, with its anchor event, `n_events` and `length_ms`.

    A window covers `[start, start + length)`, where `start` is its anchor event's timestamp.
    Timestamp ties are broken by the lowest event id. Each event counts `weight` times, so a
    window that is still open can be passed in as a single pre-aggregated row. All lengths share
    one shuffle.
    """
    if min(lengths_ms) < 1:
        raise ValueError("a window must be at least 1 ms long")
    rows = events.select(
        F.col(key).alias("key"),
        F.unix_micros(time).alias("micros"),
        F.col(event_id).alias("id"),
        (F.lit(1) if weight is None else weight).cast("bigint").alias("n_events"),
    )
    timeline = Timeline.of(rows, ["key"], ["micros"], coarseness=_COARSENING_FACTOR)
    window_dfs = [
        _compute_slice_windows(
            rows.where(~timeline.is_cut), timeline.with_cuts([]), lengths_ms
        )
    ]
    if timeline.cuts:
        timestamps_df = materialize(
            rows.where(timeline.is_cut)
            .groupBy("key", "micros")
            .agg(F.min("id").alias("id"), F.sum("n_events").alias("n_events"))
        )
        cuts = _align_cuts_to_windows(timestamps_df, timeline, lengths_ms)
        window_dfs += [
            _compute_slice_windows(timestamps_df, timeline.with_cuts(cuts[ms]), [ms])
            for ms in lengths_ms
        ]
    return reduce(DataFrame.union, window_dfs).select(
        F.col("id").alias(event_id),
        F.col("key").alias(key),
        F.timestamp_micros("micros").alias(time),
        "n_events",
        "length_ms",
    )


def find_window_starts(
    times: np.ndarray, length: int, key_starts: ArrayLike = 0
) -> list[int]:
    """Return the indexes of the events that start a window. `times` must be sorted within each key."""
    # Insert a full window length between keys so that all keys share one monotonic axis.
    gaps = np.minimum(np.diff(times, prepend=0), length)
    gaps[key_starts] = length
    axis = np.cumsum(gaps)
    next_starts = np.searchsorted(axis, axis + length).tolist()
    starts = [0]
    while (start := next_starts[starts[-1]]) < len(next_starts):
        starts.append(start)
    return starts


def _compute_slice_windows(
    rows: DataFrame, timeline: Timeline, lengths_ms: Sequence[int]
) -> DataFrame:
    """Compute the windows of each slice. Every slice must start on a window boundary."""
    rows = timeline.sliced(rows)
    fields = [StructField(field.name, field.dataType) for field in rows.schema]
    schema = StructType([*fields, StructField("length_ms", LongType())])
    return (
        rows.repartition("key", SLICE)
        .sortWithinPartitions("key", SLICE, "micros", "id")
        .mapInArrow(partial(_compute_partition_windows, lengths_ms=lengths_ms), schema)
    )


def _compute_partition_windows(
    batches: Iterator[pa.RecordBatch], lengths_ms: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    def add_length_column(windows: pa.RecordBatch, length_ms: int) -> pa.RecordBatch:
        return windows.append_column(
            "length_ms", pa.array(np.full(windows.num_rows, length_ms))
        )

    # A batch's last window may continue into the next batch, so carry it over as one pre-aggregated row.
    open_windows: dict[int, pa.RecordBatch] = {}
    for batch in batches:
        for length_ms in lengths_ms:
            rows = pa.concat_batches([open_windows.get(length_ms, batch[:0]), batch])
            windows = _compute_batch_windows(rows, length_ms * 1000)
            open_windows[length_ms] = windows[-1:]
            yield add_length_column(windows[:-1], length_ms)
    for length_ms, window in open_windows.items():
        yield add_length_column(window, length_ms)


def _compute_batch_windows(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the anchor rows of a sorted batch, each with the total weight of its window."""
    starts = find_window_starts(
        rows["micros"].to_numpy(), length, group_starts(rows, ["key", SLICE])
    )
    n_events = np.add.reduceat(rows["n_events"].to_numpy(), starts)
    field_index = rows.schema.get_field_index("n_events")
    return rows.take(starts).set_column(
        field_index, rows.schema.field(field_index), pa.array(n_events)
    )


def _align_cuts_to_windows(
    timestamps_df: DataFrame, timeline: Timeline, lengths_ms: Sequence[int]
) -> dict[int, list[tuple[int, int]]]:
    """For each window length, return one split point per slice, advanced to a window boundary."""

    def compute_transitions(slice_pdf: pd.DataFrame) -> pd.DataFrame:
        times = np.sort(slice_pdf["micros"].to_numpy())
        group_key = slice_pdf[["hash", SLICE]].iloc[0].tolist()
        return pd.DataFrame(
            [
                (*group_key, ms, *_compute_slice_transitions(times, ms * 1000))
                for ms in lengths_ms
            ]
        )

    # Split points are looked up by key hash, so keys with a hash collision are left unsplit.
    hashed_df = timeline.sliced(timestamps_df).withColumn("hash", timeline.key_hash)
    collisions_df = (
        hashed_df.groupBy("hash")
        .agg((F.min("key") != F.max("key")).alias("shared"))
        .where("shared")
    )
    boundaries = (
        hashed_df.select("hash", SLICE, "micros")
        .groupBy("hash", SLICE)
        .applyInPandas(
            compute_transitions,
            f"hash bigint, {SLICE} int, length_ms bigint, begins array<bigint>, ends array<bigint>",
        )
        .groupBy("hash", "length_ms")
        .applyInPandas(
            _resolve_slice_boundaries, "hash bigint, length_ms bigint, micros bigint"
        )
        .join(collisions_df, "hash", "left_anti")
        .collect()
    )
    return {
        ms: [(row.hash, row.micros) for row in boundaries if row.length_ms == ms]
        for ms in lengths_ms
    }


def _compute_slice_transitions(
    times: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the possible start times of a slice's first window and the resulting end times of its last."""
    next_starts = np.searchsorted(times, times + length)
    last_starts = np.where(next_starts < len(times), next_starts, np.arange(len(times)))
    while not np.array_equal(advanced := last_starts[last_starts], last_starts):
        last_starts = advanced
    n_candidates = next_starts[0] + 1
    return times[:n_candidates], times[last_starts[:n_candidates]] + length


def _resolve_slice_boundaries(crossings: pd.DataFrame) -> pd.DataFrame:
    """Chain one key's slice transitions and return the earliest window boundary for each slice."""
    crossings = crossings.sort_values(SLICE)
    boundaries, prev_end = [], np.iinfo(np.int64).min
    for starts, ends in zip(crossings["begins"], crossings["ends"]):
        boundaries.append(max(prev_end, starts[0]))
        if prev_end <= starts[-1]:
            prev_end = ends[np.searchsorted(starts, prev_end)]
    return crossings[["hash", "length_ms"]].assign(micros=boundaries)
