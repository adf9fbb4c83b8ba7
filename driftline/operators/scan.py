"""Running aggregates over a timeline, using skew-tolerant window functions.

The rows are shuffled once, by key and slice. Each slice of a hot key is preceded by seed rows that
summarize the key's earlier slices. The seeds come from a partial aggregation, so there are few of
them, and they go through the same shuffle, so nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from driftline.operators.timeline import SLICE, Timeline

_LAST_SLICE = "_last_slice"

# Row roles, in their sort order within a slice.
_ROLE = "_role"
_TOTALS_SEED, _TRAILING_SEED, _DATA = range(3)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative sum, maximum or minimum per key. Nulls are ignored."""

    combine: Callable[[str], Column]
    value: Column
    inclusive: bool

    def over(self, name: str, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if self.inclusive else -1
        return self.combine(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


@dataclass(frozen=True)
class TrailingWindow:
    """The values of the current row and up to `size - 1` preceding rows, oldest first.

    The timeline's order must have no ties.
    """

    value: Column
    size: int

    def over(self, name: str, window: WindowSpec) -> Column:
        return F.collect_list(name).over(
            window.rowsBetween(1 - self.size, Window.currentRow)
        )


def running_sum(value: Column, *, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(F.sum, value, inclusive)


def running_max(value: Column, *, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(F.max, value, inclusive)


def running_min(value: Column, *, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(F.min, value, inclusive)


def row_number() -> RunningAggregate:
    """Return a measure for the 1-based row number within each key, as a 64-bit integer."""
    return running_sum(F.lit(1))


def scan(
    rows: DataFrame, timeline: Timeline, **measures: RunningAggregate | TrailingWindow
) -> DataFrame:
    """Add a column for each measure, computed per key in the timeline's order.

    Hot keys are read twice, so `rows` must be deterministic.
    """
    rows = timeline.sliced(rows).withColumns(
        {name: m.value for name, m in measures.items()}
    )
    seeded = rows.withColumn(_ROLE, F.lit(_DATA))
    if timeline.cuts:
        hot = rows.filter(timeline.is_cut)
        for measure_type, build_seeds in (
            (RunningAggregate, _build_totals_seeds),
            (TrailingWindow, _build_trailing_seeds),
        ):
            if matching_measures := {
                name: m for name, m in measures.items() if isinstance(m, measure_type)
            }:
                seeds = build_seeds(hot, timeline, matching_measures)
                seeded = seeded.unionByName(seeds, allowMissingColumns=True)
    # If no key is sliced, partition by key alone so that downstream steps can reuse the partitioning.
    partition_cols = (
        timeline.keys
        if timeline.keys and not timeline.cuts
        else [*timeline.keys, SLICE]
    )
    window = Window.partitionBy(*partition_cols).orderBy(_ROLE, *timeline.forwards)
    scanned = seeded.withColumns(
        {name: m.over(name, window) for name, m in measures.items()}
    )
    return scanned.filter(F.col(_ROLE) == _DATA).drop(_ROLE, SLICE)


def _build_totals_seeds(
    hot: DataFrame, timeline: Timeline, measures: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Build one seed row per slice with the aggregates of all earlier slices."""
    has_value = reduce(or_, (F.col(name).isNotNull() for name in measures))
    per_slice = (
        hot.filter(has_value)
        .groupBy(*timeline.keys, SLICE)
        .agg(*(m.combine(name).alias(name) for name, m in measures.items()))
        .withColumn(_LAST_SLICE, timeline.last_slice)
    )
    # This window has one row per slice, so its size is bounded by the number of cut points.
    key_window = Window.partitionBy(*timeline.keys, _LAST_SLICE).orderBy(SLICE)
    totals = per_slice.withColumns(
        {name: m.combine(name).over(key_window) for name, m in measures.items()}
    )
    return _replicate_to_later_slices(
        totals, F.lead(SLICE).over(key_window), _TOTALS_SEED
    )


def _build_trailing_seeds(
    hot: DataFrame, timeline: Timeline, measures: Mapping[str, TrailingWindow]
) -> DataFrame:
    """Build seed rows for each slice by copying the rows immediately before it."""
    lookback = max(1, *(m.size - 1 for m in measures.values()))
    reverse_window = Window.partitionBy(*timeline.keys, SLICE).orderBy(
        *timeline.backwards
    )
    # Spark pushes a row-number limit below the shuffle, so only each slice's trailing rows are shuffled.
    trailing_rows = (
        hot.withColumn("_age", F.row_number().over(reverse_window))
        .filter(F.col("_age") <= lookback)
        .select(*timeline.keys, SLICE, *timeline.order, *measures)
        .withColumn(_LAST_SLICE, timeline.last_slice)
    )
    key_window = Window.partitionBy(*timeline.keys, _LAST_SLICE).orderBy(
        *timeline.forwards
    )
    return _replicate_to_later_slices(
        trailing_rows, F.lead(SLICE, lookback).over(key_window), _TRAILING_SEED
    )


def _replicate_to_later_slices(
    seeds: DataFrame, end_slice: Column, role: int
) -> DataFrame:
    """Copy each row to later slices, through `end_slice` or, if that is null, its key's last slice."""
    return (
        seeds.withColumn("_until", F.coalesce(end_slice, _LAST_SLICE))
        .filter(F.col("_until") > F.col(SLICE))
        .withColumn(SLICE, F.explode(F.sequence(F.col(SLICE) + 1, "_until")))
        .withColumn(_ROLE, F.lit(role))
        .drop("_until", _LAST_SLICE)
    )
