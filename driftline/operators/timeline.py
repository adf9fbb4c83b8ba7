"""Split the ordered rows of hot keys into slices that can be processed in parallel.

A window partitioned by key puts all of a key's rows into one task. A `Timeline` samples the rows,
like a range partitioner, and picks cut points in the sort order of every key that would overload a
shuffle partition. Operators then partition by key *and* slice, and seed each slice with a small
summary of the preceding slices. Cut points affect only how work is distributed, never the result,
and they are literals in the query plan, so they are stable across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from driftline.functions.search import count_at_most
from driftline.operators.partitions import partition_count

SLICE = "_slice"

# Session config: the minimum number of rows for a slice to justify its own task.
MIN_SLICE_ROWS_KEY = "spark.driftline.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 25_000

# Together these cap the collected sample at about half a million narrow rows, regardless of input size.
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 16

# Slices are hash-partitioned; having many per partition evens out the collisions.
_SLICES_PER_PARTITION = 16

# The last eighth of a slice is the lead-in (warm-up rows) for the next slice.
_LEAD_IN_SAMPLES = _SAMPLES_PER_SLICE // 8


@dataclass(frozen=True)
class Timeline:
    """A per-key sort order and the cut points that split hot keys into slices."""

    keys: Sequence[str]
    order: Sequence[str]
    descending: bool
    _place: Sequence[Column]
    cuts: Sequence[list[int | None]] = ()
    _lead_ins: Sequence[list[int | None]] = ()
    estimated_rows: float = 0

    @classmethod
    def uncut(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        descending: bool = False,
    ) -> Timeline:
        """Build a timeline without cut points, for data known to have no hot keys.

        `order` names integer or timestamp columns; nulls sort first in either direction.
        """
        sort_keys = [_as_integer(rows, name) for name in order]
        if descending:
            sort_keys = [F.bitwise_not(sort_key) for sort_key in sort_keys]
        return cls(keys, order, descending, sort_keys)

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        descending: bool = False,
        coarseness: int = 1,
    ) -> Timeline:
        """Sample the rows in one pass and pick cut points for hot keys. Empty `keys` means one global sequence.

        `coarseness` multiplies the minimum slice size, for operators with higher per-slice overhead.
        """
        timeline = cls.uncut(rows, keys, order, descending=descending)
        spark = rows.sparkSession
        n_partitions = partition_count(spark)
        min_slice_rows = coarseness * int(
            spark.conf.get(MIN_SLICE_ROWS_KEY, str(_DEFAULT_MIN_SLICE_ROWS))
        )
        fraction = min(1.0, _SAMPLES_PER_SLICE / min_slice_rows)
        sample = (
            rows.sample(fraction=fraction, seed=0).select(timeline._position).persist()
        )
        try:
            # All sizes here are in sampled rows. A key is hot once it exceeds half a partition.
            n_sampled = sample.count()
            timeline = replace(timeline, estimated_rows=n_sampled / fraction)
            n_slices = min(_SLICES_PER_PARTITION * n_partitions, _MAX_SLICES)
            slice_size = max(min_slice_rows * fraction, n_sampled / n_slices)
            hot_threshold = max(2 * slice_size, n_sampled / n_partitions / 2)
            if n_sampled <= hot_threshold:
                return timeline
            subsample_fraction = min(1.0, _SAMPLES_PER_SLICE / slice_size)
            positions = [
                row[0]
                for row in sample.sample(fraction=subsample_fraction, seed=1).collect()
            ]
        finally:
            sample.unpersist()
        cuts, lead_ins = _select_cut_points(
            positions,
            hot_threshold * subsample_fraction,
            slice_size * subsample_fraction,
        )
        return replace(timeline, cuts=cuts, _lead_ins=lead_ins)

    @property
    def forwards(self) -> list[Column]:
        """The sort order of a key's rows."""
        direction = F.desc_nulls_first if self.descending else F.asc_nulls_first
        return [direction(name) for name in self.order]

    @property
    def backwards(self) -> list[Column]:
        direction = F.asc_nulls_last if self.descending else F.desc_nulls_last
        return [direction(name) for name in self.order]

    @property
    def key_hash(self) -> Column:
        """The hash that identifies a key in the cut points. A collision only causes unnecessary slicing."""
        return F.xxhash64(*self.keys) if self.keys else F.lit(0).cast("bigint")

    @property
    def is_cut(self) -> Column:
        """Whether the row's key is split into multiple slices."""
        return self.key_hash.isin(sorted({cut[0] for cut in self.cuts}))

    @property
    def last_slice(self) -> Column:
        """The highest possible slice number for the row's key."""
        return count_at_most([cut[0] for cut in self.cuts], self.key_hash)

    @property
    def is_lead_in(self) -> Column:
        """Whether a row from `sliced` is one of the warm-up rows just before a cut point."""
        return count_at_most(self._lead_ins, self._position, "array<bigint>") > F.col(
            SLICE
        )

    def with_cuts(self, cuts: Sequence[Sequence[int]]) -> Timeline:
        """Return a copy with the given cut points, each a key hash followed by a slice's start position."""
        return replace(self, cuts=sorted(list(cut) for cut in cuts))

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the `SLICE` column, which increases with each key's sort order."""
        slice_no = count_at_most(self.cuts, self._position, "array<bigint>")
        if self.keys:
            slice_no = (
                F.when(self.is_cut, slice_no).otherwise(0) if self.cuts else F.lit(0)
            )
        return rows.withColumn(SLICE, slice_no)

    @property
    def _position(self) -> Column:
        return F.array(self.key_hash, *self._place)


def _as_integer(rows: DataFrame, name: str) -> Column:
    data_type = rows.schema[name].dataType
    if isinstance(data_type, TimestampType):
        return F.unix_micros(name)
    if isinstance(data_type, IntegralType):
        return F.col(name).cast("bigint")
    raise TypeError(f"cannot order by {name}: it is neither an integer nor a timestamp")


def _select_cut_points(
    sample: list[list], hot_threshold: float, slice_size: float
) -> tuple[list[list], list[list]]:
    """Return evenly spaced cut points and their lead-in starts for keys with over `hot_threshold` samples."""
    sample.sort(
        key=lambda position: [-math.inf if part is None else part for part in position]
    )
    cuts, lead_ins = [], []
    for _, group in groupby(sample, key=itemgetter(0)):
        positions = list(group)
        if len(positions) > hot_threshold:
            n_slices = math.ceil(len(positions) / slice_size)
            cut_indices = [
                len(positions) * slice_no // n_slices for slice_no in range(1, n_slices)
            ]
            cuts += [positions[index] for index in cut_indices]
            lead_ins += [
                positions[max(0, index - _LEAD_IN_SAMPLES)] for index in cut_indices
            ]
    return cuts, lead_ins
