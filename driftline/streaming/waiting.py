"""Buffer rows until they are due, without rewriting them in every micro-batch."""

from collections.abc import Callable, Iterable
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftline.functions.numbers import LONG_MAX
from driftline.storage.folders import Folder
from driftline.storage.tables import empty_table

_DUE_COLUMN = "_due"
_FOLDERS_PER_MERGE = 8


class BufferSegment(NamedTuple):
    """The folder written by one batch. Rows due at or before `released` have already been released."""

    batch_no: int
    n_merges: int
    released: int | None


class PendingRowBuffer:
    """Parquet segments sorted by due time, so that a release reads only the rows that are due.

    Releasing rows writes no data. Compaction is tiered: the pending rows of eight segments at the same
    level are merged into one segment, so a row buffered for n batches is written log8(n) times.
    """

    def __init__(self, folder: Folder, segments: Iterable[Iterable] = ()):
        self.folder = folder
        self.parts = [BufferSegment(*segment) for segment in segments]
        self._first_batch_nos = {segment.batch_no for segment in self.parts}

    def read(self, schema: StructType, cutoff: int = LONG_MAX) -> DataFrame:
        """Read the pending rows, optionally only those that are due by `cutoff`."""
        return (
            self._read(self.parts, schema)
            .filter(F.col(_DUE_COLUMN) <= cutoff)
            .drop(_DUE_COLUMN)
        )

    def release(self, cutoff: int) -> None:
        """Evict the rows that are due by `cutoff`."""
        self.parts = [
            (
                segment
                if segment.released is not None and segment.released >= cutoff
                else segment._replace(released=cutoff)
            )
            for segment in self.parts
            if cutoff < LONG_MAX
        ]

    def add(
        self, batch_id: int, rows: DataFrame, due_time: Column
    ) -> Callable[[], object]:
        """Register a segment for a batch's rows and return a callable that writes it."""
        segment_df, level = rows.withColumn(_DUE_COLUMN, due_time.cast("bigint")), 0
        while (
            len(
                to_compact := [
                    segment for segment in self.parts if segment.n_merges == level
                ]
            )
            + 1
            >= _FOLDERS_PER_MERGE
        ):
            segment_df = segment_df.union(self._read(to_compact, rows.schema))
            self.parts = [
                segment for segment in self.parts if segment not in to_compact
            ]
            level += 1
        self.parts.append(BufferSegment(batch_id, level, None))
        return partial(
            self.folder.publish,
            str(batch_id),
            segment_df.sortWithinPartitions(_DUE_COLUMN),
            discardable=True,
        )

    def discard_emptied(self) -> None:
        """Clean up the folders of segments removed by a release or compaction."""
        for batch_id in self._first_batch_nos - {
            segment.batch_no for segment in self.parts
        }:
            (self.folder / str(batch_id)).discard()

    def superseded(self, last_batch_id: int) -> list[Folder]:
        """List the unreferenced segment folders up to and including `last_batch_id`."""
        obsolete_ids = set(map(int, self.folder.published_names())) - {
            segment.batch_no for segment in self.parts
        }
        return [
            self.folder / str(batch_id)
            for batch_id in sorted(obsolete_ids)
            if batch_id <= last_batch_id
        ]

    def _read(self, segments: list[BufferSegment], schema: StructType) -> DataFrame:
        spark = self.folder.spark
        stored_schema = f"{schema.toNullable().toDDL()}, {_DUE_COLUMN} bigint"
        dfs = []
        for release_cutoff, group in groupby(
            segments, lambda segment: segment.released
        ):
            rows = spark.read.schema(stored_schema).parquet(
                *((self.folder / str(segment.batch_no)).path for segment in group)
            )
            dfs.append(
                rows
                if release_cutoff is None
                else rows.filter(F.col(_DUE_COLUMN) > release_cutoff)
            )
        return (
            reduce(DataFrame.union, dfs) if dfs else empty_table(spark, stored_schema)
        )
