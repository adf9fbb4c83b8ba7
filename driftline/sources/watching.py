"""Streaming source that watches a directory for new entries.

On each poll, several tasks list the directory in parallel, each taking a hash partition of the
top-level names and their descendants. The state store holds the names seen at the last poll, grouped
by hash, so the state shrinks as entries are deleted.
"""

from __future__ import annotations

import posixpath
import time
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from driftline.sources.feeds import FOLDER_ENTRIES
from driftline.sources.folders import children, iter_chunks, open_file_system
from driftline.storage.folders import Folder

_TEXT_BATCH_SIZE = 64
_LISTING_SCHEMA = "name_group bigint, rel_path string, is_dir boolean, created_us bigint, is_settled boolean"


@dataclass(frozen=True)
class WatchOptions:
    """Options for watching a directory.

    A file's text is read only after it has been unmodified for `settle_ms`, to avoid loading partially
    written files; use 0 if files are moved in atomically. Choose `name_groups` so that each group has
    at most about 100,000 entries. It must not change over the lifetime of a job.
    """

    settle_ms: int = 30_000
    listing_tasks: int = 4
    name_groups: int = 64


def watch_folder(
    spark: SparkSession,
    path: str,
    *,
    recursive: bool = False,
    with_text: bool = False,
    how: WatchOptions = WatchOptions(),
) -> DataFrame:
    """Return a streaming DataFrame with one row per existing or new entry in a directory.

    The schema matches the `folder_entries` feed. File systems don't record creation time, so
    `created_at` is the modification time when the entry was first seen, but no earlier than the last
    poll that didn't list it. A file moved in with an old modification time therefore counts as new,
    as does a name that reappears after a poll found it deleted.
    """
    spark.dataSource.register(_FolderListingDataSource)
    options = vars(how) | {
        "settle_ms": how.settle_ms if with_text else 0,
        "recursive": int(recursive),
    }
    listings_df = spark.readStream.format(_FolderListingDataSource.name()).load(
        uri=Folder(spark, path).uri, **options
    )
    new_entries_df = listings_df.groupBy("name_group").applyInPandasWithState(
        _emit_new_entries,
        outputStructType="rel_path string, is_dir boolean, created_us bigint",
        stateStructType="names array<string>, unreported_since_us array<bigint>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    entries_df = new_entries_df.select(
        "rel_path", "is_dir", F.timestamp_micros("created_us").alias("created_at")
    )
    if not with_text:
        return entries_df.withColumn("file_text", F.lit(None).cast("string"))
    file_system, root = open_file_system(spark, path)

    def read_text(rel_path: str) -> str | None:
        try:
            with file_system.open_input_file(f"{root}/{rel_path}") as file:
                return file.read().decode("utf-8", errors="replace")
        except FileNotFoundError:
            return None

    def add_file_text(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            for start in range(0, len(chunk), _TEXT_BATCH_SIZE):
                batch = chunk[start : start + _TEXT_BATCH_SIZE]
                yield batch.assign(
                    file_text=[
                        None if row.is_dir else read_text(row.rel_path)
                        for row in batch.itertuples()
                    ]
                )

    return entries_df.mapInPandas(add_file_text, FOLDER_ENTRIES.schema)


def _emit_new_entries(
    key: tuple, listings: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield a group's settled entries that weren't emitted before, and set its state to the current listing."""
    previous_state = dict(zip(*state.get)) if state.exists else {}
    current_state = {}
    for listing in listings:
        new_entries = []
        for entry in listing[listing["rel_path"] != ""].itertuples():
            created_us = previous_state.get(entry.rel_path, entry.created_us)
            if created_us is not None and entry.is_settled:
                new_entries.append((entry.rel_path, entry.is_dir, created_us))
            current_state[entry.rel_path] = None if entry.is_settled else created_us
        if new_entries:
            yield pd.DataFrame(
                new_entries, columns=["rel_path", "is_dir", "created_us"]
            )
    if current_state != previous_state:
        state.update((list(current_state), list(current_state.values())))


class _FolderListingDataSource(DataSource):
    """Streaming data source that emits the full directory listing in every micro-batch."""

    @classmethod
    def name(cls) -> str:
        return "folder_listings"

    def schema(self) -> str:
        return _LISTING_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        watch_options = WatchOptions(
            **{name: int(self.options[name]) for name in vars(WatchOptions())}
        )
        return _ListingReader(
            self.options["uri"], self.options["recursive"] == "1", watch_options
        )


@dataclass
class _ListingPartition(InputPartition):
    number: int
    previous_poll_us: int


@dataclass
class _ListingReader(DataSourceStreamReader):
    uri: str
    recursive: bool
    how: WatchOptions

    def initialOffset(self) -> dict:
        return {"polled_us": 0}

    def latestOffset(self) -> dict:
        return {"polled_us": time.time_ns() // 1000}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            _ListingPartition(index, start["polled_us"])
            for index in range(self.how.listing_tasks)
        ]

    def read(self, partition: _ListingPartition) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(self.uri)
        settle_cutoff_us = time.time_ns() // 1000 - self.how.settle_ms * 1000

        def to_row(entry: fs.FileInfo) -> tuple:
            rel_path = posixpath.relpath(entry.path, root)
            modified_us = (entry.mtime_ns or 0) // 1000
            is_settled = modified_us <= settle_cutoff_us or not (
                entry.is_file and self.how.settle_ms
            )
            group = zlib.crc32(rel_path.encode()) % self.how.name_groups
            return (
                group,
                rel_path,
                not entry.is_file,
                max(modified_us, partition.previous_poll_us),
                is_settled,
            )

        def is_in_partition(name: str) -> bool:
            return (
                zlib.crc32(name.encode()) % self.how.listing_tasks == partition.number
            )

        # Emit a sentinel row (empty path) per group, so its state updates even if all its entries were deleted.
        groups = range(partition.number, self.how.name_groups, self.how.listing_tasks)
        sentinel_rows = ((group, "", False, 0, False) for group in groups)
        entries = self._with_descendants(
            file_system, children(file_system, root, is_in_partition)
        )
        for rows in iter_chunks(chain(sentinel_rows, map(to_row, entries))):
            yield pa.record_batch(
                list(zip(*rows)),
                names=[field.split()[0] for field in _LISTING_SCHEMA.split(",")],
            )

    def _with_descendants(
        self, file_system: fs.FileSystem, entries: Iterable[fs.FileInfo]
    ) -> Iterator[fs.FileInfo]:
        for entry in entries:
            yield entry
            if self.recursive and not entry.is_file:
                with suppress(FileNotFoundError):
                    yield from self._with_descendants(
                        file_system, children(file_system, entry.path)
                    )
