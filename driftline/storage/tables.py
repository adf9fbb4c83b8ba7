"""Parquet tables with idempotent writes, for jobs that may replay a batch after a failure."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftline.operators.latest import latest_per_key
from driftline.operators.skew_join import join_per_key
from driftline.storage.folders import Folder
from driftline.storage.scratch import materialize

_DEFINITION_FILE = "_table.json"
_BUCKET_COLUMN = "key_bucket"

# Estimated cost of opening a directory, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 4 * 2**20


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer prune downstream operations."""
    fields = StructType.fromDDL(schema).fields
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))
        .limit(0)
    )


def write_table(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a new Parquet table, to scratch space unless a path is given, and read it back."""
    if path is None:
        return materialize(rows)
    rows.write.parquet(path)
    return Folder(rows.sparkSession, path).read(rows.schema)


@dataclass(frozen=True)
class AppendTable:
    """Append-only Parquet table, partitioned by batch, that writes each batch exactly once."""

    folder: Folder

    def declare(self, schema: StructType) -> None:
        """Create the table, so that it can be read before it has any rows."""
        self.folder.publish_json(_DEFINITION_FILE, {"columns": schema.jsonValue()})

    def append(self, rows: DataFrame, batch_no: int) -> bool:
        """Append the batch unless it already exists. Return whether it was written."""
        self.declare(rows.schema)
        return self.folder.publish(f"batch={batch_no}", rows)

    def next_batch_no(self) -> int:
        """Return the next batch number, for writers that don't track their own."""
        batch_numbers = (
            int(name.rpartition("=")[2])
            for name in self.folder.names()
            if "batch=" in name
        )
        return max(batch_numbers, default=-1) + 1

    def read(self) -> DataFrame:
        """Read all committed batches."""
        schema = StructType.fromJson(self.folder.read_json(_DEFINITION_FILE)["columns"])
        batch_paths = [
            (self.folder / name).path for name in self.folder.published_names()
        ]
        return self.folder.spark.read.schema(schema).parquet(*batch_paths)


class _TableSegment(NamedTuple):
    """Subdirectory of a keyed table: the `changes` from one upsert, or a `snapshot` as of that upsert."""

    batch_no: int
    serial: int
    kind: str

    @classmethod
    def parse(cls, name: str) -> _TableSegment:
        batch_no, serial, kind = name.split("-")
        return cls(int(batch_no), int(serial), kind)

    @property
    def name(self) -> str:
        return f"{self.batch_no:010d}-{self.serial:06d}-{self.kind}"


@dataclass(frozen=True)
class KeyedTable:
    """Merge-on-read table with one current row per key, stored as a Parquet snapshot plus later changes.

    An upsert writes only its input rows, regardless of table size. For each key, the row with the
    highest `precedence` values is current, with ties going to the latest write. Rows are hashed into
    `n_buckets` by the first key column, so a lookup reads only the buckets for its keys. The bucket
    count is fixed by the first write. The table supports one writer at a time and any number of
    concurrent readers.
    """

    folder: Folder
    schema: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    n_buckets: int = 1
    compact_every: int = 24

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open the existing table at `path`."""
        folder = Folder(spark, path)
        return cls(folder, **folder.read_json(_DEFINITION_FILE))

    @staticmethod
    def is_at(folder: Folder) -> bool:
        return (folder / _DEFINITION_FILE).exists() and "keys" in folder.read_json(
            _DEFINITION_FILE
        )

    def upsert(
        self,
        rows: DataFrame,
        batch_no: int | None = None,
        *,
        delete: DataFrame | None = None,
        distinct: bool = False,
    ) -> bool:
        """Upsert `rows` and delete the keys in `delete`.

        Duplicate keys are allowed only if the precedence columns break the tie. Set `distinct` when
        keys are known to be unique, which avoids a shuffle. Streaming jobs pass their batch number so
        that replayed batches are skipped. Return whether the batch was written.
        """
        if delete is not None and self.precedence:
            raise ValueError("a table with precedence columns takes no deletions")
        last = max(self._parts(), default=None)
        if batch_no is None:
            segment = (
                _TableSegment(last.batch_no, last.serial + 1, "changes")
                if last
                else _TableSegment(0, 1, "changes")
            )
        else:
            segment = _TableSegment(batch_no, 0, "changes")
            if last and last >= segment:
                return False
        changes_df = self._stamp(rows, segment)
        if is_shuffled := bool(self.precedence) and not distinct:
            changes_df = latest_per_key(changes_df, self.keys, self.precedence)
        if delete is not None:
            tombstones_df = delete.select(
                *self.keys,
                F.lit(segment.name).alias("_part"),
                F.lit(True).alias("_deleted"),
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        definition = {
            name: getattr(self, name)
            for name in ("schema", "keys", "precedence", "n_buckets")
        }
        self.folder.publish_json(_DEFINITION_FILE, definition)
        if not self._publish(segment, changes_df, is_shuffled):
            # This only committed a failed attempt's segment. Outside a stream it held different rows, so retry.
            return batch_no is None and self.upsert(
                rows, delete=delete, distinct=distinct
            )
        if self._is_worth_compacting():
            self.compact()
        return True

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current rows, or the table as it was before `before_batch` was written.

        Only keys that changed after the oldest live segment are merged; its other rows pass through.
        """
        segments = self._live_parts(before_batch)
        if len(segments) < 2:
            return _drop_tombstones(self._stored(segments))
        join_key = F.struct(*self.keys)
        base_df, changes_df = (
            self._stored(subset).withColumn("_key", join_key)
            for subset in (segments[:1], segments[1:])
        )
        changed_keys_df = changes_df.select("_key")
        if self.precedence:
            changes_df = changes_df.unionByName(
                base_df.join(changed_keys_df, "_key", "left_semi")
            )
        merged_df = self._latest(changes_df.drop("_key"))
        return _drop_tombstones(
            merged_df.unionByName(
                base_df.join(changed_keys_df, "_key", "left_anti").drop("_key")
            )
        )

    def find(self, values: Sequence) -> DataFrame:
        """Return the current rows whose first key column is in `values`, which should be a short list."""
        spark = self.folder.spark
        first_key = StructType.fromDDL(self.schema)[self.keys[0]]
        # List segments first, so that the bucket count is correct even if the table was just created.
        segments = self._live_parts()
        key_literals = [F.lit(value).cast(first_key.dataType) for value in values]
        buckets = (
            spark.range(1, numPartitions=1)
            .select(F.array(*map(self._bucket_of, key_literals)))
            .first()[0]
        )
        stored_df = self._stored(segments, set(buckets))
        return _drop_tombstones(
            self._latest(stored_df.filter(F.col(first_key.name).isin(key_literals)))
        )

    def lookup(
        self, lookup_df: DataFrame, before_batch: int | None = None
    ) -> DataFrame:
        """Like `read`, but return only rows matching `lookup_df`, which holds a prefix of the key columns."""
        if not (segments := self._live_parts(before_batch)):
            return empty_table(self.folder.spark, self.schema)
        # Materializing gives Spark the size of the keys, so it can choose a broadcast or shuffle join.
        keys_df = materialize(lookup_df.distinct())
        stored_df = self._stored(segments, self._buckets_of_few(keys_df))
        # Only a join on a partial key can be skewed.
        join_fn = (
            DataFrame.join if len(keys_df.columns) == len(self.keys) else join_per_key
        )
        matched_df = join_fn(stored_df, keys_df, keys_df.columns, "left_semi").select(
            *stored_df.columns
        )
        return _drop_tombstones(
            self._latest(matched_df) if len(segments) > 1 else matched_df
        )

    def compact(self) -> None:
        """Merge the changes into a new snapshot, retaining the previous generation for active readers."""
        live_segments = self._live_parts()
        if len(live_segments) < 2:
            return
        snapshot = live_segments[-1]._replace(kind="snapshot")
        self._publish(snapshot, self._stamp(self.read(), snapshot))
        for folder in self.superseded():
            folder.discard()

    def superseded(self) -> list[Folder]:
        """Return the segment directories that neither the current nor the previous generation needs."""
        segments = self._parts()
        snapshots = [segment for segment in segments if segment.kind == "snapshot"]
        return [
            self.folder / segment.name
            for segment in segments
            if len(snapshots) > 1 and segment < snapshots[-2]
        ]

    def _is_worth_compacting(self) -> bool:
        """Check if the changes cost at least half as much to read as the snapshot, to bound write amplification."""
        base_dir, *change_dirs = (
            self.folder / segment.name for segment in self._live_parts()
        )
        if not change_dirs or len(change_dirs) % self.compact_every:
            return False
        return (
            2 * sum(folder.n_bytes() + _OPEN_COST_BYTES for folder in change_dirs)
            >= base_dir.n_bytes()
        )

    def _parts(self) -> list[_TableSegment]:
        return sorted(
            _TableSegment.parse(name)
            for name in self.folder.published_names()
            if name[0].isdigit()
        )

    def _live_parts(self, before_batch: int | None = None) -> list[_TableSegment]:
        segments = [
            s
            for s in self._parts()
            if before_batch is None or s.batch_no < before_batch
        ]
        snapshot_indices = [
            index
            for index, segment in enumerate(segments)
            if segment.kind == "snapshot"
        ]
        return segments[max(snapshot_indices, default=0) :]

    def _stamp(self, rows: DataFrame, segment: _TableSegment) -> DataFrame:
        columns = (
            F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(self.schema)
        )
        return rows.select(
            *columns, F.lit(segment.name).alias("_part"), F.lit(False).alias("_deleted")
        )

    def _publish(
        self, segment: _TableSegment, rows: DataFrame, is_shuffled: bool = False
    ) -> bool:
        if self._n_stored_buckets() == 1:
            return self.folder.publish(segment.name, rows, discardable=True)
        bucketed_df = rows.withColumn(
            _BUCKET_COLUMN, self._bucket_of(F.col(self.keys[0]))
        )
        if not is_shuffled:
            # Rebalance to avoid small files: otherwise each task would write a file to every bucket.
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
        sorted_df = bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *self.keys)
        return self.folder.publish(
            segment.name, sorted_df, discardable=True, split_by=_BUCKET_COLUMN
        )

    def _n_stored_buckets(self) -> int:
        table_exists = (self.folder / _DEFINITION_FILE).exists()
        return (
            self.folder.read_json(_DEFINITION_FILE).get("n_buckets", 1)
            if table_exists
            else self.n_buckets
        )

    def _bucket_of(self, first_key: Column) -> Column:
        return F.pmod(F.xxhash64(first_key), F.lit(self._n_stored_buckets()))

    def _buckets_of_few(self, keys_df: DataFrame) -> set[int] | None:
        """Return the buckets for the keys, or None if there are too many keys for bucket pruning to help."""
        max_keys = 4 * (self._n_stored_buckets() - 1)
        if not max_keys:
            return None
        buckets = keys_df.select(self._bucket_of(F.col(self.keys[0]))).take(
            max_keys + 1
        )
        return {row[0] for row in buckets} if len(buckets) <= max_keys else None

    def _stored(
        self, segments: Sequence[_TableSegment], buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the segments with their metadata columns, optionally pruned to the given buckets."""
        folders = [self.folder / segment.name for segment in segments]
        if buckets is not None and self._n_stored_buckets() > 1:
            folders = [
                subdir
                for folder in folders
                for b in buckets
                if (subdir := folder / f"{_BUCKET_COLUMN}={b}").exists()
            ]
        spark = self.folder.spark
        schema = f"{self.schema}, _part string, _deleted boolean"
        if not folders:
            return empty_table(spark, schema)
        return spark.read.schema(schema).parquet(
            *(folder.path for folder in folders), recursiveFileLookup=True
        )

    def _latest(self, stored_df: DataFrame) -> DataFrame:
        return latest_per_key(stored_df, self.keys, [*self.precedence, "_part"])


def _drop_tombstones(stored_df: DataFrame) -> DataFrame:
    return stored_df.filter(~F.col("_deleted")).drop("_part", "_deleted")
