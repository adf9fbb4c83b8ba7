"""Streaming jobs whose micro-batches are ordinary DataFrame programs.

Spark's keyed state assigns each key to one task and only supports its built-in watermark. The jobs
built on this module must follow source-provided watermarks exactly, or handle heavily skewed keys.
So each micro-batch runs the batch operators over its new rows plus the pending rows from earlier
batches, and saves the rows that are still pending for the next one.

Spark retries a failed batch with the same input. Every write is tagged with its batch ID and skipped
if it has already happened, which makes the jobs exactly-once.
"""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from driftline.functions.numbers import LONG_MAX, LONG_MIN
from driftline.functions.times import MAX_TIMESTAMP_US, timestamp_literal
from driftline.storage.folders import Folder, run_concurrently
from driftline.storage.scratch import materialize, scratch_scope
from driftline.storage.tables import AppendTable, KeyedTable, empty_table
from driftline.streaming.clock import ArrivalStats, ArrivalClock, file_identity
from driftline.streaming.job import Source, StreamJob, force_state_commit
from driftline.streaming.waiting import PendingRowBuffer

log = logging.getLogger(__name__)

# Side output for rows whose arrival time is earlier than the job's clock.
OUT_OF_ORDER = "out_of_order"

_INPUT_COLUMN = "_input"
_FILE_COLUMN = "_file"
_ARRIVAL_COLUMN = "_arrival_us"
# The name of an extra input that emits the wall-clock time once per batch.
_HEARTBEAT = "_heartbeat"
# Written first. Records which inputs had unread files, so a retried batch buffers the same rows.
_LAGGING_FILE = "_lagging.json"
# Written last, so it serves as the commit marker for a batch's state.
_METADATA_FILE = "_memo.json"
# Written before the final batch, so that no streaming batch can reuse its ID.
_END_OF_INPUT_FILE = "_end_of_input.json"


class MicroBatch:
    """The inputs, state and outputs of one `IncrementalJob` step.

    `batch[name]` returns an input's new rows. State is carried between batches in four ways: small
    JSON values in `memo`, frequently changing rows via `keep`, rows buffered until a due time via
    `wait`, and one row per key via `upsert`. Writes are deferred and run concurrently once the step
    has declared them all.
    """

    def __init__(
        self, job: IncrementalJob, batch_id: int, rows: DataFrame, is_final: bool
    ):
        self.number = batch_id
        self.is_final = is_final
        self.is_empty = False
        # Rows arriving at or after this time are buffered for a later batch.
        self.released_before_us = MAX_TIMESTAMP_US
        self._job = job
        self._rows = rows
        self._writes: list[Callable[[], object]] = []
        self._before = job.saved_batch(batch_id - 1)
        self._after = job.saved_batch(batch_id).create()
        self._is_first = batch_id <= 1 and not (self._before / _METADATA_FILE).exists()
        self.memo: dict = (
            {} if self._is_first else self._before.read_json(_METADATA_FILE)
        )
        if not self._is_first and "clock" not in self.memo:
            raise ValueError(
                f"the state at {job.state_folder.path} is from version 0.1 and has to be built anew"
            )
        self._clock = ArrivalClock(**self.memo.get("clock", {}))
        self._waiting: dict[str, PendingRowBuffer] = {}

    def __getitem__(self, name: str) -> DataFrame:
        columns = StructType.fromDDL(self._job.inputs[name].schema).names
        return self._rows.filter(F.col(_INPUT_COLUMN) == name).select(*columns)

    @property
    def clock(self) -> Column:
        """The time before which no more rows will arrive; the maximum timestamp in the final batch."""
        return timestamp_literal(self.clock_us)

    @property
    def clock_us(self) -> int | None:
        return MAX_TIMESTAMP_US if self.is_final else self._clock.now_us

    def with_kept(self, name: str, rows: DataFrame) -> DataFrame:
        """Union `rows` with the previous batch's state `name`, which must have the same schema."""
        return (
            rows
            if self._is_first
            else rows.unionByName((self._before / name).read(rows.schema))
        )

    def keep(self, name: str, rows: DataFrame, *, past_the_end: bool = False) -> None:
        """Save rows as state for the next batch. Rows that are not saved again are dropped.

        The final batch saves nothing unless `past_the_end` is set, for jobs whose result is their state.
        """
        if past_the_end or not self.is_final:
            self._writes.append(partial(self._after.publish, name, rows))

    def with_waiting(
        self, name: str, rows: DataFrame, cutoff: int | None = LONG_MAX
    ) -> DataFrame:
        """Union `rows` with the rows in buffer `name` that are due by `cutoff`. The schemas must match."""
        buffer = self._waiting_rows(name)
        return (
            rows.union(buffer.read(rows.schema, cutoff))
            if buffer.parts and cutoff is not None
            else rows
        )

    def wait(
        self,
        name: str,
        rows: DataFrame,
        due_time: Column,
        cutoff: int | None,
        *,
        past_the_end: bool = False,
    ) -> None:
        """Evict the buffered rows that are due by `cutoff`, and buffer those of `rows` that are due later.

        `due_time` must be a non-null integer. A `cutoff` of None means nothing is due yet.
        """
        buffer = self._waiting_rows(name)
        if cutoff is not None:
            buffer.release(cutoff)
            rows = rows.filter(due_time > cutoff)
        if (
            cutoff != LONG_MAX
            and (past_the_end or not self.is_final)
            and not self._is_idle(rows)
        ):
            self._writes.append(buffer.add(self.number, rows, due_time))

    def when_due(
        self, name: str, rows: DataFrame, due_time: Column, cutoff: int | None
    ) -> DataFrame:
        """Return the new and buffered rows that are due by `cutoff`, and buffer the rest."""
        due_df = self.with_waiting(name, rows.filter(due_time <= F.lit(cutoff)), cutoff)
        self.wait(name, rows, due_time, cutoff)
        return due_df

    def lookup(self, table: KeyedTable, keys_df: DataFrame) -> DataFrame:
        """Return the table's rows for the keys in `keys_df`, as of the start of this batch."""
        return table.lookup(keys_df, before_batch=self.number)

    def upsert(
        self,
        table: KeyedTable,
        rows: DataFrame,
        delete: DataFrame | None = None,
        *,
        distinct: bool = False,
    ) -> None:
        """Queue upserts and deletes for a keyed output or state table."""
        changed_df = (
            rows
            if delete is None
            else rows.select(*table.keys).union(delete.select(*table.keys))
        )
        if not self._is_idle(changed_df):
            self._writes.append(
                partial(
                    table.upsert, rows, self.number, delete=delete, distinct=distinct
                )
            )

    def emit(self, name: str, rows: DataFrame) -> None:
        """Append rows to the named output."""
        table = self._job.written(name)
        if self._is_idle(rows):
            table.declare(rows.schema)
        else:
            self._writes.append(partial(table.append, rows, self.number))

    def set_aside(self, name: str, rows: DataFrame, reason: Column) -> DataFrame:
        """Route new rows with a non-null rejection `reason` to side output `name`, and return the rest."""
        if self.is_empty and not self._is_first:
            return rows
        flagged_df = materialize(rows.withColumn("reason", reason))
        self.emit(name, flagged_df.filter(F.col("reason").isNotNull()))
        return flagged_df.filter(F.col("reason").isNull()).drop("reason")

    def advance_clock(self) -> None:
        """Advance the clock as far as all inputs allow, and buffer the rows that are ahead of it."""
        job, clock = self._job, self._clock
        file_stats = (
            self._rows.groupBy(_INPUT_COLUMN, _FILE_COLUMN)
            .agg(F.min(_ARRIVAL_COLUMN), F.max(_ARRIVAL_COLUMN))
            .collect()
        )
        arrivals = [
            ArrivalStats(*row) for row in file_stats if row[_INPUT_COLUMN] != _HEARTBEAT
        ]
        ordered_arrivals = [stats for stats in arrivals if stats.latest_us is not None]
        if clock.now_us is not None and any(
            stats.earliest_us < clock.now_us for stats in ordered_arrivals
        ):
            self._report_disorder()
        clock.take(ordered_arrivals)

        limit_us = min(
            [
                job.complete_before_us(self),
                *map(clock.reached_by, self._lagging_inputs()),
            ]
        )
        # Only use the wall clock when there is no input; otherwise it could skip ahead of a backlog.
        wall_clock_us = file_stats[0][-1] if file_stats and not arrivals else None
        clock.advance(
            job.ordered_inputs, job.hold_back_ms * 1000, wall_clock_us, limit_us
        )
        if not self.is_final:
            self.released_before_us = (
                clock.now_us
                if job.hold_back_ms and clock.now_us is not None
                else limit_us
            )

        has_buffered_rows = bool(self._waiting_rows("held_back").parts)
        should_buffer = self.released_before_us < MAX_TIMESTAMP_US
        self.is_empty = not arrivals
        if has_buffered_rows or should_buffer:
            cutoff = self.released_before_us - 1 if should_buffer else LONG_MAX
            input_df = self._rows.filter(F.col(_INPUT_COLUMN) != _HEARTBEAT).drop(
                _FILE_COLUMN
            )
            self._rows = self.when_due(
                "held_back",
                input_df,
                F.coalesce(_ARRIVAL_COLUMN, F.lit(LONG_MIN)),
                cutoff,
            )
            self.is_empty = self._rows.isEmpty()

    def commit(self) -> None:
        """Run the queued writes, mark the batch as committed and clean up obsolete state."""
        run_concurrently(self._job.spark, self._writes)
        self.memo["clock"] = asdict(self._clock)
        self.memo.setdefault("waiting", {}).update(
            {name: buffer.parts for name, buffer in self._waiting.items()}
        )
        self._after.publish_json(_METADATA_FILE, self.memo)
        self._job.saved_batch(self.number - 2).discard()
        for buffer in self._waiting.values():
            buffer.discard_emptied()

    def _waiting_rows(self, name: str) -> PendingRowBuffer:
        if name not in self._waiting:
            self._waiting[name] = self._job.waiting_rows(name, self.memo)
        return self._waiting[name]

    def _lagging_inputs(self) -> list[str]:
        """Return the inputs whose folders contain rows that no batch has read yet."""
        job = self._job
        if self.is_final or not job.followed_folders:
            return []

        def has_unread_rows(name: str) -> bool:
            source_df = job.taken(
                job.inputs[name].read(job.spark, job.followed_folders[name])
            )
            return not self._clock.unread(
                name, source_df, F.unix_micros(job.inputs[name].clock)
            ).isEmpty()

        if not (self._after / _LAGGING_FILE).exists():
            lagging_flags = run_concurrently(
                job.spark,
                (partial(has_unread_rows, name) for name in job.followed_folders),
            )
            self._after.publish_json(
                _LAGGING_FILE, dict(zip(job.followed_folders, lagging_flags))
            )
        return [
            name
            for name, is_lagging in self._after.read_json(_LAGGING_FILE).items()
            if is_lagging
        ]

    def _report_disorder(self) -> None:
        out_of_order_df = self._rows.filter(F.col(_ARRIVAL_COLUMN) < self._clock.now_us)
        if self._job.fail_on_disorder:
            raise ValueError(
                f"rows of {out_of_order_df.first()[_INPUT_COLUMN]} came behind the job's clock"
            )
        log.warning(
            "rows came behind the job's clock; they are taken now and listed in %s",
            OUT_OF_ORDER,
        )
        self.emit(
            OUT_OF_ORDER,
            out_of_order_df.drop(_FILE_COLUMN, _ARRIVAL_COLUMN).withColumnRenamed(
                _INPUT_COLUMN, "input"
            ),
        )

    def _is_idle(self, output_df: DataFrame) -> bool:
        """Check for a non-final batch with no input or output, to avoid writing empty files."""
        return self.is_empty and not self.is_final and output_df.isEmpty()


@dataclass(kw_only=True)
class IncrementalJob(StreamJob):
    """A job defined by a single `step` that is applied to each micro-batch.

    Each input's files must land in arrival order, though order within a batch does not matter.
    The inputs stay aligned regardless of `files_per_batch`: none advances past another that has
    unread files. If one input's files can land later than another's, set `hold_back_ms` to the
    maximum delay. Rows are then buffered until all inputs have passed them, but for no longer than
    that delay, so an idle input cannot block the job. A row that still arrives behind the clock is
    processed immediately and recorded in `out_of_order`, or fails the job if `fail_on_disorder` is set.

    The job's clock is the latest arrival time. If `wall_clock_lag_ms` is set, it also advances while
    all inputs are idle, trailing the wall clock by that amount, so deadlines expire without new rows.
    The lag must cover the latency between a row's arrival time and its landing in the job's input.
    """

    main_output: ClassVar[str]
    # Whether the job can have pending output that must be flushed at the end of input.
    waits_for_input: ClassVar[bool] = True
    # Inputs that are processed as they arrive and do not affect the clock.
    unordered_inputs: ClassVar[tuple[str, ...]] = ()

    hold_back_ms: int = 0
    wall_clock_lag_ms: int | None = None
    fail_on_disorder: bool = False
    state_buckets: int = 16
    followed_folders: dict[str, str] = field(default_factory=dict, init=False)

    @abstractmethod
    def step(self, batch: MicroBatch) -> None:
        """Declare the batch's outputs and state updates."""

    def taken(self, rows: DataFrame) -> DataFrame:
        """Hook for filtering the ordered inputs before their rows affect the clock."""
        return rows

    def complete_before_us(self, batch: MicroBatch) -> int:
        """Hook for jobs that are notified of how far their inputs are complete. Later rows are buffered."""
        return MAX_TIMESTAMP_US

    @property
    def ordered_inputs(self) -> list[str]:
        return [name for name in self.inputs if name not in self.unordered_inputs]

    @property
    def follows_files(self) -> bool:
        """Whether each batch checks the inputs for unread files."""
        return self.files_per_batch is not None and len(self.ordered_inputs) > 1

    def writer(self, streams: Mapping[str, DataFrame]) -> DataStreamWriter:
        if (self.state_folder / _END_OF_INPUT_FILE).exists():
            raise ValueError(
                f"the job at {self.state_folder.path} was finished and takes no more input"
            )
        merged_df = self._merge(
            {
                **streams,
                **{name: self.taken(streams[name]) for name in self.ordered_inputs},
            }
        )
        if self.wall_clock_lag_ms is not None:
            merged_df = merged_df.unionByName(
                self._heartbeats(), allowMissingColumns=True
            )
        # Batch 0 is reserved for initial state prepared before the stream starts.
        return merged_df.writeStream.foreachBatch(
            lambda rows, batch_id: self._run(rows, batch_id + 1, is_final=False)
        )

    def finish(self) -> Self:
        if self.query is not None and self.query.isActive:
            raise ValueError("stop the job before finishing it")
        last_batch_id = _last_committed_batch(self.state_folder)
        if (self.checkpoint / "offsets" / str(last_batch_id)).exists():
            raise ValueError(
                "the job was stopped inside a batch; let it catch up first"
            )
        self.state_folder.publish_json(_END_OF_INPUT_FILE, {"batch": last_batch_id + 1})
        self._run(
            self._no_rows(),
            self.state_folder.read_json(_END_OF_INPUT_FILE)["batch"],
            is_final=True,
        )
        return self

    def result(self) -> DataFrame:
        return self.written(self.main_output).read()

    def written(self, name: str) -> AppendTable:
        """Return the named output table that `MicroBatch.emit` appends to."""
        return AppendTable(self.output_folder / name)

    def kept(self, name: str, schema: str) -> DataFrame:
        """Read the state that the last committed batch saved under `name`."""
        return (self.saved_batch(_last_committed_batch(self.state_folder)) / name).read(
            schema
        )

    def waiting(self, name: str, schema: str) -> DataFrame:
        """Read the pending rows in buffer `name` as of the last committed batch."""
        return self.waiting_rows(name, self.saved_memo()).read(
            StructType.fromDDL(schema)
        )

    def waiting_rows(self, name: str, metadata: dict) -> PendingRowBuffer:
        return PendingRowBuffer(
            self.state_folder / "waiting" / name,
            metadata.get("waiting", {}).get(name, ()),
        )

    def state_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a state table with one row per key."""
        return KeyedTable(
            self.state_folder / name, schema, keys, precedence, self.state_buckets
        )

    def saved_memo(self) -> dict:
        """Read the metadata of the last committed batch."""
        return _read_batch_metadata(self.state_folder)

    def saved_batch(self, batch_id: int) -> Folder:
        """Return the folder that stores a batch's state and metadata."""
        return self.state_folder / "batches" / str(batch_id)

    def opening_batch(self) -> MicroBatch:
        """Create an empty batch whose state, once committed, becomes the job's initial state."""
        if self.checkpoint.exists():
            raise ValueError(f"a job has already run at {self.state_folder.path}")
        return MicroBatch(self, 0, self._no_rows(), is_final=False)

    def _open(self, name: str, source: Source) -> DataFrame:
        stream = super()._open(name, source)
        if not (
            self.follows_files
            and isinstance(source, str)
            and name in self.ordered_inputs
        ):
            self.followed_folders.pop(name, None)
            return stream
        self.followed_folders[name] = source
        return stream.withColumn(_FILE_COLUMN, file_identity())

    def _run(self, rows: DataFrame, batch_id: int, is_final: bool) -> None:
        if (self.saved_batch(batch_id) / _METADATA_FILE).exists():
            force_state_commit(rows)
            return
        # Leave the final batch's empty input uncached so the optimizer can prune it from the plans.
        rows = rows if is_final else rows.persist()
        try:
            with scratch_scope():
                batch = MicroBatch(self, batch_id, rows, is_final)
                batch.advance_clock()
                if (
                    self.waits_for_input
                    or batch_id == 1
                    or not (is_final and batch.is_empty)
                ):
                    self.step(batch)
                batch.commit()
        finally:
            rows.unpersist()

    def _merge(self, inputs: Mapping[str, DataFrame]) -> DataFrame:
        def tag_input(name: str) -> DataFrame:
            arrival_time = (
                self.inputs[name].clock
                if name in self.ordered_inputs
                else timestamp_literal(None)
            )
            return inputs[name].withColumns(
                {
                    _INPUT_COLUMN: F.lit(name),
                    _ARRIVAL_COLUMN: F.unix_micros(arrival_time),
                }
            )

        merged_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(tag_input, sorted(inputs)),
        )
        return (
            merged_df
            if _FILE_COLUMN in merged_df.columns
            else merged_df.withColumn(_FILE_COLUMN, F.lit(None).cast("bigint"))
        )

    def _heartbeats(self) -> DataFrame:
        """Stream one heartbeat row per batch. Spark logs the batch timestamp, so retries see the same value."""
        rate_df = self.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        lagged_time_us = (
            F.unix_micros(F.current_timestamp()) - self.wall_clock_lag_ms * 1000
        )
        return rate_df.select(
            F.lit(_HEARTBEAT).alias(_INPUT_COLUMN),
            lagged_time_us.alias(_ARRIVAL_COLUMN),
        )

    def _no_rows(self) -> DataFrame:
        return self._merge(
            {
                name: empty_table(self.spark, feed.schema)
                for name, feed in self.inputs.items()
            }
        )


def list_obsolete_state(state_folder: Folder) -> list[Folder]:
    """List the state folders that a job will never read again.

    Each run cleans up the folders it wrote. Those from earlier runs are only listed, for their owner to delete.
    """
    last_batch_id = _last_committed_batch(state_folder)
    metadata = _read_batch_metadata(state_folder)
    folders = [
        state_folder / "batches" / name
        for name in (state_folder / "batches").names()
        if int(name) < last_batch_id - 1
    ]
    for name, segments in metadata.get("waiting", {}).items():
        folders += PendingRowBuffer(
            state_folder / "waiting" / name, segments
        ).superseded(last_batch_id)
    for name in state_folder.published_names():
        if KeyedTable.is_at(state_folder / name):
            folders += KeyedTable.open(
                state_folder.spark, (state_folder / name).path
            ).superseded()
    return folders


def _last_committed_batch(state_folder: Folder) -> int:
    batch_ids = sorted(map(int, (state_folder / "batches").names()), reverse=True)
    return next(
        (
            n
            for n in batch_ids
            if (state_folder / "batches" / str(n) / _METADATA_FILE).exists()
        ),
        0,
    )


def _read_batch_metadata(state_folder: Folder) -> dict:
    folder = state_folder / "batches" / str(_last_committed_batch(state_folder))
    return (
        folder.read_json(_METADATA_FILE) if (folder / _METADATA_FILE).exists() else {}
    )
