"""Run a state machine over the ordered rows of each key, with skew handling for hot keys.

Spark shuffles and sorts the rows; a task streams them through the machine one Arrow batch at a
time, so no key has to fit into memory.

The slices of a hot key run speculatively in parallel (see Mytkowicz et al., "Data-Parallel
Finite-State Machines", ASPLOS 2014, for why this converges). A slice's start state is predicted by
running a fresh machine over the rows just before it. If the previous slice actually ends in a
different state, the slice is rerun from that state. If this doesn't converge quickly, tasks
propagate the state through increasingly wide spans of slices, and finally through the rest of the
key. The result is identical to a single sequential pass. A machine whose state depends only on
recent rows reads the hot rows little more than once, and no machine reads them more than five
times, regardless of the number of slices.
"""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from driftline.operators.batches import group_starts, python_values
from driftline.operators.latest import latest_per_key
from driftline.operators.partitions import partition_count
from driftline.operators.timeline import SLICE, Timeline
from driftline.storage.scratch import materialize

# Set only on seed rows, which hold a slice's start state and sort before its data rows.
_SAVED_STATE = "_saved"
# Also set when a slice continues from the previous one: the end state it reached from `_SAVED_STATE`.
_KNOWN_END = "_known_end"

# Row kinds in a slice's trace: output of `run`, output of `finish`, or its start and end states.
_RUN, _FINISH, _STATES = range(3)
_TRACE_SCHEMA = f"{SLICE} int, _kind int, _began string, _ended string"

# Slices must be long enough for the state to converge, so they are larger than for window functions.
_COARSENING_FACTOR = 8
# This many slices fill about two shuffle partitions, which a single task can handle.
_FEW_SLICES_THRESHOLD = 32
_MIN_TASK_ROWS = 20_000
_OUTPUT_BATCH_ROWS = 10_000


class StateMachine(Protocol):
    """A state machine for one key, constructed from the result of `save` or from None."""

    def run(self, rows: Iterable[tuple]) -> Iterable[tuple]:
        """Consume the key's next chunk of rows in full and return the output rows."""

    def finish(self) -> Iterable[tuple]:
        """Return the few remaining output rows after the key's last input row."""

    def save(self) -> Any:
        """Return the state as a small JSON value. Equal states must produce equal values."""


def fold_in_order(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    inputs: Sequence[str],
    machine: Callable[[Any], StateMachine],
    output: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Run one state machine per key over the `inputs` columns; return the keys and `output` columns.

    `order` must have no ties between distinct rows. `initial` optionally provides a start state
    per key, as a JSON string in its `saved` column.
    """
    timeline = Timeline.of(rows, keys, order, coarseness=_COARSENING_FACTOR)
    key_fields = [StructField(name, rows.schema[name].dataType) for name in keys]
    runner = _PartitionRunner(
        keys,
        inputs,
        machine,
        StructType(key_fields + StructType.fromDDL(output).fields),
    )

    null_state_cols = (
        F.lit(None).cast("string").alias(name) for name in (_SAVED_STATE, _KNOWN_END)
    )
    rows = rows.select(*dict.fromkeys([*keys, *order, *inputs]), *null_state_cols)
    if initial is not None:
        rows = rows.unionByName(
            initial.select(*keys, F.col("saved").alias(_SAVED_STATE)),
            allowMissingColumns=True,
        )
    # Sizing by bytes would give a modest input too few tasks, given Python's per-row cost.
    n_tasks = min(
        2 + int(timeline.estimated_rows / _MIN_TASK_ROWS),
        partition_count(rows.sparkSession),
    )
    cold_rows = (
        rows.where(~timeline.is_cut)
        .withColumn(SLICE, F.lit(0))
        .repartition(n_tasks, *keys)
    )
    cold_output = _map_sorted_partitions(
        cold_rows, timeline, runner.whole_keys, runner.schema
    )
    if not timeline.cuts:
        return cold_output
    return cold_output.union(
        _fold_slices(timeline.sliced(rows.where(timeline.is_cut)), timeline, runner)
    )


def _fold_slices(
    hot_rows: DataFrame, timeline: Timeline, runner: _PartitionRunner
) -> DataFrame:
    """Return the output for hot keys, rerunning slices until each has the correct start state.

    There is one state row per slice, so all work on state rows is bounded by the number of cut points.
    """
    keys = timeline.keys
    n_slices = len(timeline.cuts) + 1
    n_tasks = min(n_slices, partition_count(hot_rows.sparkSession))
    trace_schema = StructType(
        runner.schema.fields + StructType.fromDDL(_TRACE_SCHEMA).fields
    )
    kind, pass_traces = F.col("_kind"), []

    def run_slices(rows: DataFrame, span_width: int = 1) -> DataFrame:
        partition_id = F.pmod(
            F.hash(*keys) + F.floor(F.col(SLICE) / span_width), F.lit(n_tasks)
        ).cast("int")
        return _map_sorted_partitions(
            rows.repartitionById(n_tasks, partition_id),
            timeline,
            runner.slices,
            trace_schema,
        )

    def run_pass(rows: DataFrame, seeds: DataFrame, span_width: int = 1) -> DataFrame:
        trace = materialize(
            run_slices(rows.unionByName(seeds, allowMissingColumns=True), span_width)
        )
        pass_traces.append(trace.withColumn("_pass", F.lit(len(pass_traces))))
        return (
            pass_traces[-1]
            .where(kind == _STATES)
            .select(*keys, SLICE, "_pass", "_began", "_ended")
        )

    lead_in_states = run_slices(hot_rows.where(timeline.is_lead_in)).where(
        kind == _STATES
    )
    predicted_seeds = lead_in_states.select(
        *keys, (F.col(SLICE) + 1).alias(SLICE), F.col("_ended").alias(_SAVED_STATE)
    )
    start_states = materialize(
        _predict_start_states(run_pass(hot_rows, predicted_seeds), keys)
    )
    n_stale = start_states.where(_is_stale()).count()
    for span_width in _plan_span_widths(n_slices, n_stale):
        seeds = _build_span_seeds(start_states, keys, span_width)
        states = run_pass(
            _filter_to_slices(seeds, hot_rows, [*keys, SLICE]), seeds, span_width
        ).unionByName(start_states.drop(_SAVED_STATE))
        start_states = materialize(
            _predict_start_states(
                latest_per_key(states.repartition(*keys), [*keys, SLICE], ["_pass"]),
                keys,
            )
        )
        if span_width == n_slices or start_states.where(_is_stale()).isEmpty():
            break

    is_last_slice = F.col(SLICE) == F.max(SLICE).over(Window.partitionBy(*keys))
    output_kinds = F.when(is_last_slice, F.lit([_RUN, _FINISH])).otherwise(
        F.lit([_RUN])
    )
    final_slices = start_states.withColumn("_kinds", output_kinds).withColumn(
        "_kind", F.explode("_kinds")
    )
    output = _filter_to_slices(
        final_slices,
        reduce(DataFrame.union, pass_traces),
        [*keys, SLICE, "_pass", "_kind"],
    )
    return output.select(*runner.schema.names)


def _plan_span_widths(n_slices: int, n_stale: int) -> list[int]:
    """Return the span width, in slices, for each potential rerun pass. The last guarantees convergence."""
    if not n_stale:
        return []
    initial_widths = [1] if 2 * n_stale <= n_slices else []
    # The first of these passes lets a slow machine converge within a span; the second corrects the span's start.
    intermediate_widths = (
        [math.isqrt(n_slices)] * 2 if n_slices > _FEW_SLICES_THRESHOLD else []
    )
    return [*initial_widths, *intermediate_widths, n_slices]


def _build_span_seeds(
    start_states: DataFrame, keys: Sequence[str], span_width: int
) -> DataFrame:
    """Build seed rows for the first stale slice of each span and every later slice in that span."""
    span_window = Window.partitionBy(*keys, F.floor(F.col(SLICE) / span_width))
    with_first_stale = start_states.withColumn(
        "_first_stale", F.min(F.when(_is_stale(), F.col(SLICE))).over(span_window)
    )
    is_continuation = F.col(SLICE) > F.col("_first_stale")
    return with_first_stale.where(F.col(SLICE) >= F.col("_first_stale")).select(
        *keys,
        SLICE,
        F.when(is_continuation, F.col("_began"))
        .otherwise(F.col(_SAVED_STATE))
        .alias(_SAVED_STATE),
        F.when(is_continuation, F.col("_ended")).alias(_KNOWN_END),
    )


def _filter_to_slices(
    slices: DataFrame, rows: DataFrame, join_cols: Sequence[str]
) -> DataFrame:
    """Keep the rows that match `slices` on `join_cols`, using a null-safe semi join."""
    join_key = F.struct(*join_cols).alias("_place")
    return (
        rows.select("*", join_key)
        .join(F.broadcast(slices.select(join_key)), "_place", "left_semi")
        .drop("_place")
    )


def _is_stale() -> Column:
    return F.col(_SAVED_STATE) != F.col("_began")


def _predict_start_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each slice's expected start state, based on earlier slices. It is null for a key's first slice.

    A slice that left its state unchanged probably does so for any state, so the prediction skips it.
    """
    key_window = Window.partitionBy(*keys).orderBy(SLICE)
    flagged = states.withColumn("_is_first", F.lag(SLICE).over(key_window).isNull())
    changed_state = F.when(
        F.col("_is_first") | (F.col("_ended") != F.col("_began")), F.col("_ended")
    )
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    return flagged.withColumn(
        _SAVED_STATE, F.last(changed_state, ignorenulls=True).over(preceding_window)
    ).drop("_is_first")


def _map_sorted_partitions(
    rows: DataFrame,
    timeline: Timeline,
    process_batches: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = process_batches(batches)
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    sorted_rows = rows.sortWithinPartitions(
        *timeline.keys, SLICE, F.isnull(_SAVED_STATE), *timeline.forwards
    )
    return sorted_rows.mapInArrow(run_partition, schema)


@dataclass(frozen=True)
class _PartitionRunner:
    """Executor-side runner for a partition sorted by key, slice and order columns."""

    keys: Sequence[str]
    inputs: Sequence[str]
    machine: Callable[[Any], StateMachine]
    schema: StructType

    def whole_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the output rows for keys that aren't split into slices."""
        for (key, _), chunks in groupby(self._pieces(batches), key=itemgetter(0)):
            machine = self.machine(None)
            for _, saved_state, _, rows in chunks:
                if saved_state is not None:
                    machine = self.machine(json.loads(saved_state))
                yield from (key + row for row in machine.run(rows))
            yield from (key + row for row in machine.finish())

    def slices(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each slice's output and states with the trace columns, treating it as its key's last slice.

        A slice is skipped if its start state is unchanged from an earlier pass.
        """
        null_output = (None,) * (len(self.schema) - len(self.keys))
        end_state = None
        for (key, slice_no), chunks in groupby(
            self._pieces(batches), key=itemgetter(0)
        ):
            _, start_state, known_end_state, first_rows = next(chunks)
            if known_end_state is not None:
                if start_state == end_state:
                    end_state = known_end_state
                    continue
                start_state = end_state
            machine = self.machine(start_state and json.loads(start_state))
            start_state = start_state or json.dumps(machine.save())
            for rows in chain([first_rows], map(itemgetter(-1), chunks)):
                yield from (
                    (*key, *row, slice_no, _RUN, None, None)
                    for row in machine.run(rows)
                )
            end_state = json.dumps(machine.save())
            yield *key, *null_output, slice_no, _STATES, start_state, end_state
            yield from (
                (*key, *row, slice_no, _FINISH, None, None) for row in machine.finish()
            )

    def _pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield one chunk per batch and slice: `(key, slice)`, the two seed states (or None) and the rows."""
        for batch in batches:
            offsets = group_starts(batch, [*self.keys, SLICE])
            lengths = np.diff(offsets, append=batch.num_rows).tolist()
            first_rows = batch.select(
                [*self.keys, SLICE, _SAVED_STATE, _KNOWN_END]
            ).take(offsets)
            data = batch.select(list(self.inputs)).filter(batch[_SAVED_STATE].is_null())
            rows = zip(*map(python_values, data.columns))
            for *key, slice_no, saved_state, known_end_state, length in zip(
                *map(python_values, first_rows.columns), lengths
            ):
                chunk_rows = islice(rows, length - (saved_state is not None))
                yield (tuple(key), slice_no), saved_state, known_end_state, chunk_rows
                deque(chunk_rows, maxlen=0)
