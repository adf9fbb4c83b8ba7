"""Streaming jobs over playback and session events."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.nulls import is_true, all_not_null
from driftline.functions.numbers import LONG_MAX, floor_to_multiple, saturating_add
from driftline.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from driftline.operators.patterns import merge_runs
from driftline.plans.sessions.cogroup import (
    NO_SESSION,
    USER_WINDOW_KEYS,
    WINDOW_MS,
    cogroup,
    cogroup_rows,
    is_playback,
    union_feeds,
    playback_distances,
    rejection_reason,
    attach_playback_to_sessions,
)
from driftline.sources.feeds import (
    FEED_MARKS,
    MAP_EVENTS,
    PLAYBACK_EVENTS,
    index_by_name,
)
from driftline.storage.scratch import materialize
from driftline.storage.tables import KeyedTable
from driftline.streaming.incremental import IncrementalJob, MicroBatch
from driftline.streaming.job import UpsertJob
from driftline.streaming.watermark import Watermark, is_late


@dataclass(kw_only=True)
class _SessionWindowJob(IncrementalJob):
    """Base job for windows over both feeds that close when the source watermark reaches their last millisecond."""

    inputs = index_by_name(PLAYBACK_EVENTS, MAP_EVENTS, FEED_MARKS)

    window_ms: int = WINDOW_MS

    def admit(
        self, batch: MicroBatch, lateness_ms: int = 0
    ) -> tuple[DataFrame, Watermark]:
        """Return the batch's accepted events and watermark. Route invalid or too-late events to `rejected`."""
        watermark = Watermark.in_batch(batch, [PLAYBACK_EVENTS.name, MAP_EVENTS.name])
        events = union_feeds(
            batch[PLAYBACK_EVENTS.name], batch[MAP_EVENTS.name], self.window_ms
        )
        reason = rejection_reason().when(is_late(self.closes_ms(lateness_ms)), "late")
        return (
            batch.set_aside("rejected", watermark.on_arrival(events), reason),
            watermark,
        )

    def closes_ms(self, lateness_ms: int = 0) -> Column:
        return saturating_add(F.col("start_ms"), self.window_ms - 1 + lateness_ms)

    def due_ms(self, lateness_ms: int = 0) -> Column:
        """Like `closes_ms`, but defer the window whose start overflows 64 bits until the end of input."""
        return F.coalesce(self.closes_ms(lateness_ms), F.lit(LONG_MAX))


@dataclass(kw_only=True)
class SessionCogroupJob(_SessionWindowJob):
    """Write each user's window to `windows` once it closes, with one row per session."""

    main_output = "windows"
    event_columns = ("session_id", "event_ms")

    def step(self, batch: MicroBatch) -> None:
        events, watermark = self.admit(batch)
        events = events.select(*USER_WINDOW_KEYS, *self.event_columns)
        closed_window_events = batch.when_due(
            "open_windows", events, self.due_ms(), watermark.complete_ms
        )
        batch.emit("windows", self.summarize(closed_window_events))

    def summarize(self, events: DataFrame) -> DataFrame:
        """Aggregate the events of closed windows into output rows."""
        return cogroup(events)


@dataclass(kw_only=True)
class CogroupFunctionJob(SessionCogroupJob):
    """Apply `function` to each session's cogrouped window once it closes, and write the result to `windows`.

    The function takes the `playback` and `maps` arrays from `cogroup.cogroup_rows`, either of which may be
    empty, and returns a struct with any schema. Use `operators.user_functions` to wrap plain Python functions.
    """

    event_columns = ("session_id", "event_ms", "arrived_at")

    function: Callable[[Column, Column], Column] = playback_distances

    def summarize(self, events: DataFrame) -> DataFrame:
        results = cogroup_rows(events).withColumn(
            "outcome", self.function(F.col("playback"), F.col("maps"))
        )
        return results.select(*USER_WINDOW_KEYS, "session_id", "outcome.*")


@dataclass(kw_only=True)
class LateRefireJob(_SessionWindowJob):
    """Upsert each window's counts when it closes, and again when it receives late events.

    A window's counts stay in state until the watermark is `lateness_ms` past it.
    """

    lateness_ms: int = 5 * MINUTE_MS

    @property
    def table(self) -> KeyedTable:
        schema = (
            "user_id bigint, start_ms bigint, session_id bigint, "
            "n_playback bigint, n_map bigint, n_late bigint"
        )
        return KeyedTable(
            self.output_folder / "windows", schema, [*USER_WINDOW_KEYS, "session_id"]
        )

    def step(self, batch: MicroBatch) -> None:
        events, watermark = self.admit(batch, self.lateness_ms)
        keys = [*USER_WINDOW_KEYS, "session_id"]
        increments = {"n": F.lit(1), "late": is_late(self.closes_ms()), "new": F.lit(1)}
        event_counts = events.select(
            *keys,
            *(value.cast("bigint").alias(name) for name, value in increments.items())
        )
        sums = [F.sum(name).alias(name) for name in increments]
        batch_counts = materialize(event_counts.groupBy(*keys).agg(*sums))
        state_updates = batch_counts.withColumn("new", F.lit(0).cast("bigint"))
        stored_counts = batch.with_waiting("counts", batch_counts.limit(0))
        batch.wait(
            "counts",
            state_updates,
            self.due_ms(self.lateness_ms),
            watermark.complete_ms,
        )

        # Aggregate only the windows that close in this batch or that received late events.
        has_fired = is_true(self.closes_ms() <= watermark.before)
        is_closed = watermark.has_reached(self.closes_ms())
        to_refire = stored_counts.filter(has_fired).join(
            batch_counts.filter(has_fired), list(USER_WINDOW_KEYS), "left_semi"
        )
        to_fire = (
            batch_counts.unionByName(stored_counts.filter(~has_fired))
            .filter(is_closed)
            .unionByName(to_refire)
        )
        totals = materialize(
            attach_playback_to_sessions(
                to_fire.repartition(*USER_WINDOW_KEYS).groupBy(*keys).agg(*sums),
                list(increments),
            )
        )
        totals = totals.fillna(0, [name for name in totals.columns if name not in keys])
        upserts = totals.filter(
            ~has_fired | (F.col("playback_new") + F.col("map_new") > 0)
        ).withColumns(
            {
                "n_playback": F.col("playback_n"),
                "n_map": F.col("map_n"),
                "n_late": F.col("playback_late") + F.col("map_late"),
            }
        )
        late_sessions = upserts.filter(
            has_fired & ~is_playback() & (F.col("map_new") == F.col("map_n"))
        )
        superseded_keys = (
            late_sessions.withColumn("session_id", F.lit(NO_SESSION))
            .select(*keys)
            .distinct()
        )
        batch.upsert(self.table, upserts, delete=superseded_keys)

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass(kw_only=True)
class PlaybackStallJob(IncrementalJob):
    """Emit a stall notice for each run of a user's heartbeats once the watermark confirms it has ended."""

    inputs = index_by_name(PLAYBACK_EVENTS, FEED_MARKS)
    main_output = "notices"

    gap_ms: int = 5 * SECOND_MS

    def step(self, batch: MicroBatch) -> None:
        watermark = Watermark.in_batch(batch, [PLAYBACK_EVENTS.name])
        event_ms = F.col("event_ms")
        valid_events = batch[PLAYBACK_EVENTS.name].filter(
            all_not_null("user_id", event_ms)
        )
        heartbeats = watermark.on_arrival(valid_events).filter(~is_late(event_ms))
        single_event_runs = heartbeats.select(
            "user_id",
            event_ms.alias("first_ms"),
            event_ms.alias("last_ms"),
            F.lit(1).cast("bigint").alias("n_events"),
        )
        runs = merge_runs(
            batch.with_kept("open_runs", single_event_runs),
            keys=["user_id"],
            first="first_ms",
            last="last_ms",
            gap=self.gap_ms,
            sums=["n_events"],
        )
        runs = materialize(runs).withColumn(
            "stalled_ms", saturating_add(F.col("last_ms"), self.gap_ms)
        )
        has_stalled = watermark.has_reached(F.col("stalled_ms"))
        batch.emit("notices", runs.filter(has_stalled))
        batch.keep("open_runs", runs.filter(~has_stalled).drop("stalled_ms"))


@dataclass(kw_only=True)
class ActiveViewersJob(UpsertJob):
    """Maintain a table of approximate distinct viewer counts per window, for several window lengths.

    A window's state is one HyperLogLog sketch of at most 8 KB, with a standard error of 0.8%.
    Windows never close, because allowed lateness is unbounded.
    """

    inputs = index_by_name(PLAYBACK_EVENTS)

    lengths_ms: tuple[int, ...] = (10 * MINUTE_MS, HOUR_MS, DAY_MS)
    log2_registers: int = 14

    @property
    def table(self) -> KeyedTable:
        schema = "length_ms bigint, start_ms bigint, n_viewers bigint"
        return KeyedTable(self.output_folder, schema, ["length_ms", "start_ms"])

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        sketch = F.hll_sketch_agg("user_id", self.log2_registers)
        return (
            streams[PLAYBACK_EVENTS.name]
            .filter(all_not_null("user_id", "event_ms"))
            .withColumn("length_ms", F.explode(F.lit(list(self.lengths_ms))))
            .groupBy(
                "length_ms",
                floor_to_multiple(F.col("event_ms"), F.col("length_ms")).alias(
                    "start_ms"
                ),
            )
            .agg(F.hll_sketch_estimate(sketch).alias("n_viewers"))
        )
