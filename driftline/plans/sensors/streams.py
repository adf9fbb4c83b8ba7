"""Streaming count windows and pattern matching over sensor readings."""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.nulls import all_not_null
from driftline.functions.times import SECOND_MS
from driftline.operators.count_windows import number_count_groups
from driftline.operators.patterns import MATCHED, followed_by, match_single
from driftline.operators.skew_join import join_per_key
from driftline.plans.sensors.windows import (
    HIGH_READING_THRESHOLD,
    WINDOW_SIZE,
    drop_incomplete_observations,
    last_readings,
    spikes,
    summary_aggregates,
)
from driftline.sources.feeds import ARRIVAL_ORDER, OBSERVATIONS, index_by_name
from driftline.storage.scratch import materialize
from driftline.streaming.incremental import IncrementalJob, MicroBatch


@dataclass(kw_only=True)
class CountWindowJob(IncrementalJob):
    """Write the last `size` readings across all sensors to `windows` once every `slide` readings."""

    inputs = index_by_name(OBSERVATIONS)
    main_output = "windows"
    waits_for_input = False

    size: int = WINDOW_SIZE
    slide: int = 1

    def step(self, batch: MicroBatch) -> None:
        new_readings = (
            batch[OBSERVATIONS.name]
            .select(*ARRIVAL_ORDER, "reading")
            .filter(all_not_null("reading"))
        )
        readings = batch.with_kept("last_values", new_readings)
        n_seen = batch.memo.get("n_seen", 0)
        n_buffered = batch.memo.get("n_kept", 0)
        windows = last_readings(
            readings, self.size, self.slide, rows_before=n_seen - n_buffered
        )
        batch.emit("windows", windows.filter(F.col("seq_no") > n_seen).drop("seq_no"))

        batch.keep(
            "last_values",
            readings.orderBy(*map(F.desc, ARRIVAL_ORDER)).limit(self.size - 1),
        )
        n_new = new_readings.count()
        batch.memo.update(
            n_seen=n_seen + n_new, n_kept=min(n_buffered + n_new, self.size - 1)
        )


@dataclass(kw_only=True)
class _CountGroupJob(IncrementalJob):
    """Aggregate each sensor's readings in groups of `size`, keeping its group count and partial group in state."""

    inputs = index_by_name(OBSERVATIONS)
    waits_for_input = False

    size: int = WINDOW_SIZE

    @abstractmethod
    def condensed(self) -> Sequence[Column]:
        """Return the aggregate expressions to compute for each group."""

    @abstractmethod
    def events(self, groups: DataFrame) -> DataFrame:
        """Build output events from full groups, which have `sensor_id`, `group_no` and the aggregate columns."""

    def step(self, batch: MicroBatch) -> None:
        sensors = self.state_table(
            "sensors",
            "sensor_id bigint, n_groups bigint, "
            "pending array<struct<arrived_at timestamp, msg_id bigint, reading bigint>>",
            ["sensor_id"],
        )
        new_readings = drop_incomplete_observations(batch[OBSERVATIONS.name])
        prior_state = batch.lookup(sensors, new_readings.select("sensor_id"))
        readings = new_readings.unionByName(
            prior_state.select("sensor_id", F.inline("pending"))
        )

        is_full = F.count("*") == self.size
        pending = F.when(~is_full, F.collect_list(F.struct(*ARRIVAL_ORDER, "reading")))
        groups = (
            number_count_groups(
                readings, keys=["sensor_id"], order=ARRIVAL_ORDER, size=self.size
            )
            .groupBy("sensor_id", "group_no")
            .agg(*self.condensed(), is_full.alias("is_full"), pending.alias("pending"))
        )
        groups = materialize(
            join_per_key(
                groups,
                prior_state.drop("pending"),
                ["sensor_id"],
                "left",
                sample_from=new_readings,
            )
            .withColumn(
                "group_no", F.col("group_no") + F.coalesce("n_groups", F.lit(0))
            )
            .drop("n_groups")
        )
        batch.emit(
            self.main_output,
            self.events(groups.filter("is_full").drop("is_full", "pending")),
        )

        n_groups = F.max(F.col("group_no") - F.when(F.col("is_full"), 0).otherwise(1))
        updated_state = groups.groupBy("sensor_id").agg(
            n_groups.alias("n_groups"),
            F.first("pending", ignorenulls=True).alias("pending"),
        )
        batch.upsert(sensors, updated_state)


@dataclass(kw_only=True)
class WindowPatternJob(_CountGroupJob):
    """Aggregate every `size` readings of a sensor into an event and write matching events to `matches`.

    `aggregates` are aliased SQL aggregate expressions, defaulting to `windows.summary_aggregates`.
    `condition` is a SQL predicate over those aggregates, `sensor_id` and `group_no`.
    """

    main_output = "matches"

    aggregates: tuple[str, ...] = ()
    condition: str = "reading_sum > 7000"

    def condensed(self) -> Sequence[Column]:
        return [
            F.expr(aggregate) for aggregate in self.aggregates
        ] or summary_aggregates()

    def events(self, groups: DataFrame) -> DataFrame:
        return match_single(groups, F.expr(self.condition))


@dataclass(kw_only=True)
class WindowFunctionJob(_CountGroupJob):
    """Apply `function` to every `size` readings of a sensor and write the results to `events`.

    The function takes the sensor ID and an array of the group's rows, oldest first. It returns an array
    of structs with any schema; `sensor_id` and `group_no` are added if missing. Use
    `operators.user_functions` to wrap plain Python functions. If a SQL `condition` is set, only matching
    events are written.
    """

    main_output = "events"

    function: Callable[[Column, Column], Column] = spikes
    condition: str | None = None

    def condensed(self) -> Sequence[Column]:
        return [
            F.sort_array(F.collect_list(F.struct(*ARRIVAL_ORDER, "reading"))).alias(
                "rows"
            )
        ]

    def events(self, groups: DataFrame) -> DataFrame:
        exploded = groups.withColumn(
            "event", F.explode(self.function(F.col("sensor_id"), F.col("rows")))
        )
        missing_keys = (
            name
            for name in ("sensor_id", "group_no")
            if name not in exploded.schema["event"].dataType.names
        )
        events = exploded.select(*missing_keys, "event.*")
        return (
            events
            if self.condition is None
            else match_single(events, F.expr(self.condition))
        )


@dataclass(kw_only=True)
class RecoveryPatternJob(IncrementalJob):
    """Write to `outcomes` whether each high reading was followed by a normal one within `within_ms`.

    Timeouts use the stream's global clock, so they also fire for idle sensors.
    """

    inputs = index_by_name(OBSERVATIONS)
    main_output = "outcomes"

    above: int = HIGH_READING_THRESHOLD
    within_ms: int = 5 * SECOND_MS

    def step(self, batch: MicroBatch) -> None:
        readings = drop_incomplete_observations(batch[OBSERVATIONS.name])
        is_high = F.col("reading") > self.above
        columns = ("sensor_id", *ARRIVAL_ORDER)
        match_attempts = followed_by(
            batch.with_kept("attempts", readings.filter(is_high).select(*columns)),
            readings.filter(~is_high).select(*columns),
            on=["sensor_id"],
            order=ARRIVAL_ORDER,
            within_ms=self.within_ms,
        )
        match_attempts = materialize(match_attempts)
        is_resolved = (F.col("outcome") == MATCHED) | (F.col("deadline") <= batch.clock)
        batch.keep("attempts", match_attempts.filter(~is_resolved).select(*columns))
        outcomes = match_attempts.filter(is_resolved).select(
            "msg_id",
            "sensor_id",
            "outcome",
            F.col("follower.msg_id").alias("second_msg_id"),
            F.coalesce("follower.arrived_at", "deadline").alias("ended_at"),
        )
        batch.emit("outcomes", outcomes)
