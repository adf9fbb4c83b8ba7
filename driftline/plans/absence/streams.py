"""Streaming absence detection."""

from dataclasses import dataclass

from pyspark.sql import functions as F

from driftline.functions.times import add_millis
from driftline.plans.absence.intervals import (
    TIMEOUT_MS,
    alerts,
    build_waiting_intervals,
)
from driftline.sources.feeds import WATCHED_EVENTS, index_by_name
from driftline.storage.scratch import materialize
from driftline.streaming.incremental import IncrementalJob, MicroBatch


@dataclass(kw_only=True)
class AbsenceJob(IncrementalJob):
    """Write an alert to `alerts` as soon as any later event advances the clock to its deadline.

    With `wall_clock_lag_ms` set, alerts are also emitted while the whole stream is idle. The state
    holds one row per open interval.
    """

    inputs = index_by_name(WATCHED_EVENTS)
    main_output = "alerts"

    timeout_ms: int = TIMEOUT_MS

    def step(self, batch: MicroBatch) -> None:
        new_events = batch[WATCHED_EVENTS.name].withColumn(
            "n_events", F.lit(1).cast("bigint")
        )
        events = batch.with_kept("open_intervals", new_events)
        intervals = materialize(
            build_waiting_intervals(events, self.timeout_ms, weight=F.col("n_events"))
        )
        is_expired = add_millis("anchor_at", self.timeout_ms) <= batch.clock
        batch.emit(
            "alerts",
            alerts(intervals.filter(is_expired & F.col("alerted")), self.timeout_ms),
        )
        open_intervals = intervals.filter(~is_expired).withColumnRenamed(
            "anchor_at", "arrived_at"
        )
        batch.keep("open_intervals", open_intervals.drop("alerted"))
