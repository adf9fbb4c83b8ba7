"""Audit producer watermarks and derive watermarks for producers that do not emit them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.nulls import all_not_null
from driftline.functions.numbers import saturating_subtract
from driftline.functions.times import MINUTE_MS, SECOND_MS, add_millis, period_start
from driftline.operators.scan import running_max, scan
from driftline.operators.timeline import Timeline
from driftline.plans.profiling.profiles import EVENT_TIME_COLUMNS, union_feeds
from driftline.sources.feeds import index_by_name
from driftline.storage.scratch import materialize
from driftline.streaming.incremental import IncrementalJob, MicroBatch
from driftline.streaming.watermark import Watermark, is_late, watermark_advances


def audit_watermarks(
    events: DataFrame, watermarks: DataFrame, feed_name: str
) -> DataFrame:
    """Return one row of watermark quality metrics for a feed.

    Reports the number of watermark advances, the longest stall between advances, the mean lag behind
    arrival time, the total and late row counts, and the maximum lateness.
    """
    advances = materialize(watermark_advances(watermarks, [feed_name]))
    advanced_ms = F.unix_millis("advanced_at")
    advance_metrics = scan(
        advances,
        Timeline.of(advances, [], ["advanced_at"]),
        previous_ms=running_max(advanced_ms, inclusive=False),
    ).select(
        (advanced_ms - F.col("previous_ms")).alias("stall_ms"),
        saturating_subtract(advanced_ms, F.col("watermark_ms")).alias("lag_ms"),
    )
    event_ms = F.col("event_ms")
    feed_events = events.filter(
        (F.col("feed_name") == feed_name) & event_ms.isNotNull()
    )
    lateness_ms = F.when(
        is_late(event_ms), saturating_subtract(F.col("watermark_ms"), event_ms)
    )
    lateness = (
        Watermark(watermarks, [feed_name])
        .on_arrival(feed_events)
        .select(event_ms, lateness_ms.alias("breach_ms"))
    )
    return advance_metrics.unionByName(lateness, allowMissingColumns=True).select(
        F.lit(feed_name).alias("feed_name"),
        F.count("lag_ms").alias("n_advances"),
        F.max("stall_ms").alias("longest_stall_ms"),
        F.avg("lag_ms").alias("mean_lag_ms"),
        F.count(event_ms).alias("n_rows"),
        F.count("breach_ms").alias("n_late"),
        F.max("breach_ms").alias("worst_breach_ms"),
    )


@dataclass(kw_only=True)
class DerivedMarksJob(IncrementalJob):
    """Generate watermarks for feeds whose rows are at most `bound_ms` out of order.

    After each period in which a feed's maximum event time increases, write that time minus `bound_ms + 1`
    to `marks`, in the schema that watermark consumers expect. Event times are capped at arrival time
    so that one skewed clock cannot make all subsequent rows late.
    """

    inputs = index_by_name(*EVENT_TIME_COLUMNS)
    main_output = "marks"

    bound_ms: int = 10 * SECOND_MS
    period_ms: int = MINUTE_MS

    def step(self, batch: MicroBatch) -> None:
        events = union_feeds(
            lambda feed: batch[feed.name], EVENT_TIME_COLUMNS, "event_ms"
        ).filter(all_not_null("event_ms"))
        capped_events = events.select(
            "feed_name",
            add_millis(
                period_start("arrived_at", self.period_ms), self.period_ms
            ).alias("period_end"),
            F.least("event_ms", F.unix_millis("arrived_at")).alias("highest"),
        )
        # Aggregation leaves one row per feed and period, so a plain window scales to any input volume.
        prior_periods = (
            Window.partitionBy("feed_name")
            .orderBy("period_end")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        advances = materialize(
            batch.with_kept("rises", capped_events)
            .groupBy("feed_name", "period_end")
            .agg(F.max("highest").alias("highest"))
            .withColumn("before", F.max("highest").over(prior_periods))
            .filter(F.col("before").isNull() | (F.col("highest") > F.col("before")))
        )
        # Store each feed's maximum event time from closed periods with a null period_end, which sorts first.
        open_period_end = F.when(
            F.col("period_end") > batch.clock, F.col("period_end")
        ).alias("period_end")
        batch.keep(
            "rises",
            advances.groupBy("feed_name", open_period_end).agg(
                F.max("highest").alias("highest")
            ),
        )

        watermark_ms = saturating_subtract(F.col("highest"), F.lit(self.bound_ms + 1))
        closed_periods = advances.filter(F.col("period_end") <= batch.clock)
        batch.emit(
            "marks",
            closed_periods.select("feed_name", watermark_ms, "period_end").toDF(
                "feed_name", "mark_ms", "arrived_at"
            ),
        )
