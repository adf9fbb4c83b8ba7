"""Batch absence detection over recorded events.

An event opens a waiting interval unless its entity already has one open. Later events never extend
the interval. If it expires with only its opening event, it raises an alert.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.nulls import all_not_null
from driftline.functions.search import constant_array
from driftline.functions.times import add_millis
from driftline.operators.anchored_windows import anchored_windows
from driftline.operators.patterns import number_streaks
from driftline.storage.scratch import materialize

TIMEOUT_MS = 1000
CANDIDATE_TIMEOUTS_MS = (250, 500, 1000, 2000, 5000)


def build_waiting_intervals(
    events: DataFrame, timeout_ms: int = TIMEOUT_MS, weight: Column | None = None
) -> DataFrame:
    """Return one row per interval with its opening event, `anchor_at`, `n_events` and `alerted` flag."""
    return _build_intervals(events, [timeout_ms], weight).drop("timeout_ms")


def alerts(timed_out_intervals: DataFrame, timeout_ms: int) -> DataFrame:
    """Build an alert for each interval that expired with only its opening event."""
    deadline = add_millis("anchor_at", timeout_ms).alias("deadline")
    return timed_out_intervals.select("msg_id", "entity_id", "anchor_at", deadline)


def find_incidents(events: DataFrame, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Group each entity's consecutive alerting intervals into incidents, with their recovery times."""
    alerted = F.col("alerted")
    anchor_at = F.col("anchor_at")
    intervals = materialize(
        build_waiting_intervals(events, timeout_ms).select(
            "entity_id", anchor_at, alerted
        )
    )
    return (
        number_streaks(intervals, keys=["entity_id"], order=["anchor_at"], hit=alerted)
        .groupBy("entity_id", "streak_no")
        .agg(
            F.min(anchor_at).alias("started_at"),
            F.count_if(alerted).alias("n_alerts"),
            F.max(F.when(~alerted, anchor_at)).alias("recovered_at"),
        )
        .filter(F.col("n_alerts") > 0)
        .drop("streak_no")
    )


def compare_timeouts(
    events: DataFrame, timeouts_ms: Sequence[int] = CANDIDATE_TIMEOUTS_MS
) -> DataFrame:
    """Count the intervals, alerts and entities with at least one alert for each timeout."""
    per_entity = (
        _build_intervals(events, timeouts_ms)
        .groupBy("timeout_ms", "entity_id")
        .agg(F.count("*").alias("n_intervals"), F.count_if("alerted").alias("n_alerts"))
        .drop("entity_id")
    )
    zero_counts = events.sparkSession.range(1, numPartitions=1).select(
        F.explode(constant_array(timeouts_ms)), F.lit(0), F.lit(0)
    )
    return (
        per_entity.union(zero_counts)
        .groupBy("timeout_ms")
        .agg(
            F.sum("n_intervals").alias("n_intervals"),
            F.sum("n_alerts").alias("n_alerts"),
            F.count_if(F.col("n_alerts") > 0).alias("n_entities"),
        )
    )


def _build_intervals(
    events: DataFrame, timeouts_ms: Sequence[int], weight: Column | None = None
) -> DataFrame:
    windows = anchored_windows(
        events.filter(all_not_null("entity_id")),
        key="entity_id",
        time="arrived_at",
        event_id="msg_id",
        lengths_ms=sorted(set(timeouts_ms)),
        weight=weight,
    )
    renamed = windows.withColumnsRenamed(
        {"arrived_at": "anchor_at", "length_ms": "timeout_ms"}
    )
    return renamed.withColumn("alerted", F.col("n_events") == 1)
