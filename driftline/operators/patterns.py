"""Pattern matching over each key's ordered rows: single events, followed-by pairs, streaks and runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.numbers import floor_to_multiple, saturating_subtract
from driftline.functions.times import add_millis
from driftline.operators.asof import asof_join
from driftline.operators.scan import running_sum, scan
from driftline.operators.timeline import Timeline

MATCHED = "matched"
TIMEOUT = "timeout"


def match_single(events: DataFrame, condition: Column) -> DataFrame:
    """Return the events that match a single-stage pattern. Their `outcome` is never a timeout."""
    return events.filter(condition).withColumn("outcome", F.lit(MATCHED))


def followed_by(
    start_events: DataFrame,
    candidates: DataFrame,
    *,
    on: Sequence[str],
    order: Sequence[str],
    within_ms: int,
) -> DataFrame:
    """Match each start event to its key's first candidate at or after it, within `within_ms`.

    The first `order` column must be a timestamp. Adds `deadline` (exclusive), `follower` (a struct
    of the candidate's columns, or null) and `outcome`. One candidate may match many start events.
    """
    time_col = order[0]
    joined = asof_join(
        start_events,
        candidates,
        on=on,
        left_time=order,
        right_time=order,
        forward=True,
        into="follower",
    )
    is_before_deadline = F.col("follower")[time_col] < F.col("deadline")
    return joined.withColumn("deadline", add_millis(time_col, within_ms)).withColumns(
        {
            "follower": F.when(is_before_deadline, F.col("follower")),
            "outcome": F.when(is_before_deadline, MATCHED).otherwise(TIMEOUT),
        }
    )


def number_streaks(
    rows: DataFrame, *, keys: Sequence[str], order: Sequence[str], hit: Column
) -> DataFrame:
    """Add `streak_no`, shared by a key's consecutive `hit` rows and the non-matching row that ends them."""
    prior_misses = running_sum(F.when(hit, 0).otherwise(1), inclusive=False)
    numbered = scan(rows, Timeline.of(rows, keys, order), streak_no=prior_misses)
    return numbered.fillna(0, ["streak_no"])


def merge_runs(
    intervals: DataFrame,
    *,
    keys: Sequence[str],
    first: str,
    last: str,
    gap: int,
    sums: Sequence[str],
) -> DataFrame:
    """Sessionize each key's `[first, last]` intervals, merging those less than `gap` apart.

    A single event is an interval with `first == last`. The output has the same shape as the input, so
    runs can be merged again with later events. Intervals that start in the same `gap`-wide bucket always
    merge, so pre-aggregating them leaves one row per key and bucket, regardless of skew.
    """
    aggregates = [F.min(first).alias(first), F.max(last).alias(last)]
    aggregates += [F.sum(name).alias(name) for name in sums]
    buckets = intervals.groupBy(
        *keys, floor_to_multiple(F.col(first), gap).alias("_cell")
    ).agg(*aggregates)

    key_window = Window.partitionBy(*keys).orderBy(first)
    max_prior_end = F.max(last).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_flag = F.when(
        saturating_subtract(F.col(first), max_prior_end) < gap, 0
    ).otherwise(1)
    return (
        buckets.withColumn("_opens", new_run_flag)
        .withColumn("_run", F.sum("_opens").over(key_window))
        .groupBy(*keys, "_run")
        .agg(*aggregates)
        .drop("_run")
    )
