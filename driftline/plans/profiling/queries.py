"""Run the profiling queries on a folder of recorded feeds."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from driftline.plans.profiling import profiles
from driftline.plans.profiling.marks import DerivedMarksJob, audit_watermarks
from driftline.plans.profiling.profiles import (
    EVENT_TIME_COLUMNS,
    KEY_COLUMNS,
    union_feeds,
)
from driftline.sources.feeds import FEED_MARKS, row_index_column
from driftline.storage.scratch import scratch_path
from driftline.streaming.replay import replay


def disorder_bound_sweep(
    spark: SparkSession,
    data_dir: str,
    bounds_ms: Sequence[int] = profiles.CANDIDATE_BOUNDS_MS,
) -> DataFrame:
    """Count the rows that would be late for each feed and candidate out-of-orderness bound."""
    return profiles.count_late_rows_by_bound(
        _read_event_times(spark, data_dir),
        [feed.name for feed in EVENT_TIME_COLUMNS],
        bounds_ms,
    )


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, permilles: Sequence[int] = profiles.PERMILLES
) -> DataFrame:
    """Estimate each feed's arrival delay quantiles (p50, p90, p99 and p99.9 by default)."""
    return profiles.delay_quantiles(_read_event_times(spark, data_dir), permilles)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the keys that account for at least `share` of a keyed feed's rows."""
    return profiles.find_hot_keys(
        union_feeds(lambda feed: feed.recorded(spark, data_dir), KEY_COLUMNS, "key_id"),
        share,
    )


def feed_mark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's watermark progress, late row count and maximum lateness."""
    events = _read_event_times(spark, data_dir)
    watermarks = FEED_MARKS.recorded(spark, data_dir)
    return reduce(
        DataFrame.union,
        (
            audit_watermarks(events, watermarks, feed.name)
            for feed in EVENT_TIME_COLUMNS
        ),
    )


def derived_marks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive at most one watermark per feed per minute, using a ten-second out-of-orderness bound."""
    return replay(
        DerivedMarksJob(spark, scratch_path(spark, "marks")), data_dir
    ).result()


def _read_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_feeds(
        lambda feed: feed.recorded(spark, data_dir),
        EVENT_TIME_COLUMNS,
        "event_ms",
        row_index_column(),
    )
