"""Counter queries over a directory of recorded feeds. Outputs and state are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.times import MINUTE_MS, SECOND_MS
from driftline.plans.counters import ticks
from driftline.plans.counters.streams import ParseTicksJob, UnionSumJob
from driftline.sources.feeds import COUNTER_TICKS
from driftline.storage.scratch import scratch_path
from driftline.streaming.replay import replay_in_batches, replay


def union_window_sum(
    spark: SparkSession, data_dir: str, length_ms: int = SECOND_MS
) -> DataFrame:
    """Count and sum ticks from all feeds per tumbling window (default one second), including late data."""
    return ticks.window_sums(COUNTER_TICKS.recorded(spark, data_dir), length_ms)


def ascending_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks that violate the ascending order of their feed."""
    return ticks.find_order_violations(COUNTER_TICKS.recorded(spark, data_dir))


def idle_feed_periods(
    spark: SparkSession, data_dir: str, longer_than_ms: int = MINUTE_MS
) -> DataFrame:
    """Return each feed's idle periods over `longer_than_ms`, and how many rows waiting for it would delay."""
    return ticks.find_idle_periods(
        COUNTER_TICKS.recorded(spark, data_dir), longer_than_ms
    )


def union_window_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ticks per millisecond over two streams (the main feed and all others), restarting halfway."""
    job = UnionSumJob(spark, scratch_path(spark, "union"))
    recorded = COUNTER_TICKS.recorded(spark, data_dir)
    is_main = F.col("feed_name") == "main"
    for inputs in replay_in_batches(
        job, {"main": recorded.filter(is_main), "standby": recorded.filter(~is_main)}, 2
    ):
        job.catch_up(**inputs)
    return job.finish().result()


def parse_int_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tick as a 32-bit integer (null if invalid) in a job that publishes a gauge metric."""
    return replay(ParseTicksJob(spark, scratch_path(spark, "ticks")), data_dir).result()
