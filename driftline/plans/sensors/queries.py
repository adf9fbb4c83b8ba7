"""Run the sensor jobs on a folder of recorded feeds. Outputs and state are written to scratch space."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.times import epoch_micros, timestamp_literal
from driftline.plans.sensors import windows
from driftline.plans.sensors.forecast import train_and_forecast
from driftline.plans.sensors.last_value import (
    LastValueJob,
    LastValueTable,
    ReadingChangeJob,
)
from driftline.plans.sensors.routing import MultiOutputJob, PartitionTagJob
from driftline.plans.sensors.streams import (
    CountWindowJob,
    RecoveryPatternJob,
    WindowFunctionJob,
    WindowPatternJob,
)
from driftline.sources.feeds import OBSERVATIONS
from driftline.sources.loads import iter_hourly_batches
from driftline.storage.scratch import scratch_path
from driftline.streaming.replay import replay_in_batches, read_recorded_inputs, replay

UPGRADE_AT = datetime(2025, 3, 11, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 3, 11, 1, tzinfo=UTC)


def count_window_sliding(
    spark: SparkSession, data_dir: str, size: int = windows.WINDOW_SIZE
) -> DataFrame:
    """For each reading, return its sensor's last `size` readings and their mean."""
    return windows.last_readings_per_sensor(
        OBSERVATIONS.recorded(spark, data_dir), size
    )


def count_window_global(
    spark: SparkSession, data_dir: str, size: int = windows.WINDOW_SIZE
) -> DataFrame:
    """For each reading, return its global sequence number and the last `size` readings across all sensors."""
    return windows.last_readings(OBSERVATIONS.recorded(spark, data_dir), size).drop(
        "n_readings"
    )


def count_window_tumbling(
    spark: SparkSession, data_dir: str, size: int = windows.WINDOW_SIZE
) -> DataFrame:
    """Summarize each sensor's full tumbling windows of `size` readings."""
    return windows.summarize_groups(OBSERVATIONS.recorded(spark, data_dir), size)


def pattern_run_match(
    spark: SparkSession,
    data_dir: str,
    threshold: int = windows.HIGH_READING_THRESHOLD,
    min_length: int = 3,
) -> DataFrame:
    """Find each sensor's streaks of at least `min_length` consecutive readings above `threshold`."""
    return windows.find_high_streaks(
        OBSERVATIONS.recorded(spark, data_dir), threshold, min_length
    )


def last_value_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading after upserting hourly batches and redelivering the first."""
    table = LastValueTable(spark, scratch_path(spark, "last-values"))
    batches = list(iter_hourly_batches(OBSERVATIONS.recorded(spark, data_dir)))
    for batch in batches + batches[:1]:
        table.merge(batch)
    return table.read()


def reading_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Return each reading from `cutoff` onward with a linear prediction based on the previous ten."""
    return train_and_forecast(
        OBSERVATIONS.recorded(spark, data_dir),
        cutoff,
        model_path or scratch_path(spark, "forecast"),
    )


def count_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten readings at each arrival, restarting the job halfway."""
    return replay(
        CountWindowJob(spark, scratch_path(spark, "count-window")), data_dir, runs=2
    ).result()


def window_pattern_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tumbling windows of ten readings with a high sum, restarting the job halfway."""
    matches = replay(
        WindowPatternJob(spark, scratch_path(spark, "pattern")), data_dir, runs=2
    ).result()
    return matches.select(
        "sensor_id", "group_no", "last_msg_id", "reading_sum", "outcome"
    )


def window_function_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to the median of each ten-reading window, restarting the job halfway."""
    events = replay(
        WindowFunctionJob(spark, scratch_path(spark, "spikes")), data_dir, runs=2
    ).result()
    return events.select(
        "msg_id", "sensor_id", "group_no", "place", "reading", "median_reading"
    )


def pattern_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each high reading was followed by a normal one within five seconds."""
    return replay(
        RecoveryPatternJob(spark, scratch_path(spark, "recovery")), data_dir
    ).result()


def partition_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the readings into ten partitions and tag each with its partition ID."""
    return replay(
        PartitionTagJob(spark, scratch_path(spark, "tagged")), data_dir
    ).result()


def multi_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and derived rows that a single job writes to two outputs."""
    job = MultiOutputJob(
        spark,
        scratch_path(spark, "original"),
        derived_output=scratch_path(spark, "derived"),
    )
    return replay(job, data_dir).result()


def last_value_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading, restarting the job halfway with a filter added."""
    job = LastValueJob(
        spark, scratch_path(spark, "readings"), state=scratch_path(spark, "last-value")
    )
    filtered_job = replace(job, keep_if="true")
    for job_version, input_dirs in zip(
        (job, filtered_job),
        replay_in_batches(job, read_recorded_inputs(job, data_dir), 2),
    ):
        job_version.catch_up(**input_dirs)
    return filtered_job.result()


def state_schema_upgrade(
    spark: SparkSession, data_dir: str, upgrade_at: datetime = UPGRADE_AT
) -> DataFrame:
    """Migrate from `LastValueJob` to `ReadingChangeJob` at `upgrade_at` and return the final state."""
    readings = OBSERVATIONS.recorded(spark, data_dir)
    is_before_upgrade = F.col("arrived_at") < timestamp_literal(
        epoch_micros(upgrade_at)
    )
    old_input_dir = scratch_path(spark, "before-upgrade")
    new_input_dir = scratch_path(spark, "after-upgrade")
    readings.filter(is_before_upgrade).write.parquet(old_input_dir)
    readings.filter(~is_before_upgrade).write.parquet(new_input_dir)

    old_job = LastValueJob(spark, scratch_path(spark, "version-1")).catch_up(
        observations=old_input_dir
    )
    new_job = ReadingChangeJob(spark, scratch_path(spark, "version-2")).take_over_from(
        old_job.state_folder.path
    )
    return new_job.catch_up(observations=new_input_dir).result()
