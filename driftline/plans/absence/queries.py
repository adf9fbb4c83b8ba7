"""Run the absence jobs over a directory of recorded feeds. Outputs and state go to scratch space."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from driftline.functions.times import SECOND_MS
from driftline.plans.absence import intervals
from driftline.plans.absence.risk_model import train_and_score_alert_risk
from driftline.plans.absence.streams import AbsenceJob
from driftline.sources.feeds import WATCHED_EVENTS
from driftline.storage.scratch import scratch_path
from driftline.streaming.replay import replay

TRAINING_CUTOFF = datetime(2025, 3, 11, 1, tzinfo=UTC)


def absence_intervals(
    spark: SparkSession, data_dir: str, timeout_ms: int = intervals.TIMEOUT_MS
) -> DataFrame:
    """Return every waiting interval with its event count and alert flag."""
    return intervals.build_waiting_intervals(
        WATCHED_EVENTS.recorded(spark, data_dir), timeout_ms
    )


def absence_incidents(
    spark: SparkSession, data_dir: str, timeout_ms: int = intervals.TIMEOUT_MS
) -> DataFrame:
    """Return each entity's runs of consecutive alerts, with their recovery times."""
    return intervals.find_incidents(
        WATCHED_EVENTS.recorded(spark, data_dir), timeout_ms
    )


def absence_timeout_sweep(
    spark: SparkSession,
    data_dir: str,
    timeouts_ms: Sequence[int] = intervals.CANDIDATE_TIMEOUTS_MS,
) -> DataFrame:
    """Count the alerts that each candidate timeout would raise."""
    return intervals.compare_timeouts(
        WATCHED_EVENTS.recorded(spark, data_dir), timeouts_ms
    )


def absence_risk_model(
    spark: SparkSession,
    data_dir: str,
    split: datetime = TRAINING_CUTOFF,
    model: str | None = None,
) -> DataFrame:
    """Return the predicted alert risk and actual outcome for each interval opened at or after `split`."""
    return train_and_score_alert_risk(
        WATCHED_EVENTS.recorded(spark, data_dir),
        split,
        model or scratch_path(spark, "risk-model"),
    )


def absent_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the streaming job with a restart halfway through and return its alerts."""
    return replay(
        AbsenceJob(spark, scratch_path(spark, "absence")), data_dir, runs=2
    ).result()


def absent_event_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts of a job with no end-of-input signal; wall-clock time triggers the final ones."""
    job = AbsenceJob(
        spark, scratch_path(spark, "live-absence"), wall_clock_lag_ms=SECOND_MS
    )
    input_path = WATCHED_EVENTS.path_in(data_dir)
    job.catch_up(watched_events=input_path)
    # The second run has no new input, so the stream is idle.
    return job.catch_up(watched_events=input_path).result()
