"""Run the session jobs on a directory of recorded feeds. Outputs and state go to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from driftline.plans.sessions import reports
from driftline.plans.sessions.cogroup import (
    WINDOW_MS,
    filter_valid_events,
    cogroup,
    union_feeds,
    rejected,
)
from driftline.plans.sessions.streams import (
    ActiveViewersJob,
    CogroupFunctionJob,
    LateRefireJob,
    PlaybackStallJob,
    SessionCogroupJob,
)
from driftline.sources.feeds import MAP_EVENTS, PLAYBACK_EVENTS, row_index_column
from driftline.storage.scratch import scratch_path
from driftline.storage.tables import write_table
from driftline.streaming.replay import replay


def session_cogroup(
    spark: SparkSession,
    data_dir: str,
    rejects: str | None = None,
    window_ms: int = WINDOW_MS,
) -> DataFrame:
    """Return playback and session timestamps per user, window and session. Write invalid rows to `rejects`."""
    events = union_feeds(*_read_playback_and_maps(spark, data_dir), window_ms)
    write_table(rejected(events), rejects)
    return cogroup(filter_valid_events(events))


def session_spans(
    spark: SparkSession, data_dir: str, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Return the contiguous spans of each session, with their event counts."""
    return reports.spans(*_read_playback_and_maps(spark, data_dir), window_ms)


def playback_session_asof(
    spark: SparkSession, data_dir: str, tolerance_ms: int = WINDOW_MS
) -> DataFrame:
    """As-of join each playback event to its user's most recently mapped session."""
    playback, maps = _read_playback_and_maps(spark, data_dir)
    return reports.attribute_playback(
        playback.select("*", row_index_column()), maps, tolerance_ms
    )


def concurrent_sessions(
    spark: SparkSession, data_dir: str, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Count viewers and sessions per window (ten seconds by default)."""
    return reports.audience_by_window(
        *_read_playback_and_maps(spark, data_dir), window_ms
    )


def shared_session_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users who are connected, directly or transitively, by a shared session id."""
    return reports.find_session_sharing_groups(MAP_EVENTS.recorded(spark, data_dir))


def session_cogroup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the streaming cogroup, restarting it halfway, and return its windows."""
    return replay(
        SessionCogroupJob(spark, scratch_path(spark, "sessions")), data_dir, runs=2
    ).result()


def cogroup_function_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time distances between playback and session events per window, restarting the job halfway."""
    return replay(
        CogroupFunctionJob(spark, scratch_path(spark, "distances")), data_dir, runs=2
    ).result()


def session_late_refire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's final counts, with five minutes of allowed lateness."""
    return replay(
        LateRefireJob(spark, scratch_path(spark, "refire")), data_dir, runs=2
    ).result()


def playback_stall_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stall notice for each time a user's heartbeats stopped for five seconds."""
    return replay(
        PlaybackStallJob(spark, scratch_path(spark, "stalls")), data_dir
    ).result()


def approx_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers over ten-minute, hourly and daily windows."""
    return replay(
        ActiveViewersJob(spark, scratch_path(spark, "viewers")), data_dir
    ).result()


def _read_playback_and_maps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return PLAYBACK_EVENTS.recorded(spark, data_dir), MAP_EVENTS.recorded(
        spark, data_dir
    )
