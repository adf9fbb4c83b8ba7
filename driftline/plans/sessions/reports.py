"""Reports over recorded playback and session events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import saturating_subtract
from driftline.operators.asof import asof_join
from driftline.operators.components import find_component_roots
from driftline.operators.patterns import merge_runs
from driftline.operators.skew_join import join_per_key
from driftline.plans.sessions.cogroup import (
    NO_SESSION,
    USER_WINDOW_KEYS,
    WINDOW_MS,
    filter_valid_events,
    is_playback,
    union_feeds,
)
from driftline.storage.scratch import materialize


def spans(
    playback: DataFrame, maps: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Merge each session's adjacent active windows into spans, with their event counts."""
    events = filter_valid_events(union_feeds(playback, maps, window_ms))
    map_counts = (
        events.filter(~is_playback())
        .groupBy(*USER_WINDOW_KEYS, "session_id")
        .agg(F.count("*").alias("n_map"))
    )
    playback_counts = (
        events.filter(is_playback())
        .groupBy(*USER_WINDOW_KEYS)
        .agg(F.count("*").alias("n_playback"))
    )
    windows = map_counts.join(playback_counts, list(USER_WINDOW_KEYS), "left").fillna(
        0, ["n_playback"]
    )
    return merge_runs(
        windows.withColumn("end_ms", F.try_add("start_ms", F.lit(window_ms))),
        keys=["user_id", "session_id"],
        first="start_ms",
        last="end_ms",
        gap=window_ms,
        sums=["n_map", "n_playback"],
    )


def attribute_playback(
    playback: DataFrame, maps: DataFrame, tolerance_ms: int = WINDOW_MS
) -> DataFrame:
    """Attribute each playback event to its user's latest session, if mapped less than `tolerance_ms` earlier."""
    joined = asof_join(
        playback,
        maps.filter(F.col("session_id") != NO_SESSION).drop("arrived_at"),
        on=["user_id"],
        left_time=["event_ms"],
        right_time=["event_ms"],
        prefer=["event_ms", "session_id"],
    )
    age_ms = saturating_subtract(F.col("event_ms"), F.col("match.event_ms"))
    match = F.when(age_ms < tolerance_ms, F.col("match"))
    return joined.select(
        "user_id",
        "event_ms",
        match["session_id"].alias("session_id"),
        match["event_ms"].alias("mapped_ms"),
    )


def audience_by_window(
    playback: DataFrame, maps: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Count viewers, sessions, multi-session users and unmapped viewers per window."""
    per_user = (
        filter_valid_events(union_feeds(playback, maps, window_ms))
        .select(*USER_WINDOW_KEYS, "session_id")
        .distinct()
        .groupBy(*USER_WINDOW_KEYS)
        .agg(
            F.bool_or(is_playback()).alias("plays"),
            F.count_if(~is_playback()).alias("sessions"),
        )
    )
    has_playback = F.col("plays")
    n_sessions = F.col("sessions")
    return per_user.groupBy("start_ms").agg(
        F.count_if(has_playback).alias("n_viewers"),
        F.sum(n_sessions).alias("n_sessions"),
        F.count_if(n_sessions > 1).alias("n_multi_session"),
        F.count_if(has_playback & (n_sessions == 0)).alias("n_unmapped"),
    )


def find_session_sharing_groups(maps: DataFrame) -> DataFrame:
    """Assign each user to a connected component of users linked by shared session ids."""
    user_sessions = maps.filter(
        F.col("user_id").isNotNull() & (F.col("session_id") != NO_SESSION)
    )
    user_sessions = materialize(
        user_sessions.select("user_id", "session_id").distinct()
    )
    # Link each user to the session's minimum user id, which connects them without generating all pairs.
    min_user_ids = user_sessions.groupBy("session_id").agg(
        F.min("user_id").alias("least_id")
    )
    roots = find_component_roots(
        join_per_key(user_sessions, min_user_ids, ["session_id"]), "user_id", "least_id"
    )
    members = materialize(
        user_sessions.select("user_id", F.col("user_id").alias("group_id"))
        .union(roots)
        .groupBy("user_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_per_key(members, group_sizes, ["group_id"]).select(
        "user_id", "group_id", "group_size"
    )
