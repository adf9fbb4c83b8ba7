"""Cogroup playback and session events by user and time window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.numbers import floor_to_multiple
from driftline.functions.search import find_partition_point
from driftline.sources.feeds import MAP_EVENTS, PLAYBACK_EVENTS

WINDOW_MS = 10_000

# Sentinel session id for playback events. Real sessions must not use it.
NO_SESSION = 0

USER_WINDOW_KEYS = ("user_id", "start_ms")


def union_feeds(
    playback: DataFrame, maps: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Union both feeds, adding `feed_name` and the `start_ms` of each event's window."""
    playback = playback.withColumns(
        {
            "session_id": F.lit(NO_SESSION).cast("bigint"),
            "feed_name": F.lit(PLAYBACK_EVENTS.name),
        }
    )
    events = playback.unionByName(maps.withColumn("feed_name", F.lit(MAP_EVENTS.name)))
    return events.withColumn(
        "start_ms", floor_to_multiple(F.col("event_ms"), window_ms)
    )


def is_playback() -> Column:
    return F.col("session_id") == NO_SESSION


def rejection_reason() -> Column:
    """Return the reason an event from `union_feeds` can't be grouped, or null if it is valid."""
    return (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(F.col("event_ms").isNull(), "no_time")
        .when(F.col("session_id").isNull(), "no_session")
        .when(
            is_playback() & (F.col("feed_name") == MAP_EVENTS.name), "reserved_session"
        )
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    return events.filter(rejection_reason().isNull())


def rejected(events: DataFrame) -> DataFrame:
    """Return the invalid events with their rejection `reason`."""
    return events.withColumn("reason", rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def cogroup(events: DataFrame) -> DataFrame:
    """Collect the playback and session event timestamps per user, window and session.

    Duplicate timestamps are pre-aggregated into counts before the shuffle, so each collected list
    has at most one entry per millisecond of the window.
    """
    timestamp_counts = events.groupBy(
        *USER_WINDOW_KEYS, "session_id", "event_ms"
    ).count()
    entries = F.sort_array(F.collect_list(F.struct("event_ms", "count")))
    timestamps_csv = F.substr(
        F.array_join(F.transform(entries, _repeat_timestamp), ""), F.lit(2)
    )
    grouped = (
        timestamp_counts.repartition(*USER_WINDOW_KEYS)
        .groupBy(*USER_WINDOW_KEYS, "session_id")
        .agg(timestamps_csv.alias("times"))
    )
    return attach_playback_to_sessions(grouped, ["times"]).fillna("")


def cogroup_rows(events: DataFrame) -> DataFrame:
    """Like `cogroup`, but return `playback` and `maps` as arrays of full rows sorted by event time."""
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("event_ms", "arrived_at", "user_id", "session_id"))
    )
    grouped = (
        events.repartition(*USER_WINDOW_KEYS)
        .groupBy(*USER_WINDOW_KEYS, "session_id")
        .agg(sorted_rows.alias("rows"))
    )
    playback = F.transform("playback_rows", lambda row: row.dropFields("session_id"))
    feed_columns = F.coalesce(playback, F.array()).alias("playback"), F.coalesce(
        "map_rows", F.array()
    ).alias("maps")
    return attach_playback_to_sessions(grouped, ["rows"]).select(
        *USER_WINDOW_KEYS, "session_id", *feed_columns
    )


def playback_distances(playback: Column, maps: Column) -> Column:
    """Summarize the time between each playback row and its nearest map row, given the `cogroup_rows` arrays."""

    def compute_distance(row: Column) -> Column:
        def min_neighbour_distance(n_before: Column) -> Column:
            prev_ms, next_ms = (
                F.get(maps, index)["event_ms"] for index in (n_before - 1, n_before)
            )
            return F.least(row["event_ms"] - prev_ms, next_ms - row["event_ms"])

        return find_partition_point(
            maps,
            lambda map_row: map_row["event_ms"] <= row["event_ms"],
            then=min_neighbour_distance,
        )

    def summarize_distances(distances: Column) -> Column:
        total = F.aggregate(distances, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(
            F.size(playback).cast("bigint").alias("n_playback"),
            F.size(maps).cast("bigint").alias("n_map"),
            F.array_max(distances).alias("max_distance_ms"),
            F.try_divide(total, F.size(playback)).alias("mean_distance_ms"),
        )

    return F.transform(
        F.array(F.transform(playback, compute_distance)), summarize_distances
    )[0]


def attach_playback_to_sessions(
    summaries: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Merge the playback row of each user and window into all of its session rows.

    Each column in `value_columns` becomes `playback_<name>` and `map_<name>`, null where that side is
    missing. Playback with no matching session is retained as a `NO_SESSION` row.
    """
    window = Window.partitionBy(*USER_WINDOW_KEYS)
    columns = {"_has_session": F.max(~is_playback()).over(window)}
    for name in value_columns:
        columns[f"playback_{name}"] = F.max(F.when(is_playback(), F.col(name))).over(
            window
        )
        columns[f"map_{name}"] = F.when(~is_playback(), F.col(name))
    merged = summaries.withColumns(columns).filter(
        ~(is_playback() & F.col("_has_session"))
    )
    return merged.drop("_has_session", *value_columns)


def _repeat_timestamp(entry: Column) -> Column:
    """Return `,<event_ms>` repeated `count` times."""
    return F.repeat(
        F.concat(F.lit(","), entry["event_ms"].cast("string")),
        entry["count"].cast("int"),
    )
