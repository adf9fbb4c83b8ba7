from driftline.plans.sessions.cogroup import (
    filter_valid_events,
    cogroup,
    union_feeds,
    rejected,
)
from driftline.plans.sessions.streams import (
    LateRefireJob,
    PlaybackStallJob,
    SessionCogroupJob,
)
from driftline.sources.feeds import MAP_EVENTS, PLAYBACK_EVENTS
from tests.comparing import assert_rows_equal
from tests.feeds import at, create_df


def marks(watermark_ms: int, arrival_ms: int) -> list[tuple]:
    return [
        (feed, watermark_ms, at(arrival_ms))
        for feed in ("playback_events", "map_events")
    ]


def test_each_session_gets_all_playback_events_in_its_window(spark):
    event_times = range(0, 10_000, 1000)
    playback_events = [(ms, 1, at(0)) for ms in [*event_times, -1, -1]] + [
        (None, 1, at(0))
    ]
    map_events = [
        (ms, 1, session_id, at(0)) for ms in event_times for session_id in (1, 2)
    ] + [(10_000, 1, 3, at(0)), (5, 1, 0, at(0))]
    events_df = union_feeds(
        create_df(spark, PLAYBACK_EVENTS, playback_events),
        create_df(spark, MAP_EVENTS, map_events),
    )
    times_csv = ",".join(map(str, event_times))
    expected = [(1, 0, 1, times_csv, times_csv), (1, 0, 2, times_csv, times_csv)]
    assert_rows_equal(
        cogroup(filter_valid_events(events_df)),
        [*expected, (1, -10_000, 0, "-1,-1", ""), (1, 10_000, 3, "", "10000")],
    )
    assert_rows_equal(
        rejected(events_df).select("reason"), [("no_time",), ("reserved_session",)]
    )


def test_window_is_emitted_when_both_watermarks_reach_its_end(
    spark, output, inboxes_for
):
    job = SessionCogroupJob(spark, output)
    inboxes = inboxes_for(job)
    initial_watermarks = [
        ("playback_events", 20_000, at(1)),
        ("map_events", 9998, at(1)),
    ]
    job.catch_up(
        **inboxes.land(
            playback_events=[(5, 1, at(0)), (10_000, 1, at(0))],
            feed_marks=initial_watermarks,
        )
    )
    assert job.result().isEmpty()

    map_events = [(6, 1, 7, at(2)), (7, 1, 7, at(3)), (10_001, 1, 0, at(3))]
    job.catch_up(**inboxes.land(map_events=map_events, feed_marks=marks(9999, 2)))
    assert_rows_equal(job.result(), [(1, 0, 7, "5", "6")])
    rejected_df = job.written("rejected").read().select("event_ms", "reason")
    assert_rows_equal(rejected_df, [(7, "late"), (10_001, "reserved_session")])


def test_late_session_replaces_sessionless_row(spark, output, inboxes_for):
    job = LateRefireJob(spark, output)
    inboxes = inboxes_for(job)
    job.catch_up(
        **inboxes.land(
            playback_events=[(5, 1, at(0)), (5, 2, at(0))], feed_marks=marks(9999, 1)
        )
    )
    assert_rows_equal(job.result(), [(1, 0, 0, 1, 0, 0), (2, 0, 0, 1, 0, 0)])

    job.catch_up(
        **inboxes.land(
            map_events=[(6, 1, 7, at(2)), (6, 2, 7, at(4))],
            feed_marks=marks(309_999, 3),
        )
    )
    assert_rows_equal(job.result(), [(1, 0, 7, 1, 1, 1), (2, 0, 0, 1, 0, 0)])
    assert job.waiting("counts", "user_id bigint").isEmpty()


def test_stall_is_reported_when_watermark_confirms_it(spark, output, inboxes_for):
    job = PlaybackStallJob(spark, output)
    heartbeats = [(4999, 1, at(0)), (0, 1, at(1)), (5000, 2, at(1))]
    job.catch_up(
        **inboxes_for(job).land(playback_events=heartbeats, feed_marks=marks(9999, 2))
    )
    assert_rows_equal(job.result(), [(1, 0, 4999, 2, 9999)])
