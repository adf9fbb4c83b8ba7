"""Test that approximate queries stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from driftline.plans import expected_sql
from driftline.plans.files.streams import FrequentWordsJob
from driftline.plans.profiling.profiles import delay_quantiles, find_hot_keys
from driftline.plans.profiling.queries import EVENT_TIME_COLUMNS, KEY_COLUMNS
from driftline.plans.sessions.streams import ActiveViewersJob
from driftline.sources.feeds import PLAYBACK_EVENTS
from tests.comparing import connect_duckdb
from tests.expectations import QUERIES
from tests.feeds import at, epoch_ms, create_df, read_feed


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_viewer_estimates(estimates_df, events: list[tuple]) -> None:
    viewers_by_window = defaultdict(set)
    for event_ms, user_id, _ in events:
        if event_ms is not None and user_id is not None:
            for window_ms in (600_000, 3_600_000, 86_400_000):
                viewers_by_window[window_ms, event_ms - event_ms % window_ms].add(
                    user_id
                )
    rows = estimates_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(viewers_by_window)
    for window_ms, start_ms, estimate in rows:
        exact_count = len(viewers_by_window[window_ms, start_ms])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_frequent_words(estimates_df, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    estimated_counts = dict(estimates_df.collect())
    assert {
        word for word, count in exact_counts.items() if count >= 0.001 * total
    } <= estimated_counts.keys()
    for word, estimate in estimated_counts.items():
        assert exact_counts[word] >= 0.0005 * total
        assert abs(estimate - exact_counts[word]) <= 0.0005 * total


def test_active_viewers(spark, data_dir):
    events = [tuple(row.values()) for row in read_feed(PLAYBACK_EVENTS, data_dir)]
    assert_viewer_estimates(QUERIES["approx_active_viewers"](spark, data_dir), events)


def test_high_cardinality_viewer_estimates_across_restarts(spark, output, inboxes_for):
    job = ActiveViewersJob(spark, output)
    inboxes = inboxes_for(job)
    batches = [
        [(user_id * 20, user_id, at(0)) for user_id in range(start, start + 60_000)]
        for start in (30_000, 0)
    ]
    for batch in batches:
        job.catch_up(**inboxes.land(playback_events=batch))
    assert_viewer_estimates(job.result(), batches[0] + batches[1])


def test_quantiles_return_observed_values_for_delays_beyond_double_precision(spark):
    large_delay = 2**60 + 12_345
    delays = [*range(9800), *range(large_delay, large_delay + 600, 3)]
    rows = [("feed", at(0), epoch_ms(at(0)) - delay) for delay in delays]
    quantiles = delay_quantiles(
        create_df(
            spark, "feed_name string, arrived_at timestamp, event_ms bigint", rows
        )
    ).collect()
    assert len(quantiles) == 4
    assert all(
        abs(delays.index(row.delay_ms) + 1 - 10 * row.permille) <= 6
        for row in quantiles
    )


def test_delay_quantiles(spark, data_dir):
    quantiles = {
        row[:2]: row.delay_ms
        for row in QUERIES["approx_delay_quantiles"](spark, data_dir).collect()
    }
    assert len(quantiles) == 16
    for feed, column in EVENT_TIME_COLUMNS.items():
        rows = [row for row in read_feed(feed, data_dir) if row[column] is not None]
        delays = sorted(epoch_ms(row["arrived_at"]) - row[column] for row in rows)
        for permille in (500, 900, 990, 999):
            delay = quantiles[feed.name, permille]
            rank_tolerance = 0.0005 * len(delays) + 1
            min_rank = bisect_left(delays, delay) + 1
            max_rank = bisect_right(delays, delay)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= len(delays) * permille / 1000
                <= max_rank + rank_tolerance
            )


def test_hot_keys(spark, data_dir):
    estimates = QUERIES["approx_hot_keys"](spark, data_dir).collect()
    for feed, column in KEY_COLUMNS.items():
        exact_counts = Counter(
            row[column] for row in read_feed(feed, data_dir) if row[column] is not None
        )
        estimated_counts = {
            row.key_id: row.n_rows for row in estimates if row.feed_name == feed.name
        }
        assert {
            key
            for key, count in exact_counts.items()
            if count >= 0.01 * exact_counts.total()
        } <= estimated_counts.keys()
        for key, estimate in estimated_counts.items():
            assert exact_counts[key] >= 0.005 * exact_counts.total()
            assert abs(estimate - exact_counts[key]) <= 0.002 * exact_counts.total()


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS key_id"
    )
    (row,) = find_hot_keys(
        spark.range(2_000_000).selectExpr("'feed' AS feed_name", key_expr)
    ).collect()
    assert row.key_id == -1
    assert abs(row.n_rows - 20_000) <= 4000


def test_frequent_words(spark, data_dir):
    exact_counts = (
        connect_duckdb(data_dir)
        .sql(expected_sql(QUERIES["new_file_word_count"]))
        .select("word, n_occurrences")
    )
    assert_frequent_words(
        QUERIES["approx_frequent_words"](spark, data_dir), dict(exact_counts.fetchall())
    )


def test_frequent_words_state_stays_bounded_as_vocabulary_grows(
    spark, output, inboxes_for
):
    job = FrequentWordsJob(spark, output)
    inboxes = inboxes_for(job)
    rng = random.Random(0)
    exact_counts = Counter()
    for batch_id in range(3):
        words = [f"rare{batch_id}_{n % 12_000}" for n in range(22_000)] + [
            f"burst{batch_id}"
        ] * 100
        words += [f"common{int(rng.paretovariate(0.5))}" for _ in range(10_000)]
        exact_counts.update(words)
        job.catch_up(
            **inboxes.land(
                folder_entries=[
                    (f"file{batch_id}", False, at(batch_id), " ".join(words))
                ]
            )
        )
        assert job.kept("counters", "word string").count() <= job.capacity
        assert job.saved_memo()["n_words"] == exact_counts.total()
        assert_frequent_words(job.result(), exact_counts)
