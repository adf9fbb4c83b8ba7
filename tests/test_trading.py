import math
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.streaming import DataStreamWriter

from driftline.functions.numbers import LONG_MAX
from driftline.plans.trading.book import BID, POSITION, TRADED, Book, Pricing
from driftline.plans.trading.landings import LandedTradingJob
from driftline.plans.trading.lines import parse_lines, quarantine, filter_valid_lines
from driftline.plans.trading.live import LiveTradingJob
from driftline.plans.trading.matching import match_bids
from driftline.plans.trading.monitoring import FeedQualityJob
from driftline.plans.trading.streams import (
    PositionTableJob,
    TradeBarsJob,
    TradingJob,
    look_up_positions,
)
from driftline.plans.trading.watch import PositionWatcher
from driftline.sources.feeds import BID_LINES, POSITION_LINES
from driftline.sources.sockets import read_socket_lines, add_arrival_metadata
from driftline.streaming.replay import read_recorded_inputs, replay
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.expectations import QUERIES, get_reference_results
from tests.feeds import START_MS, at, create_df, write_feed
from tests.trading_by_hand import OrderMessage, MarketState


def f32(number: float) -> float:
    return float(np.float32(number))


# Synthetic edge cases: (line, expected error as a bid, expected error as a position).
VALIDATION_CASES = [
    ("X,100,1.5", None, (4, "missing")),
    ("X,100,1.5,0", None, None),
    ("X,100,1.5,,", None, (4, "missing")),
    ("X,100,1.5,,5", None, (4, "malformed")),
    ("X, 100,1.5,60000", (2, "malformed"), (2, "malformed")),
    ("X,100, 1.5,60000", None, None),
    ("X,100,abc,60000", (3, "malformed"), (3, "malformed")),
    ("X,,1.5", (2, "malformed"), (2, "malformed")),
    (",5,1.0,0", None, None),
    (",,,", (2, "missing"), (2, "missing")),
    ("", (2, "missing"), (2, "missing")),
]


def test_every_line_is_valid_or_quarantined(spark):
    lines_df = create_df(
        spark,
        BID_LINES,
        [(msg_id, case[0], at(0)) for msg_id, case in enumerate(VALIDATION_CASES)],
    )
    parsed_df = parse_lines(lines_df, lines_df)
    expected = [
        (feed_name, msg_id, raw_line, *error)
        for msg_id, (raw_line, *errors) in enumerate(VALIDATION_CASES)
        for feed_name, error in zip(("bids", "positions"), errors)
        if error
    ]
    assert_rows_equal(quarantine(parsed_df), expected)
    assert filter_valid_lines(parsed_df).count() == 2 * len(VALIDATION_CASES) - len(
        expected
    )


def test_bids_are_matched_against_lot_sequentially(spark):
    bids = ["X,4,5.0", "X,11,6.0", "X,4,6.0", "X,1,NaN", "X,6,7.0", "X,1,9.0"]
    parsed_df = parse_lines(
        create_df(spark, POSITION_LINES, [(9, "X,10,5.0,60000", at(0))]),
        create_df(
            spark,
            BID_LINES,
            [(msg_id, line, at(0)) for msg_id, line in enumerate(bids)],
        ),
    )
    expected = [
        (0, "below_ask", 10, f32(5.1)),
        (1, "too_large", 10, f32(5.1)),
        (2, "traded", 10, f32(5.1)),
        (3, "below_ask", 6, f32(6.1)),
        (4, "traded", 6, f32(6.1)),
        (5, "no_position", None, None),
    ]
    assert_rows_equal(
        match_bids(filter_valid_lines(parsed_df)).select(
            "msg_id", "outcome", "held_quantity", "ask_price"
        ),
        expected,
    )


_STEPS = st.tuples(
    st.sampled_from([0, 0, 1, 1000, 2999, 3000, 7000, 100_000]),
    st.integers(-2, 6),
    st.sampled_from(
        [-0.1, 0.0, 0.25, 0.3, 1.0, 2.5, 41.99, 3e6, math.inf, math.nan]
    ).map(f32),
    st.none()
    | st.sampled_from([-START_MS, -9000, -3000, -2999, 1, 3000, 6000, 50_000]),
)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(_STEPS, max_size=30))
def test_book_matches_tick_by_tick_reference(steps):
    book = Book(Pricing())
    market = MarketState()
    elapsed_ms = 0
    for msg_id, (delay_ms, quantity, price, ttl_ms) in enumerate(steps):
        elapsed_ms += delay_ms
        now_ms = START_MS + elapsed_ms
        if ttl_ms is None:
            market.take(OrderMessage(msg_id, at(elapsed_ms), "X", quantity, price))
            assert (
                book.apply(BID, now_ms, msg_id, quantity, price, LONG_MAX)[0]
                == market.bids[-1][1]
            )
        else:
            market.take(
                OrderMessage(
                    msg_id, at(elapsed_ms), "X", quantity, price, now_ms + ttl_ms
                )
            )
            book.apply(
                POSITION, now_ms, msg_id, quantity, price, now_ms + ttl_ms + 3000
            )
            if ttl_ms + 3000 > 0:
                book.schedule(now_ms + ttl_ms + 3000)
        assert book.ticks == sorted(market.ticks["X"])
        actual_holdings = [book.holding.values()[1:]] if book.holding else []
        np.testing.assert_array_equal(
            actual_holdings, [row[1:] for row in market.holdings(now_ms)]
        )


def test_share_count_int64_overflow_closes_position():
    book = Book(Pricing())
    book.apply(POSITION, 0, 1, 5, 1.0, LONG_MAX)
    assert book.apply(BID, 0, 2, -LONG_MAX, 2.0, LONG_MAX)[0] == TRADED
    assert book.holding is None


def test_bootstrap_supports_arbitrary_handover_time(spark, output, awkward_dir):
    job = TradingJob(spark, output)
    job.bootstrap(**read_recorded_inputs(job, awkward_dir), handover=at(425_000))
    expected = get_reference_results(awkward_dir)
    assert_rows_equal(
        job.result(),
        [trade for trade in expected.trading_stream() if trade[1] < at(425_000)],
    )

    assert_rows_equal(
        replay(TradingJob(spark, output), awkward_dir).result(),
        expected.trading_stream(),
    )
    symbols = [row[0] for row in expected.position_snapshot()]
    assert_rows_equal(
        look_up_positions(spark, job.state_folder.path, [*symbols, "?"]),
        expected.position_snapshot(),
    )


def test_position_lookup_raises_when_state_is_missing(spark, output):
    with pytest.raises(FileNotFoundError):
        look_up_positions(spark, output, ["X"])


def test_position_table_updates_on_lines_and_ticks(spark, output, inboxes_for):
    job = PositionTableJob(spark, output, pricing=Pricing(up=0.5, down=0.25))
    inboxes = inboxes_for(job)
    job.catch_up(
        **inboxes.land(
            position_lines=[
                (1, "X,5,2,1000", at(0)),
                (2, "Y,5,2,1000", at(0)),
                (3, "?", at(0)),
            ]
        )
    )
    assert_rows_equal(
        job.result().select("symbol", "ask_price"), [("X", 2.5), ("Y", 2.5)]
    )
    # The invalid line does not advance the clock. The bid for X does, firing two ticks for the idle symbol Y.
    job.catch_up(
        **inboxes.land(bid_lines=[(1, "X,5,2", at(7000)), (2, "X,5", at(99_000))])
    )
    assert_rows_equal(job.result().select("symbol", "ask_price"), [("Y", 2.0)])
    invalid_lines = [
        ("positions", 3, "?", 2, "missing"),
        ("bids", 2, "X,5", 3, "missing"),
    ]
    assert_rows_equal(job.written("quarantine").read(), invalid_lines)


def test_bar_is_emitted_when_minute_window_closes(spark, output, inboxes_for):
    job = TradeBarsJob(spark, output)
    bids = [(1, "X,1,4", at(1)), (2, "X,3,8", at(59_999)), (3, "X,0,9", at(60_000))]
    job.catch_up(
        **inboxes_for(job).land(
            position_lines=[(1, "X,9,2,999999", at(0))], bid_lines=bids
        )
    )
    first_bar = ("X", at(0), 4.0, 8.0, 4.0, 8.0, 2, 4, 7.0)
    assert_rows_equal(job.result(), [first_bar])
    assert_rows_equal(
        job.finish().result(),
        [first_bar, ("X", at(60_000), 9.0, 9.0, 9.0, 9.0, 1, 0, None)],
    )


def test_feed_quality_publishes_its_counts(spark, output, inboxes_for):
    job = FeedQualityJob(spark, output)
    job.catch_up(
        **inboxes_for(job).land(bid_lines=[(1, "X,1,4", at(1)), (2, "", at(2))])
    )
    expected_counts = {
        "positions_lines": 0,
        "positions_bad": 0,
        "bids_lines": 2,
        "bids_bad": 1,
    }
    assert job.gauges()["feed_quality"].asDict() == expected_counts


def test_trading_job_supports_wall_clock_mode(spark, output, inboxes_for):
    job = TradingJob(spark, output, wall_clock_lag_ms=0, pricing=Pricing(up=1, down=1))
    sources = inboxes_for(job).land(position_lines=[(1, "X,5,2,1000", at(0))])
    for expected_ask in (3.0, 0.0):
        job.catch_up(**sources)
        assert_rows_equal(
            look_up_positions(spark, job.state_folder.path, ["X"]).select("ask_price"),
            [(expected_ask,)],
        )


def test_live_query_fills_bid_only_after_tick_lowers_ask(spark, tmp_path):
    write_feed(POSITION_LINES, [(1, "X,10,5,1000", at(0))], tmp_path)
    write_feed(
        BID_LINES, [(1, "X,1,5.05", at(3999)), (2, "X,1,5.05", at(4000))], tmp_path
    )
    assert_rows_equal(
        QUERIES["trading_wall_clock"](spark, str(tmp_path)).select("msg_id"), [(2,)]
    )


def test_feed_quality_counts_arbitrarily_late_lines(spark, output, inboxes_for):
    job = FeedQualityJob(spark, output, files_per_batch=1)
    inboxes = inboxes_for(job)
    for hour in (9, 5, 0, 0):
        inboxes.land(
            **dict.fromkeys(job.inputs, [(hour, "X,1,4,0", at(hour * 3_600_000))])
        )
    counts_df = job.catch_up(**inboxes.paths).result().filter("feed_name = 'bids'")
    assert_rows_equal(
        counts_df.select("minute_start", "n_lines"),
        [(at(0), 2), (at(18_000_000), 1), (at(32_400_000), 1)],
    )


def test_bids_stay_buffered_across_restarts_until_both_feeds_advance_past_them(
    spark, output, inboxes_for
):
    def restart_and_collect_trades(**rows_by_feed) -> list[tuple]:
        trades_df = (
            LandedTradingJob(spark, output)
            .catch_up(**inboxes.land(**rows_by_feed))
            .result()
        )
        return collect_sorted_rows(trades_df.select("msg_id", "settled_at"))

    inboxes = inboxes_for(LandedTradingJob(spark, output))
    bids = [(1, "X,1,6", at(10)), (2, "X,1,7", at(20)), (3, "junk", at(15))]
    assert (
        restart_and_collect_trades(
            bid_lines=bids, feed_landings=[("bid_lines", at(30), at(40))]
        )
        == []
    )
    landings = [
        ("position_lines", at(20), at(10**9)),
        ("position_lines", at(5), at(10**9 + 1)),
    ]
    assert restart_and_collect_trades(
        position_lines=[(1, "X,9,5,60000", at(0))], feed_landings=landings
    ) == [(1, at(10**9))]
    job = LandedTradingJob(spark, output).finish()
    assert_rows_equal(
        job.result().select("msg_id", "settled_at"), [(1, at(10**9)), (2, None)]
    )
    assert_rows_equal(job.written("quarantine").read().select("msg_id"), [(3,)])


def test_positions_are_polled_before_and_while_the_job_runs(spark, output, inboxes_for):
    job = TradingJob(spark, output, interval_ms=50)
    watcher = PositionWatcher(
        spark, job.state_folder.path, ["X", "X", "NOSUCH"], f"{output}-polls"
    )
    watcher.keep_polling(every_ms=1, n_polls=2)
    inboxes = inboxes_for(job)
    query = job.start(
        **inboxes.land(
            position_lines=[(1, "X,9,5,60000", at(0)), (2, "Y,9,5,60000", at(0))]
        )
    )
    try:
        for i in (1, 2):
            query.processAllAvailable()
            watcher.poll(at(i))
            inboxes.land(bid_lines=[(i, "X,4,6", at(i))])
    finally:
        query.stop()
    assert_rows_equal(
        watcher.result().select("polled_at", "symbol", "shares"),
        [(at(1), "X", 9), (at(2), "X", 5)],
    )


def test_socket_source_is_compatible_with_live_job(spark, output):
    """No server is needed because the socket source only connects when a query starts."""
    job = LiveTradingJob(spark, output)
    streams = {name: read_socket_lines(spark, "localhost:2000") for name in job.inputs}
    assert streams["bid_lines"].dtypes == create_df(spark, BID_LINES, []).dtypes
    assert isinstance(job.writer(streams), DataStreamWriter)


def test_live_asks_decay_while_both_feeds_are_idle(spark, output, tmp_path):
    def send_lines(feed: str, text: str) -> None:
        (tmp_path / "draft").write_text(text)
        (tmp_path / "draft").rename(tmp_path / feed / f"{time.time_ns()}.txt")

    def wait_for(condition) -> None:
        deadline = time.monotonic() + 120
        while not (query.lastProgress and condition()):
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline

    def get_position():
        return look_up_positions(spark, job.state_folder.path, ["X"]).first()

    # Simulate the sockets with text files; both sources stream lines in a `value` column.
    job = LiveTradingJob(
        spark, output, interval_ms=100, pricing=Pricing(up=1, down=1, tick_every_ms=200)
    )
    for name in job.inputs:
        (tmp_path / name).mkdir()
    send_lines("position_lines", "X,10,9,1\nnot a position\n")
    send_lines("bid_lines", "X,1,5\nX,2,10\nX,3,11\n")
    query = job.start(
        **{
            name: add_arrival_metadata(spark.readStream.text(str(tmp_path / name)))
            for name in job.inputs
        }
    )
    try:
        wait_for(lambda: get_position().ask_price <= 0)
        send_lines("bid_lines", "X,4,0.5\n")
        wait_for(lambda: get_position().shares == 1)
    finally:
        query.stop()
    assert_rows_equal(
        job.result().select("quantity", "price"), [(2, 10.0), (3, 11.0), (4, 0.5)]
    )
    assert job.written("quarantine").read().first().raw_line == "not a position"
