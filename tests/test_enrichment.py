from driftline.plans.enrichment.history import CustomerHistory
from driftline.plans.enrichment.join import NO_CUSTOMER_INFO, changelog
from driftline.plans.enrichment.ordering import (
    LateTradesJob,
    ReorderJob,
    ResentTradesJob,
)
from driftline.plans.enrichment.streams import EnrichedTableJob, EnrichmentJob
from driftline.sources.feeds import CUSTOMER_UPDATES, TRADES
from driftline.streaming.replay import replay
from tests.comparing import assert_rows_equal
from tests.expectations import QUERIES, assert_query_result
from tests.feeds import merge_by_arrival, arrow_table, at, create_df, read_feed

# Updates and trades for a single customer, as (event time in ms, arrival time in seconds).
UPDATES = [(0, 0), (500, 2), (1500, 3), (1600, 9), (2100, 10)]
TRADE_TIMES = [(1000, 1), (1200, 4), (1500, 5), (1700, 6), (1800, 7), (2000, 8)]
EXPECTED_EARLY = [
    (1000, "@0"),
    (1200, "@500"),
    (1500, "@1500"),
    (1700, "@1500"),
    (1800, "@1500"),
    (2000, "@1500"),
]
EXPECTED_CORRECTIONS = [
    (1000, "@500"),
    (1700, "@1600"),
    (1800, "@1600"),
    (2000, "@1600"),
]


def updates(*timings: tuple[int, int]) -> list[tuple]:
    return [
        (event_ms, event_ms, 1, f"@{event_ms}", at(1000 * arrival_sec))
        for event_ms, arrival_sec in timings
    ]


def trades(*timings: tuple[int, int]) -> list[tuple]:
    return [
        (event_ms, event_ms, 1, "trade", at(1000 * arrival_sec))
        for event_ms, arrival_sec in timings
    ]


def marks(watermark_ms: int, arrival_sec: int) -> list[tuple]:
    return [
        (feed, watermark_ms, at(1000 * arrival_sec))
        for feed in ("trades", "customer_updates")
    ]


def select_enrichment(rows):
    return rows.select("trade_ms", "customer_info")


def test_changelog_contains_early_results_and_corrections(spark):
    changelog_df = changelog(
        create_df(spark, TRADES, trades(*TRADE_TIMES)),
        create_df(spark, CUSTOMER_UPDATES, updates(*UPDATES)),
    )
    assert_rows_equal(
        select_enrichment(changelog_df.filter("phase = 'early'")), EXPECTED_EARLY
    )
    assert_rows_equal(
        select_enrichment(changelog_df.filter("phase = 'corrected'")),
        EXPECTED_CORRECTIONS,
    )


def test_stream_emits_early_results_then_corrects_and_evicts_state_at_watermark(
    spark, output, inboxes_for
):
    job = EnrichmentJob(spark, output)
    inboxes = inboxes_for(job)
    job.catch_up(
        **inboxes.land(trades=trades(*TRADE_TIMES), customer_updates=updates(*UPDATES))
    )
    assert_rows_equal(select_enrichment(job.result()), EXPECTED_EARLY)

    job.catch_up(**inboxes.land(feed_marks=marks(1800, 11)))
    assert_rows_equal(
        select_enrichment(job.result()), EXPECTED_EARLY + EXPECTED_CORRECTIONS[:3]
    )
    assert_rows_equal(job.waiting("waiting_trades", "trade_ms bigint"), [(2000,)])
    assert_rows_equal(job.kept_updates().select("update_ms"), [(1600,), (2100,)])

    job.catch_up(**inboxes.land(trades=trades((1550, 12), (1650, 12)))).finish()
    assert_rows_equal(
        select_enrichment(job.result()),
        [
            *EXPECTED_EARLY,
            *EXPECTED_CORRECTIONS,
            (1550, NO_CUSTOMER_INFO),
            (1650, "@1600"),
        ],
    )


def test_expected_changelog_matches_row_by_row_simulation(awkward_dir):
    """Evict updates explicitly to cross-check the closed-form expiry logic used by both the SQL and the job."""
    retained_updates, pending_trades, feed_watermarks, watermark, changelog_rows = (
        [],
        [],
        {},
        None,
        [],
    )

    def get_customer_info(trade: dict) -> str | None:
        if trade["trade_ms"] is None:
            return NO_CUSTOMER_INFO
        matches = [
            u
            for u in retained_updates
            if u["customer_id"] == trade["customer_id"]
            and u["update_ms"] <= trade["trade_ms"]
        ]
        return matches[-1]["customer_info"] if matches else NO_CUSTOMER_INFO

    def emit(trade: dict, phase: str) -> None:
        changelog_rows.append(
            (
                trade["msg_id"],
                phase,
                *list(trade.values())[1:4],
                get_customer_info(trade),
            )
        )

    def finalize_trades(cutoff_ms: float) -> None:
        for trade, early_info in [
            pair for pair in pending_trades if pair[0]["trade_ms"] <= cutoff_ms
        ]:
            pending_trades.remove((trade, early_info))
            if get_customer_info(trade) != early_info:
                emit(trade, "corrected")

    inputs = EnrichmentJob.inputs
    for name, row in merge_by_arrival(
        inputs, {name: read_feed(feed, awkward_dir) for name, feed in inputs.items()}
    ):
        if name == "trades":
            emit(row, "early")
            if row["trade_ms"] is not None and (
                watermark is None or row["trade_ms"] > watermark
            ):
                pending_trades.append((row, get_customer_info(row)))
        elif name == "customer_updates" and None not in (
            row["customer_id"],
            row["update_ms"],
        ):
            retained_updates = sorted(
                [*retained_updates, row], key=lambda update: update["update_ms"]
            )
        elif row.get("feed_name") in inputs:
            feed_watermarks[row["feed_name"]] = max(
                row["mark_ms"], feed_watermarks.get(row["feed_name"], row["mark_ms"])
            )
            if len(feed_watermarks) == 2:
                finalize_trades(watermark := min(feed_watermarks.values()))
        if watermark is not None:
            latest_before_watermark = {
                u["customer_id"]: u
                for u in retained_updates
                if u["update_ms"] < watermark
            }
            retained_updates = [
                u
                for u in retained_updates
                if u["update_ms"] >= watermark
                or u is latest_before_watermark[u["customer_id"]]
            ]
    finalize_trades(float("inf"))

    schema = "msg_id bigint, phase string, trade_ms bigint, customer_id bigint, trade_info string, customer_info string"
    assert_query_result(
        "trade_enrichment_stream", arrow_table(schema, changelog_rows), awkward_dir
    )


def test_repair_backfills_table_and_is_idempotent(spark, output, awkward_dir):
    job = replay(EnrichedTableJob(spark, output), awkward_dir)
    all_updates_df = CUSTOMER_UPDATES.recorded(spark, awkward_dir)
    streamed_df = job.table.read()
    assert not job.repair(all_updates_df).isEmpty()
    job.table.upsert(streamed_df)
    assert job.repair(all_updates_df).isEmpty()
    expected_df = QUERIES["asof_join"](spark, awkward_dir).select(
        "msg_id", "customer_info"
    )
    assert_rows_equal(
        job.result().select("msg_id", "customer_info"), expected_df.collect()
    )


def test_history_merge_is_order_independent_and_idempotent(spark, output, awkward_dir):
    history = CustomerHistory(spark, output)
    for remainder in (2, 0, 1, 0):
        history.merge(
            CUSTOMER_UPDATES.recorded(spark, awkward_dir).filter(
                f"pmod(msg_id, 3) = {remainder}"
            )
        )
    assert_query_result("customer_history_merge", history.read(), awkward_dir)


def test_routes_late_and_on_time_trades_to_separate_outputs(spark, output, inboxes_for):
    job = LateTradesJob(spark, output)
    job.catch_up(
        **inboxes_for(job).land(
            trades=trades((5, 1), (10, 2), (11, 2)), feed_marks=marks(10, 1)
        )
    )
    assert_rows_equal(
        job.written("late").read().select("trade_ms", "watermark_ms"), [(10, 10)]
    )
    assert_rows_equal(job.written("on_time").read(), trades((5, 1), (11, 2)))


def test_reorder_emits_at_watermark_and_quarantines_late_or_incomplete_trades(
    spark, output, inboxes_for
):
    job = ReorderJob(spark, output)
    trade_rows = [*trades((30, 0), (20, 1), (10, 2), (15, 4)), (0, None, 1, "", at(0))]
    job.catch_up(**inboxes_for(job).land(trades=trade_rows, feed_marks=marks(20, 3)))
    assert_rows_equal(job.result().select("trade_ms", "seq_no"), [(10, 1), (20, 2)])
    assert_rows_equal(
        job.written("set_aside").read().select("msg_id", "reason"),
        [(15, "late"), (0, "incomplete")],
    )


def test_deduplication_ttl_is_measured_from_last_duplicate(spark, output, inboxes_for):
    job = ResentTradesJob(spark, output, memory_ms=1000)
    duplicates = [
        (msg_id, 5, None, "x", at(arrival_ms))
        for msg_id, arrival_ms in enumerate([0, 999, 1998, 2998])
    ]
    job.catch_up(
        **inboxes_for(job).land(trades=[*duplicates, (9, 6, None, "x", at(3998))])
    )
    assert_rows_equal(job.result().select("msg_id"), [(0,), (3,), (9,)])
    assert_rows_equal(job.waiting("remembered", "msg_id bigint"), [(9,)])
