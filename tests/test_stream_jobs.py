"""Tests for streaming job output timing, state retention, failure recovery and invalid usage."""

from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from driftline.operators.user_functions import make_arrow_udf
from driftline.plans.absence.streams import AbsenceJob
from driftline.plans.counters.streams import PARSE_GAUGE, ParseTicksJob, UnionSumJob
from driftline.plans.enrichment.ordering import ReorderJob, ResentTradesJob
from driftline.plans.profiling.marks import DerivedMarksJob
from driftline.plans.sensors.last_value import LastValueJob, ReadingChangeJob
from driftline.plans.sensors.routing import MultiOutputJob, PartitionTagJob
from driftline.plans.sensors.streams import (
    CountWindowJob,
    RecoveryPatternJob,
    WindowFunctionJob,
    WindowPatternJob,
)
from driftline.plans.trading.streams import TradingJob, look_up_positions
from driftline.storage.folders import Folder
from driftline.streaming.incremental import OUT_OF_ORDER
from tests.comparing import assert_rows_equal
from tests.feeds import START_MS, at


def inject_write_failure(
    monkeypatch, method: str, path_part: str, *, afterwards: bool = False
) -> None:
    """Simulate an application crash by failing the next write to a matching path."""
    original_write = getattr(Folder, method)

    def failing_write(folder, name, content, **options):
        if path_part not in (folder / name).path:
            return original_write(folder, name, content, **options)
        monkeypatch.undo()
        if afterwards:
            original_write(folder, name, content, **options)
        raise OSError("made-up failure")

    monkeypatch.setattr(Folder, method, failing_write)


@pytest.mark.parametrize(
    ("method", "path_part"),
    [("publish", "/trades/batch=2"), ("publish_json", "/2/_memo")],
)
def test_partially_failed_batch_is_applied_exactly_once(
    spark, output, inboxes_for, monkeypatch, method, path_part
):
    job = TradingJob(spark, output)
    inboxes = inboxes_for(job)
    job.catch_up(**inboxes.land(position_lines=[(1, "X,10,5,60000", at(0))]))
    inject_write_failure(monkeypatch, method, path_part)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.catch_up(
            **inboxes.land(bid_lines=[(1, "X,4,6", at(1)), (2, "X,1,8", at(2))])
        )
    with pytest.raises(ValueError, match="let it catch up first"):
        job.finish()

    resumed_job = TradingJob(spark, output).catch_up(**inboxes.paths)
    assert_rows_equal(resumed_job.result().select("msg_id"), [(1,), (2,)])
    assert_rows_equal(
        look_up_positions(spark, job.state_folder.path, ["X"]).select(
            "shares", "profit"
        ),
        [(5, 7.0)],
    )


def test_failure_between_outputs_causes_no_data_loss_or_duplicates(
    spark, output, inboxes_for, monkeypatch
):
    job = MultiOutputJob(spark, output, derived_output=f"{output}-derived")
    sources = inboxes_for(job).land(
        observations=[(1, 7, 901, at(0)), (2, None, None, at(0)), (3, 7, 900, at(1))]
    )
    inject_write_failure(monkeypatch, "publish", "-derived/batch")
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.catch_up(**sources)
    original_rows = [
        ("original", 1, 7, 901, None),
        ("original", 2, None, None, None),
        ("original", 3, 7, 900, None),
    ]
    assert_rows_equal(job.result(), original_rows)

    derived_rows = [
        ("derived", 1, 7, None, True),
        ("derived", 2, None, None, None),
        ("derived", 3, 7, None, False),
    ]
    assert_rows_equal(job.catch_up(**sources).result(), original_rows + derived_rows)
    assert job.written(job.derived_output).read().columns == [
        "msg_id",
        "sensor_id",
        "is_high",
    ]
    assert sum(progress.numInputRows for progress in job.query.recentProgress) == 3


def test_last_value_state_survives_failure_config_change_and_upgrade(
    spark, output, inboxes_for, monkeypatch
):
    job = LastValueJob(spark, output)
    inboxes = inboxes_for(job)
    inject_write_failure(monkeypatch, "publish", "/batch=0", afterwards=True)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.catch_up(
            **inboxes.land(
                observations=[(1, 7, 10, at(0)), (2, 8, 20, at(1)), (3, None, 1, at(1))]
            )
        )

    reconfigured_job = LastValueJob(spark, output, keep_if="reading IS NOT NULL")
    reconfigured_job.catch_up(
        **inboxes.land(observations=[(4, 8, None, at(2)), (5, 9, 30, at(2))])
    )
    assert_rows_equal(reconfigured_job.result(), [(7, 10, 1), (8, None, 4), (9, 30, 5)])
    assert_rows_equal(
        reconfigured_job.passed_through.read().select("msg_id"),
        [(1,), (2,), (3,), (5,)],
    )

    upgraded_job = ReadingChangeJob(spark, f"{output}-2").take_over_from(
        reconfigured_job.state_folder.path
    )
    inboxes = inboxes_for(upgraded_job)
    upgraded_job.catch_up(
        **inboxes.land(observations=[(6, 9, 31, at(3)), (7, 5, 50, at(3))])
    )
    upgraded_job.catch_up(**inboxes.land(observations=[(8, 5, 51, at(4))]))
    expected = [
        (7, 10, None, 0, True),
        (8, None, None, 0, True),
        (9, 31, 30, 1, True),
        (5, 51, 50, 2, False),
    ]
    assert_rows_equal(upgraded_job.result(), expected)


def test_hold_back_buffers_rows_for_lagging_input(spark, output, inboxes_for):
    job = TradingJob(spark, output, hold_back_ms=5000)
    inboxes = inboxes_for(job)
    job.catch_up(
        **inboxes.land(bid_lines=[(1, "X,1,6", at(1000)), (2, "X,1,7", at(3000))])
    )
    job.catch_up(
        **inboxes.land(
            position_lines=[(1, "X,10,5,60000", at(1000)), (2, "Y,1,1,0", at(2000))]
        )
    )
    assert_rows_equal(job.result().select("msg_id"), [(1,)])
    # The position feed goes idle, which delays a bid by at most hold_back_ms.
    job.catch_up(**inboxes.land(bid_lines=[(3, "X,1,8", at(8001))]))
    assert_rows_equal(job.result().select("msg_id"), [(1,), (2,)])
    assert_rows_equal(job.finish().result().select("msg_id"), [(1,), (2,), (3,)])


@pytest.mark.parametrize("hold_back_ms", [0, 10**9])
def test_backlog_is_processed_file_by_file_with_inputs_aligned(
    spark, output, inboxes_for, hold_back_ms
):
    job = TradingJob(spark, output, files_per_batch=1, hold_back_ms=hold_back_ms)
    inboxes = inboxes_for(job)
    inboxes.land(
        position_lines=[(1, "X,1,5,60000", at(0))],
        bid_lines=[(1, "X,1,6", at(1)), (2, "X,2,6", at(3))],
    )
    job.catch_up(**inboxes.land(position_lines=[(2, "X,2,5,60000", at(2))]))
    assert [progress.numInputRows for progress in job.query.recentProgress] == [3, 1]
    assert_rows_equal(job.finish().result().select("msg_id"), [(1,), (2,)])


def test_backlog_buffering_is_unaffected_by_empty_file_and_batch_retry(
    spark, output, inboxes_for, monkeypatch
):
    job = TradingJob(spark, output, files_per_batch=1)
    inboxes = inboxes_for(job)
    inboxes.land(
        position_lines=[], bid_lines=[(1, "X,1,6", at(1)), (2, "X,2,7", at(3))]
    )
    inboxes.land(position_lines=[(1, "X,9,5,60000", at(1))])
    inject_write_failure(monkeypatch, "publish_json", "/2/_memo")
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.catch_up(**inboxes.paths)
    job.catch_up(**inboxes.land(position_lines=[(2, "Y,9,5,60000", at(9))]))
    assert_rows_equal(job.result().select("msg_id"), [(1,), (2,)])
    assert_rows_equal(
        look_up_positions(spark, job.state_folder.path, ["X", "Y"]).select("shares"),
        [(6,), (9,)],
    )


def test_out_of_order_rows_are_recorded_or_fail_the_job(spark, output, inboxes_for):
    job = AbsenceJob(spark, output, fail_on_disorder=True)
    inboxes = inboxes_for(job)
    job.catch_up(**inboxes.land(watched_events=[(1, 7, at(500))]))
    with pytest.raises(
        StreamingQueryException, match="rows of watched_events came behind"
    ):
        job.catch_up(**inboxes.land(watched_events=[(2, 8, at(499)), (3, 9, at(500))]))
    lenient_job = AbsenceJob(spark, output).catch_up(**inboxes.paths).finish()
    assert_rows_equal(
        lenient_job.written(OUT_OF_ORDER).read(), [(2, 8, at(499), "watched_events")]
    )
    assert lenient_job.result().count() == 3


def test_small_batch_updates_large_state_incrementally(spark, output, inboxes_for):
    job = ResentTradesJob(spark, output)
    inboxes = inboxes_for(job)
    job.catch_up(**inboxes.land(trades=[(i, i, 7, "", at(0)) for i in range(5000)]))
    existing_files = set(Path(job.state_folder.path).rglob("*.parquet"))
    job.catch_up(
        **inboxes.land(trades=[(-i, i, 7, "", at(1)) for i in range(4995, 5005)])
    )
    new_files = set(Path(job.state_folder.path).rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 10
    assert job.result().count() == 5005


def test_derived_watermarks_drive_downstream_job(spark, output, inboxes_for):
    watermark_job = DerivedMarksJob(
        spark, f"{output}-marks", bound_ms=5000, period_ms=10_000
    )
    # Trades arrive in reverse order within each five-second interval.
    seconds = [5 * (i // 5) - i % 5 for i in range(40)]
    trades = [
        (i, START_MS + 1000 * sec, 7, "", at(1000 * i)) for i, sec in enumerate(seconds)
    ]
    sources = inboxes_for(watermark_job).land(
        trades=[*trades, (99, START_MS, 7, "too late", at(39_000))]
    )
    watermark_job.catch_up(**sources)
    job = ReorderJob(spark, output).catch_up(
        trades=sources["trades"], feed_marks=watermark_job.written("marks").folder.path
    )
    finalized = sorted(sec for sec in seconds if sec < 20)
    assert_rows_equal(
        job.result().select("seq_no", "trade_ms"),
        enumerate((START_MS + 1000 * sec for sec in finalized), 1),
    )
    assert_rows_equal(
        job.written("set_aside").read().select("msg_id", "reason"), [(99, "late")]
    )


def test_job_rejects_usage_that_would_lose_or_duplicate_rows(
    spark, output, inboxes_for, tmp_path, monkeypatch
):
    job = AbsenceJob(spark, output)
    sources = inboxes_for(job).land(watched_events=[(1, 7, at(0))])
    with pytest.raises(ValueError, match="needs the inputs watched_events"):
        job.catch_up(events=sources["watched_events"])
    inject_write_failure(monkeypatch, "publish_json", "/2/_memo")
    with pytest.raises(OSError, match="made-up failure"):
        job.catch_up(**sources).finish()
    with pytest.raises(ValueError, match="takes no more input"):
        job.catch_up(**sources)
    assert job.finish().finish().result().count() == 1
    with pytest.raises(ValueError, match="knows nothing of"):
        AbsenceJob(spark, output, state=str(tmp_path / "fresh")).catch_up(**sources)


def test_any_later_event_triggers_due_alerts_and_evicts_expired_state(
    spark, output, inboxes_for
):
    job = AbsenceJob(spark, output)
    inboxes = inboxes_for(job)
    batches = [
        ([(1, 7, at(0)), (2, 8, at(0)), (3, 8, at(900))], []),
        ([(4, 9, at(999))], []),
        ([(5, None, at(1000))], [1]),
        ([(6, 8, at(1500)), (7, 9, at(1999))], [1, 4]),
    ]
    for events, expected_alert_ids in batches:
        job.catch_up(**inboxes.land(watched_events=events))
        assert (
            sorted(row.msg_id for row in job.result().collect()) == expected_alert_ids
        )
    assert_rows_equal(job.kept("open_intervals", "msg_id bigint"), [(6,), (7,)])
    assert (job.state_folder / "batches").names() == ["3", "4"]


def test_wall_clock_triggers_alert_on_idle_stream(spark, output, inboxes_for):
    job = AbsenceJob(
        spark, output, timeout_ms=4000, wall_clock_lag_ms=500, interval_ms=50
    )
    now = datetime.now(UTC)
    events = [(1, 7, now), (2, 8, now), (3, 8, now)]
    query = job.start(**inboxes_for(job).land(watched_events=events))
    try:
        while not query.lastProgress or job.result().isEmpty():
            assert not query.awaitTermination(0.2) and datetime.now(
                UTC
            ) < now + timedelta(minutes=2)
    finally:
        query.stop()
    assert datetime.now(UTC) >= now + timedelta(milliseconds=4500)
    assert_rows_equal(job.result(), [(1, 7, now, now + timedelta(seconds=4))])
    assert (
        sum(name.startswith("batch=") for name in job.written("alerts").folder.names())
        == 2
    )


def test_running_job_picks_up_new_files(spark, output, inboxes_for):
    job = CountWindowJob(spark, output, size=3, slide=2, interval_ms=50)
    inboxes = inboxes_for(job)
    query = job.start(**inboxes.paths)
    try:
        for msg_ids in ([0], [1, 2], [3, 4, 5, 6]):
            inboxes.land(
                observations=[(msg_id, None, msg_id, at(msg_id)) for msg_id in msg_ids]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result(), [(1, 2, "0,1"), (3, 3, "1,2,3"), (5, 3, "3,4,5")])


def test_window_pattern_size_and_condition_are_configurable(spark, output, inboxes_for):
    job = WindowPatternJob(
        spark, output, size=2, condition="max_reading - min_reading > 1"
    )
    readings = [(i, 7, reading, at(i)) for i, reading in enumerate([1, 2, 3, 9, 0])]
    job.catch_up(**inboxes_for(job).land(observations=readings))
    assert_rows_equal(job.result(), [(7, 2, 2, 3, 3, 9, 12, "matched")])


def test_window_pattern_accepts_custom_aggregates(spark, output, inboxes_for):
    job = WindowPatternJob(
        spark,
        output,
        size=2,
        aggregates=("avg(reading) AS mean",),
        condition="mean > 2",
    )
    readings = [(i, 7, reading, at(i)) for i, reading in enumerate([1, 2, 3, 9, 5])]
    assert_rows_equal(
        job.catch_up(**inboxes_for(job).land(observations=readings)).result(),
        [(7, 2, 6.0, "matched")],
    )


def test_python_udf_emits_custom_events_for_each_full_window(
    spark, output, inboxes_for
):
    def compute_deltas(sensor_id: int, rows: list[dict]) -> list[dict]:
        return [
            {"at": curr["arrived_at"], "step": curr["reading"] - prev["reading"]}
            for prev, curr in pairwise(rows)
        ]

    deltas_udf = make_arrow_udf(
        compute_deltas, "array<struct<at: timestamp, step: bigint>>"
    )
    job = WindowFunctionJob(
        spark, output, size=3, function=deltas_udf, condition="step != 0"
    )
    readings = [
        (-i, 7, reading, at(i)) for i, reading in enumerate([1, 5, 2, 4, 4, 4, 0, 9])
    ]
    job.catch_up(**inboxes_for(job).land(observations=readings))
    assert_rows_equal(
        job.result(), [(7, 1, at(1), 4, "matched"), (7, 1, at(2), -3, "matched")]
    )


def test_idle_sensor_times_out(spark, output, inboxes_for):
    job = RecoveryPatternJob(spark, output)
    job.catch_up(
        **inboxes_for(job).land(
            observations=[(1, 7, 901, at(0)), (2, 8, 901, at(1)), (3, 9, 1, at(5000))]
        )
    )
    assert_rows_equal(job.result(), [(1, 7, "timeout", None, at(5000))])


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_idle_feed_does_not_block_window_output(
    spark, output, inboxes_for, files_per_batch
):
    job = UnionSumJob(spark, output, length_ms=2, files_per_batch=files_per_batch)
    job.catch_up(
        **inboxes_for(job).land(main=[(i, "main", str(i), at(i)) for i in range(5)])
    )
    assert_rows_equal(job.result(), [(0, 2, 1), (2, 2, 5)])
    assert_rows_equal(job.finish().result(), [(0, 2, 1), (2, 2, 5), (4, 1, 4)])


def test_key_maps_to_same_partition_across_batches(spark, output, inboxes_for):
    job = PartitionTagJob(spark, output)
    inboxes = inboxes_for(job)
    sensors = [None, *range(1000)]
    for batch_no in range(2):
        job.catch_up(
            **inboxes.land(
                observations=[(batch_no, sensor, 5, at(batch_no)) for sensor in sensors]
            )
        )
    tagged_df = job.result()
    assert_rows_equal(
        tagged_df.drop("worker_index"),
        [(batch_no, sensor, 5) for batch_no in range(2) for sensor in sensors],
    )
    assert tagged_df.select("sensor_id", "worker_index").distinct().count() == len(
        sensors
    )
    assert_rows_equal(
        tagged_df.select("worker_index").distinct(), [(index,) for index in range(10)]
    )


def test_parse_gauge_is_readable_while_running_and_strict_mode_fails(
    spark, output, inboxes_for
):
    job = ParseTicksJob(spark, output, interval_ms=50)
    sources = inboxes_for(job).land(
        counter_ticks=[(1, "main", "41", at(0)), (2, "main", "4x", at(1))]
    )
    query = job.start(**sources)
    try:
        query.processAllAvailable()
        assert job.gauges()[PARSE_GAUGE].asDict() == {
            "n_texts": 2,
            "n_bad": 1,
            "highest_tick": 41,
        }
    finally:
        query.stop()
    with pytest.raises(StreamingQueryException, match="not a 32-bit integer: '4x'"):
        ParseTicksJob(spark, f"{output}-strict", strict=True).catch_up(**sources)
