"""Test the operators against brute-force references, with keys unsliced and split into tiny slices."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from driftline.operators.anchored_windows import anchored_windows
from driftline.operators.asof import asof_join, bitemporal_asof_join
from driftline.operators.blocks import (
    sum_covering_ranges,
    explode_prefix_blocks,
    explode_containing_blocks,
)
from driftline.operators.components import find_component_roots
from driftline.operators.count_windows import (
    sliding_count_windows,
    tumbling_count_windows,
)
from driftline.operators.fold import fold_in_order
from driftline.operators.patterns import merge_runs
from driftline.operators.scan import (
    TrailingWindow,
    running_max,
    running_min,
    running_sum,
    scan,
)
from driftline.operators.skew_join import join_per_key
from driftline.operators.timeline import MIN_SLICE_ROWS_KEY, SLICE, Timeline
from tests.comparing import assert_rows_equal
from tests.feeds import at, create_df

EVENT_SCHEMA = "id bigint, key string, time bigint, value bigint"


def make_events(n_events: int, seed: int = 0, times: int = 60) -> list[tuple]:
    """Generate `EVENT_SCHEMA` rows with a hot key, frequent null keys, many tied times and some null values."""
    rng = random.Random(seed)
    keys = ["hot"] * 5 + [None, None, "warm"]
    return [
        (
            event_id,
            rng.choice([*keys, f"cold{event_id % 9}"]),
            rng.randrange(-5, times),
            rng.choice([None, *range(-3, 20)]),
        )
        for event_id in range(n_events)
    ]


def group_by_key(
    events: list[tuple], descending: bool = False
) -> dict[str | None, list[tuple]]:
    groups = defaultdict(list)
    for event in sorted(
        events, key=lambda event: (event[2], event[0]), reverse=descending
    ):
        groups[event[1]].append(event)
    return groups


@pytest.mark.parametrize(
    "time", ["id", "7", "null"], ids=["spread", "one instant", "null"]
)
def test_timeline_slices_only_the_hot_key(spark, time):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(900_000).withColumns(
        {"key": key, "time": F.expr(time).cast("bigint")}
    )
    slice_counts = (
        Timeline.of(df, ["key"], ["time", "id"])
        .sliced(df)
        .groupBy("key", SLICE)
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_counts) < 900_000 / 16
    assert sum(row.key != -1 for row in slice_counts) == 1000


def test_timeline_requires_integer_order_column(spark):
    with pytest.raises(TypeError, match="cannot order by key"):
        Timeline.of(create_df(spark, EVENT_SCHEMA, []), [], ["key"])


@pytest.mark.parametrize("descending", [False, True])
def test_scan(any_spark, descending):
    events = make_events(400)
    df = create_df(any_spark, EVENT_SCHEMA, events)
    value = F.col("value")
    scanned_df = scan(
        df,
        Timeline.of(df, ["key"], ["time", "id"], descending=descending),
        total=running_sum(value),
        least_before=running_min(value, inclusive=False),
        rare=running_max(F.when(value == 19, F.col("id"))),
        last_ids=TrailingWindow(F.col("id"), 12),
    )
    expected = []
    for group in group_by_key(events, descending).values():
        for index, event in enumerate(group):
            prefix = group[: index + 1]
            values = [row[3] for row in prefix if row[3] is not None]
            preceding_min = min(
                (row[3] for row in prefix[:-1] if row[3] is not None), default=None
            )
            sparse_max = max((row[0] for row in prefix if row[3] == 19), default=None)
            last_ids = [row[0] for row in prefix[-12:]]
            expected.append(
                (
                    *event,
                    sum(values) if values else None,
                    preceding_min,
                    sparse_max,
                    last_ids,
                )
            )
    assert_rows_equal(scanned_df, expected)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(any_spark, forward):
    left = [*make_events(200, seed=1), (900, "hot", None, 0)]
    right = [*make_events(120, seed=2), (901, "hot", None, 0)]
    joined_df = asof_join(
        create_df(any_spark, EVENT_SCHEMA, left + left[:5]),
        create_df(any_spark, EVENT_SCHEMA, right),
        on=["key"],
        left_time=["time"],
        right_time=["time"],
        prefer=["time", "id"],
        forward=forward,
    )

    def find_match_id(key, time):
        candidates = [
            (r[2], r[0]) for r in right if r[1] == key and None not in (key, time, r[2])
        ]
        if forward:
            return min((r for r in candidates if r[0] >= time), default=(None, None))[1]
        return max((r for r in candidates if r[0] <= time), default=(None, None))[1]

    assert_rows_equal(
        joined_df.select("id", "match.id"),
        [(row[0], find_match_id(*row[1:3])) for row in left + left[:5]],
    )


def test_bitemporal_asof_join_handles_out_of_order_arrivals(any_spark):
    left = make_events(250, seed=3)
    right = [row for row in make_events(300, seed=4) if row[3] is not None]
    joined_df = bitemporal_asof_join(
        create_df(any_spark, EVENT_SCHEMA, left),
        create_df(any_spark, EVENT_SCHEMA, right),
        on=["key"],
        left_id="id",
        left_time="time",
        right_time="time",
        right_known="value",
        prefer=["time", "id"],
        known_by={"then": F.col("value"), "sooner": F.col("value") - 10},
    )

    def find_match_id(key, time, known_by):
        if key is None or known_by is None:
            return None
        candidates = [
            (r[2], r[0])
            for r in right
            if r[1] == key and r[2] <= time and r[3] <= known_by
        ]
        return max(candidates, default=(None, None))[1]

    expected = [
        (
            event_id,
            find_match_id(key, time, value),
            find_match_id(key, time, None if value is None else value - 10),
        )
        for event_id, key, time, value in left
    ]
    assert_rows_equal(joined_df.select("id", "then.id", "sooner.id"), expected)


@pytest.mark.parametrize(("size", "slide"), [(10, 1), (4, 3), (1, 1), (2, 5)])
def test_sliding_count_windows_without_a_key(any_spark, size, slide):
    windows_df = sliding_count_windows(
        any_spark.range(60),
        keys=[],
        order=["id"],
        value=F.col("id"),
        size=size,
        slide=slide,
    )
    expected = [
        (n - 1, n, list(range(max(0, n - size), n))) for n in range(slide, 61, slide)
    ]
    assert_rows_equal(windows_df, expected)


def test_tumbling_count_windows_drop_incomplete_windows(any_spark):
    df = any_spark.range(235).withColumn("key", F.col("id") % 10)
    windows_df = tumbling_count_windows(
        df, keys=["key"], order=["id"], size=10, aggregates=[F.max("id")]
    )
    assert_rows_equal(
        windows_df,
        [
            (key, window_no, 100 * window_no - 10 + key)
            for key in range(10)
            for window_no in (1, 2)
        ],
    )


def test_count_windows_reject_zero_size(spark):
    with pytest.raises(ValueError, match="size must be at least 1"):
        sliding_count_windows(
            spark.range(1), keys=[], order=["id"], value=F.col("id"), size=0
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_per_key_matches_standard_join(slicing_spark, how):
    df = create_df(slicing_spark, EVENT_SCHEMA, make_events(300))
    counts_df = df.filter("key IS DISTINCT FROM 'warm'").groupBy("key").count()
    assert_rows_equal(
        join_per_key(df, counts_df, ["key"], how),
        df.join(counts_df, "key", how).collect(),
    )


def test_merge_runs_extends_long_run_past_nested_interval(spark):
    intervals = [
        (0, 40, 3),
        (12, 12, 1),
        (44, 44, 1),
        (49, 49, 1),
        (-4, -4, 1),
        (-9, -9, 1),
    ]
    df = create_df(spark, "first bigint, last bigint, n bigint", intervals).withColumn(
        "key", F.lit(1)
    )
    runs_df = merge_runs(
        df, keys=["key"], first="first", last="last", gap=5, sums=["n"]
    )
    assert_rows_equal(runs_df, [(1, -9, -9, 1), (1, -4, 44, 6), (1, 49, 49, 1)])


@pytest.mark.parametrize(
    "times", [3, 150, 5000], ids=["few instants", "no gaps", "sparse"]
)
def test_anchored_windows(any_spark, times):
    events = make_events(900, times=times)
    lengths = [1, 7, 40, 10_000]
    df = create_df(
        any_spark,
        "id bigint, key string, time timestamp",
        [(n, k, at(t)) for n, k, t, _ in events],
    )
    expected = []
    for length in lengths:
        for key, group in group_by_key(events).items():
            while group:
                window_events = [
                    event for event in group if event[2] < group[0][2] + length
                ]
                expected.append(
                    (group[0][0], key, at(group[0][2]), len(window_events), length)
                )
                group = group[len(window_events) :]
    assert_rows_equal(
        anchored_windows(df, key="key", time="time", event_id="id", lengths_ms=lengths),
        expected,
    )


@pytest.mark.parametrize("resets", [True, False], ids=["forgetful", "never forgets"])
def test_fold_matches_sequential_pass(any_spark, resets):
    class Checksum:
        def __init__(self, saved_state):
            self.state = saved_state or 0

        def run(self, rows):
            for event_id, value in rows:
                self.state = (
                    0
                    if resets and value is None
                    else (self.state * 31 + event_id) % 1009
                )
                yield event_id, self.state

        def finish(self):
            return [(None, self.state)]

        def save(self):
            return self.state

    events = make_events(110)
    initial_states = {"hot": 5, "cold1": 6, "unseen": 7}
    folded_df = fold_in_order(
        create_df(any_spark, EVENT_SCHEMA, events),
        keys=["key"],
        order=["time", "id"],
        inputs=["id", "value"],
        machine=Checksum,
        output="id bigint, state bigint",
        initial=create_df(
            any_spark,
            "key string, saved string",
            [(k, str(v)) for k, v in initial_states.items()],
        ),
    )
    expected = []
    for key, group in {"unseen": [], "cold1": [], **group_by_key(events)}.items():
        state_machine = Checksum(initial_states.get(key))
        outputs = [
            *state_machine.run((event[0], event[3]) for event in group),
            *state_machine.finish(),
        ]
        expected += [(key, *output) for output in outputs]
    assert_rows_equal(folded_df, expected)


@pytest.mark.parametrize(("memory", "most_passes"), [(3, 1.5), (300, 3), (10**9, 4.7)])
def test_fold_work_is_linear_regardless_of_state_reset_interval(
    spark, memory, most_passes
):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_KEY, "1")
    n_rows = 12_800
    n_processed = spark.sparkContext.accumulator(0)

    class RowsSinceReset:
        def __init__(self, saved_state):
            self.count = saved_state or 0

        def run(self, rows):
            for (row_id,) in rows:
                n_processed.add(1)
                self.count = self.count + 1 if row_id % memory else 0
                yield row_id, self.count

        def finish(self):
            return []

        def save(self):
            return self.count

    # A single key, split into slices of about 100 rows.
    df = session.range(n_rows).withColumn("key", F.lit("hot"))
    folded_df = fold_in_order(
        df,
        keys=["key"],
        order=["id"],
        inputs=["id"],
        machine=RowsSinceReset,
        output="id bigint, count bigint",
    )
    assert_rows_equal(
        folded_df, [("hot", row_id, row_id % memory) for row_id in range(n_rows)]
    )
    assert n_rows < n_processed.value <= most_passes * n_rows


def test_prefix_blocks_cover_each_number_exactly_once(spark):
    prefixes_df = explode_prefix_blocks(
        spark.range(1, 38).toDF("length"), "length", into="block"
    )
    numbers_df = spark.range(1, 38).toDF("number").withColumn("longest", F.lit(37))
    pairs_df = prefixes_df.join(
        explode_containing_blocks(numbers_df, "number", "longest", into="block"),
        "block",
    )
    assert_rows_equal(
        pairs_df.select("length", "number"),
        [(n, m) for n in range(1, 38) for m in range(1, n + 1)],
    )


def test_covering_sums_keep_precision_after_large_value(spark):
    ranges = [(-7, 30, 0.25), (3, 4, 1e30), (0, 16, 1.0), (15, 17, 2.0), (9, 9, 5.0)]
    sums_df = sum_covering_ranges(
        spark.range(-9, 33).toDF("point"),
        create_df(spark, "start bigint, end bigint, value double", ranges),
        point="point",
        start="start",
        end="end",
        values=["value"],
        longest=37,
    )
    expected = [
        (p, sum(value for start, end, value in ranges if start <= p < end) or None)
        for p in range(-9, 33)
    ]
    assert_rows_equal(sums_df, expected)


def test_connected_components_of_long_chain_star_and_cycle(any_spark):
    chain_nodes = random.Random(0).sample(range(300), 300)
    star_edges = [(2000, leaf) for leaf in range(1000, 1200)]
    cycle_edges = [(-1, -2), (-2, -3), (-3, -1), (-3, -1), (-9, -9)]
    edges_df = create_df(
        any_spark,
        "a bigint, b bigint",
        [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *cycle_edges],
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1200), 2000]
    ]
    assert_rows_equal(
        find_component_roots(edges_df, "a", "b"), [*expected, (-1, -3), (-2, -3)]
    )
