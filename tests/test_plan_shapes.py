"""Test physical plan properties that query results on small datasets cannot reveal."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.operators.skew_join import join_per_key
from driftline.operators.timeline import MIN_SLICE_ROWS_KEY
from driftline.plans.absence.intervals import build_waiting_intervals
from driftline.plans.enrichment.join import enrich_trades
from driftline.plans.sensors.windows import last_readings, last_readings_per_sensor
from driftline.plans.trading.matching import match_bids
from driftline.sources.feeds import MAP_EVENTS, PLAYBACK_EVENTS
from tests.expectations import QUERIES
from tests.feeds import at, write_feed

N_ROWS = 120_000


@pytest.fixture
def plan_of(capsys):
    def explain(rows: DataFrame) -> str:
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Build a DataFrame where one hot key holds half the rows, using the column names of every tested feed."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_KEY, "100")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    msg_id = F.col("msg_id")
    key = F.when(msg_id % 2 == 0, -1).otherwise(msg_id % 1000)
    return (
        session.range(N_ROWS, numPartitions=8)
        .toDF("msg_id")
        .withColumns(dict.fromkeys(["customer_id", "sensor_id", "entity_id"], key))
        .withColumns(
            dict.fromkeys(
                ["trade_ms", "update_ms", "reading", "expiration_ms", "quantity"],
                msg_id,
            )
        )
        .withColumns(
            {"arrived_at": F.timestamp_millis(msg_id), "symbol": key.cast("string")}
        )
    )


def to_trading_lines(rows: DataFrame) -> DataFrame:
    feed_name = F.when(F.col("msg_id") % 11 == 0, "positions").otherwise("bids")
    return rows.withColumns({"feed_name": feed_name, "price": F.lit(-1).cast("float")})


TRANSFORMS = {
    "as-of join": lambda rows: enrich_trades(
        rows.select("msg_id", "customer_id", "trade_ms"),
        rows.withColumn("customer_info", F.lit("")),
    ),
    "keyed count window": last_readings_per_sensor,
    "count window without a key": last_readings,
    "absence intervals": lambda rows: build_waiting_intervals(rows, timeout_ms=1),
    "trading": lambda rows: match_bids(to_trading_lines(rows)),
    "join with an aggregate": lambda rows: join_per_key(
        rows, rows.groupBy("symbol").count(), ["symbol"]
    ),
}


@pytest.mark.parametrize("job", TRANSFORMS)
def test_hot_key_is_spread_across_partitions(skewed, job):
    partition_counts = (
        TRANSFORMS[job](skewed).groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in partition_counts) > 0.9 * N_ROWS
    assert max(row["count"] for row in partition_counts) < 0.25 * N_ROWS


def test_exact_duplicates_are_spread_across_partitions(skewed, tmp_path):
    write_feed(PLAYBACK_EVENTS, [(5, 1, at(0))] * 20_000, tmp_path)
    write_feed(MAP_EVENTS, [(5, 1, 7, at(0))], tmp_path)
    attributed_df = QUERIES["playback_session_asof"](skewed.sparkSession, str(tmp_path))
    partition_counts = (
        attributed_df.groupBy(F.spark_partition_id(), "session_id").count().collect()
    )
    assert {row.session_id for row in partition_counts} == {7}
    assert max(row["count"] for row in partition_counts) < 0.25 * 20_000


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        ("bids_good", 0),
        ("asof_join", 1),
        ("count_window_tumbling", 1),
        ("absence_intervals", 1),
        ("trade_match", 1),
    ],
)
def test_shuffle_count(spark, small_dir, plan_of, query, n_shuffles):
    plan = plan_of(QUERIES[query](spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan)


def test_scans_prune_columns_and_push_down_filters(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["trades_by_tier"](spark, small_dir))
    assert "trade_info" not in plan
    assert "PushedFilters: [IsNotNull(trade_ms)]" in plan
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(update_ms)]" in plan


def test_each_line_is_split_once(spark, small_dir, plan_of):
    assert plan_of(QUERIES["bids_good"](spark, small_dir)).count("split(") == 1


def test_only_trailing_rows_of_slices_are_shuffled_twice(skewed, plan_of):
    assert re.search(r"row_number\(\), 9, Partial", plan_of(last_readings(skewed)))
