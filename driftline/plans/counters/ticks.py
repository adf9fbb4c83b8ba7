"""Window aggregations and data quality checks over recorded counter feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.nulls import all_not_null
from driftline.functions.numbers import (
    WIDE_INTEGER,
    floor_to_multiple,
    try_cast_long,
    parse_long,
)
from driftline.functions.times import MINUTE_MS, SECOND_MS
from driftline.operators.patterns import merge_runs
from driftline.operators.scan import running_max, running_sum, scan
from driftline.operators.timeline import Timeline
from driftline.sources.feeds import ARRIVAL_ORDER


def parse_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Parse `tick_text` into a 64-bit `tick` column, dropping rows that fail to parse."""
    return (
        ticks.withColumn("tick", parse_long(F.col("tick_text")))
        .drop("tick_text")
        .filter(all_not_null("tick"))
    )


def to_singleton_windows(parsed_ticks: DataFrame, length_ms: int) -> DataFrame:
    """Convert each tick to a single-row partial window aggregate for `merge_windows`."""
    return parsed_ticks.select(
        floor_to_multiple(F.col("tick"), length_ms).alias("start_ms"),
        F.lit(1).cast("bigint").alias("n_rows"),
        F.col("tick").cast(WIDE_INTEGER).alias("total"),
    )


def merge_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy("start_ms").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total")
    )


def finalize_windows(windows: DataFrame) -> DataFrame:
    """Cast merged window totals to 64-bit integers for output. Totals that overflow become null."""
    return windows.withColumn("total", try_cast_long(F.col("total")))


def window_sums(ticks: DataFrame, length_ms: int = SECOND_MS) -> DataFrame:
    """Count and sum ticks per tumbling window across all feeds, including late data."""
    return finalize_windows(
        merge_windows(to_singleton_windows(parse_valid_ticks(ticks), length_ms))
    )


def with_previous_max(ticks: DataFrame, keys: list[str]) -> DataFrame:
    """Apply `parse_valid_ticks` and add `highest_before`, the maximum of earlier arrivals with the same keys."""
    timeline = Timeline.of(ticks, keys, ARRIVAL_ORDER)
    return scan(
        parse_valid_ticks(ticks),
        timeline,
        highest_before=running_max(F.col("tick"), inclusive=False),
    )


def find_order_violations(ticks: DataFrame) -> DataFrame:
    """Return ticks that are lower than an earlier tick from the same feed."""
    violations = with_previous_max(ticks, ["feed_name"]).filter(
        F.col("tick") < F.col("highest_before")
    )
    return violations.select("msg_id", "feed_name", "tick", "highest_before")


def find_idle_periods(ticks: DataFrame, longer_than_ms: int = MINUTE_MS) -> DataFrame:
    """Find each feed's idle periods over `longer_than_ms` and count other feeds' arrivals during each one.

    A feed's final idle period ends at the last arrival across all feeds.
    """
    arrival_us = F.unix_micros("arrived_at")
    arrivals = ticks.select(
        "feed_name", arrival_us.alias("first"), arrival_us.alias("last")
    )
    end_of_input = arrivals.agg(F.max("last")).first()[0]
    min_gap_us = longer_than_ms * 1000 + 1
    # Sessions are separated by long gaps, so the time range bounds their count and a plain window is enough.
    sessions = merge_runs(
        arrivals,
        keys=["feed_name"],
        first="first",
        last="last",
        gap=min_gap_us,
        sums=[],
    )
    next_start = F.lead("first", default=end_of_input).over(
        Window.partitionBy("feed_name").orderBy("first")
    )
    idle_periods = sessions.select(
        "feed_name", F.col("last").alias("began"), next_start.alias("ended")
    )
    idle_periods = idle_periods.filter(F.col("ended") - F.col("began") >= min_gap_us)

    # An idle feed contributes no rows, so the other feeds' count is the difference of two global running counts.
    boundaries = F.array(
        F.struct(F.col("began").alias("last"), F.lit(-1).alias("sign")),
        F.struct((F.col("ended") - 1).alias("last"), F.lit(1).alias("sign")),
    )
    boundary_rows = idle_periods.select("*", F.inline(boundaries))
    rows = (
        arrivals.groupBy("last")
        .count()
        .unionByName(boundary_rows, allowMissingColumns=True)
    )
    timeline = Timeline.of(arrivals.withColumn("sign", F.lit(0)), [], ["last", "sign"])
    return (
        scan(rows, timeline, n_so_far=running_sum(F.col("count")))
        .filter(all_not_null("sign"))
        .groupBy(
            "feed_name",
            F.timestamp_micros("began").alias("silent_from"),
            F.timestamp_micros("ended").alias("silent_until"),
        )
        .agg(F.sum(F.col("sign") * F.col("n_so_far")).alias("n_other_rows"))
    )
