"""Delay, out-of-orderness and key skew profiles. Each covers multiple feeds, identified by `feed_name`."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.nulls import all_not_null
from driftline.functions.numbers import saturating_subtract
from driftline.functions.search import constant_array
from driftline.operators.scan import running_max, scan
from driftline.operators.timeline import Timeline
from driftline.sources import feeds
from driftline.storage.scratch import materialize

EVENT_TIME_COLUMNS = {
    feeds.TRADES: "trade_ms",
    feeds.CUSTOMER_UPDATES: "update_ms",
    feeds.PLAYBACK_EVENTS: "event_ms",
    feeds.MAP_EVENTS: "event_ms",
}
KEY_COLUMNS = {
    feeds.TRADES: "customer_id",
    feeds.PLAYBACK_EVENTS: "user_id",
    feeds.WATCHED_EVENTS: "entity_id",
    feeds.OBSERVATIONS: "sensor_id",
}

CANDIDATE_BOUNDS_MS = (0, 1000, 10_000, 60_000, 600_000)
PERMILLES = (500, 900, 990, 999)


def union_feeds(
    read_feed: Callable[[feeds.Feed], DataFrame],
    columns: Mapping[feeds.Feed, str],
    alias: str,
    *extra_cols: Column,
) -> DataFrame:
    """Union one column from each feed as `alias`, along with `feed_name`, `arrived_at` and `extra_cols`."""
    feed_dfs = (
        read_feed(feed).select(
            F.lit(feed.name).alias("feed_name"),
            "arrived_at",
            F.col(column).alias(alias),
            *extra_cols,
        )
        for feed, column in columns.items()
    )
    return reduce(DataFrame.union, feed_dfs)


def count_late_rows_by_bound(
    events: DataFrame,
    feed_names: Sequence[str],
    bounds_ms: Sequence[int] = CANDIDATE_BOUNDS_MS,
) -> DataFrame:
    """For each feed and bound, count the rows that lag the running maximum `event_ms` by more than the bound.

    `events` must have a `row_no` column, used only to spread large numbers of duplicates across tasks.
    """
    events = events.filter(all_not_null("event_ms"))
    # Break arrival-time ties by ascending event time, so simultaneous rows cannot make each other late.
    timeline = Timeline.of(events, ["feed_name"], ["arrived_at", "event_ms", "row_no"])
    lag = saturating_subtract(F.col("highest"), F.col("event_ms")).alias("lag")
    lags = scan(events, timeline, highest=running_max(F.col("event_ms"))).select(
        "feed_name", lag
    )
    feed_placeholders = events.sparkSession.range(1, numPartitions=1).select(
        F.explode(constant_array(feed_names, "string")), F.lit(None)
    )
    n_late = F.array(*(F.count_if(F.col("lag") > bound) for bound in bounds_ms))
    return (
        lags.union(feed_placeholders)
        .groupBy("feed_name")
        .agg(F.count("lag").alias("n_rows"), n_late.alias("n_late"))
        .withColumn("bound_ms", constant_array(bounds_ms))
        .select("feed_name", "n_rows", F.inline(F.arrays_zip("bound_ms", "n_late")))
        .select("feed_name", "bound_ms", "n_rows", "n_late")
    )


def delay_quantiles(
    events: DataFrame, permilles: Sequence[int] = PERMILLES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of arrival time minus `event_ms`, with relative rank error at most `1 / accuracy`."""
    delay = saturating_subtract(F.unix_millis("arrived_at"), F.col("event_ms"))
    delays = events.filter(all_not_null("event_ms")).select(
        "feed_name", delay.alias("delay_ms")
    )
    quantiles = F.percentile_approx(
        "delay_ms", [permille / 1000 for permille in permilles], accuracy
    )
    estimates = materialize(
        delays.groupBy("feed_name")
        .agg(F.count("*").alias("n_rows"), quantiles.alias("delay_ms"))
        .withColumn("permille", constant_array(permilles, "int"))
        .select("feed_name", "n_rows", F.inline(F.arrays_zip("permille", "delay_ms")))
    )
    # The sketch uses doubles, which lose integer precision beyond 2^53.
    is_rounded = ~F.col("delay_ms").between(1 - 2**53, 2**53 - 1)
    unrounded_estimates = estimates.filter(~is_rounded).drop("n_rows")
    if estimates.filter(is_rounded).isEmpty():
        return unrounded_estimates
    return unrounded_estimates.union(
        _resolve_rounded_quantiles(estimates.filter(is_rounded), delays)
    )


def _resolve_rounded_quantiles(estimates: DataFrame, delays: DataFrame) -> DataFrame:
    """Select the delay nearest the target rank among those that round to each estimate (at most ~1,000 values)."""
    rounded_delay = F.col("delay_ms").cast("double")
    estimate = F.col("estimate")
    # Safe to broadcast: there is at most one estimate per feed and permille.
    targets = F.broadcast(
        estimates.withColumn("estimate", rounded_delay).drop("delay_ms")
    )
    counts = (
        delays.join(targets, "feed_name")
        .filter(rounded_delay <= estimate)
        .groupBy(
            "feed_name",
            "permille",
            "n_rows",
            F.when(rounded_delay == estimate, F.col("delay_ms")).alias("delay_ms"),
        )
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("feed_name", "permille").orderBy("delay_ms")
    )
    candidate_delay = F.when(
        cumulative_count >= F.col("n_rows") * F.col("permille") / 1000,
        F.col("delay_ms"),
    )
    by_estimate = counts.withColumn("reaching", candidate_delay).groupBy(
        "feed_name", "permille"
    )
    return by_estimate.agg(F.coalesce(F.min("reaching"), F.max("delay_ms")))


def find_hot_keys(keyed_rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Return the `key_id` values that account for at least `share` of their feed, with estimated row counts.

    Only one frequent-items sketch per task and feed is shuffled. Its error is below `share / 20`;
    the reporting threshold is lowered to `0.75 * share` to avoid false negatives.
    """
    report_threshold = 0.75 * share
    top_keys = F.expr(
        f"approx_top_k(key_id, {math.ceil(2 / share):d}, {math.ceil(100 / share):d})"
    )
    return (
        keyed_rows.filter(all_not_null("key_id"))
        .groupBy("feed_name")
        .agg(F.count("*").alias("n_keyed"), top_keys.alias("top"))
        .select("feed_name", "n_keyed", F.inline("top").alias("key_id", "n_rows"))
        .filter(F.col("n_rows") >= report_threshold * F.col("n_keyed"))
        .drop("n_keyed")
    )
