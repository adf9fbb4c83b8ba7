"""Reports on enriched trades and the cost of emitting early results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.nulls import all_not_null
from driftline.functions.numbers import floor_to_multiple
from driftline.functions.times import HOUR_MS, MINUTE_MS, period_start
from driftline.operators.scan import running_sum, scan
from driftline.operators.timeline import Timeline
from driftline.plans.enrichment.join import (
    JOINED_FEEDS,
    customer_info_or_default,
    with_early_and_final_matches,
    enrich_trades,
)
from driftline.streaming.watermark import Watermark, watermark_advances

UNKNOWN_TIER = "unknown"
_TIER_PREFIX = "tier="


def corrections_by_minute(trades: DataFrame, updates: DataFrame) -> DataFrame:
    """Report trade count, correction count and wait time for the correct record, per arrival minute."""
    matched = with_early_and_final_matches(trades.drop("trade_info"), updates)
    is_corrected = ~customer_info_or_default(F.col("early")).eqNullSafe(
        customer_info_or_default(F.col("final"))
    )
    wait_us = F.unix_micros("final.arrived_at") - F.unix_micros("arrived_at")
    wait_ms = F.when(is_corrected, F.floor(wait_us / 1000))
    return matched.groupBy(
        period_start("arrived_at", MINUTE_MS).alias("minute_start")
    ).agg(
        F.count("*").alias("n_trades"),
        F.count(wait_ms).alias("n_corrected"),
        F.avg(wait_ms).alias("mean_wait_ms"),
        F.max(wait_ms).alias("max_wait_ms"),
    )


def activity_by_tier(
    trades: DataFrame, updates: DataFrame, period_ms: int = HOUR_MS
) -> DataFrame:
    """Count trades and distinct customers by period and customer tier at trade time."""
    info = F.col("customer_info")
    first_entry = F.substring_index(info, ";", 1)
    enriched = enrich_trades(
        trades.filter(all_not_null("trade_ms")).select(
            "msg_id", "trade_ms", "customer_id"
        ),
        updates.withColumn(
            "customer_info", F.when(info.startswith(_TIER_PREFIX), first_entry)
        ),
    )
    tier = F.when(
        info.startswith(_TIER_PREFIX), F.substr(info, F.lit(len(_TIER_PREFIX) + 1))
    )
    return enriched.groupBy(
        floor_to_multiple(F.col("trade_ms"), period_ms).alias("start_ms"),
        tier.otherwise(UNKNOWN_TIER).alias("tier"),
    ).agg(
        F.count("*").alias("n_trades"),
        F.count_distinct("customer_id").alias("n_customers"),
    )


def backlog_by_advance(trades: DataFrame, feed_marks: DataFrame) -> DataFrame:
    """Count released and pending trades at each advance of the join's watermark."""
    watermark = Watermark(feed_marks, JOINED_FEEDS)
    trade_times = trades.filter(all_not_null("trade_ms")).select(
        "trade_ms", "arrived_at"
    )
    # A trade is pending from the first advance since its arrival until the watermark reaches its event time.
    pending_intervals = (
        watermark.reached_at(
            watermark.next_advance(trade_times, "seen_at"),
            F.col("trade_ms"),
            "released_at",
        )
        .groupBy("seen_at", "released_at")
        .count()
        .filter(F.coalesce("released_at", "seen_at") >= F.col("seen_at"))
    )
    backlog_events = pending_intervals.unpivot(
        "count", ["seen_at", "released_at"], "move", "advanced_at"
    )

    def sum_counts(event_type: str) -> Column:
        return F.sum(F.when(F.col("move") == event_type, F.col("count")).otherwise(0))

    per_advance = (
        watermark_advances(feed_marks, JOINED_FEEDS)
        .unionByName(
            backlog_events.filter(all_not_null("advanced_at")), allowMissingColumns=True
        )
        .groupBy("advanced_at")
        .agg(
            F.max("watermark_ms").alias("watermark_ms"),
            sum_counts("seen_at").alias("n_seen"),
            sum_counts("released_at").alias("n_released"),
        )
    )
    timeline = Timeline.of(
        feed_marks.withColumnRenamed("arrived_at", "advanced_at"), [], ["advanced_at"]
    )
    backlog_size = running_sum(F.col("n_seen") - F.col("n_released"))
    return scan(per_advance, timeline, n_waiting=backlog_size).drop("n_seen")
