"""As-of joins of trades to customer updates, using either all updates or those known at a given time."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.nulls import all_not_null
from driftline.functions.times import MAX_TIMESTAMP_US, timestamp_literal
from driftline.operators.asof import asof_join, bitemporal_asof_join
from driftline.sources.feeds import CUSTOMER_UPDATES, TRADES

NO_CUSTOMER_INFO = "No customer info available"

EARLY = "early"
CORRECTED = "corrected"

# Feeds whose watermarks determine the join's watermark.
JOINED_FEEDS = (TRADES.name, CUSTOMER_UPDATES.name)

# Sort key for a customer's updates; the highest value identifies the latest update.
UPDATE_ORDER_COLUMNS = ("update_ms", "arrived_at", "msg_id")

TRADE_COLUMNS = ("trade_ms", "customer_id", "trade_info")


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return updates with a non-null `customer_id` and `update_ms`."""
    return updates.filter(all_not_null("customer_id", "update_ms"))


def customer_info_or_default(match: Column) -> Column:
    """Return the matched update's `customer_info`, even if null, or `NO_CUSTOMER_INFO` if there is no match."""
    return F.when(match.isNull(), NO_CUSTOMER_INFO).otherwise(match["customer_info"])


def enrich_trades(trades: DataFrame, updates: DataFrame) -> DataFrame:
    """Add `update_ms` and `customer_info` from the update in effect at each trade's event time."""
    joined = asof_join(
        trades,
        updates,
        on=["customer_id"],
        left_time=["trade_ms"],
        right_time=["update_ms"],
        prefer=UPDATE_ORDER_COLUMNS,
    )
    return joined.select(
        *trades.columns,
        "match.update_ms",
        customer_info_or_default(F.col("match")).alias("customer_info")
    )


def join_known_updates(
    trades: DataFrame,
    updates: DataFrame,
    cutoffs: Mapping[str, Column],
    at: str = "trade_ms",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """For each named cutoff, add the update in effect at time `at` among those that arrived by the cutoff."""
    return bitemporal_asof_join(
        trades,
        updates,
        on=["customer_id"],
        left_id="msg_id",
        left_time=at,
        right_time="update_ms",
        right_known="arrived_at",
        prefer=UPDATE_ORDER_COLUMNS,
        known_by=cutoffs,
        sample_from=sample_from,
    )


def with_early_and_final_matches(trades: DataFrame, updates: DataFrame) -> DataFrame:
    """Add each trade's match at arrival time (`early`) and its match against all updates (`final`)."""
    return join_known_updates(
        trades,
        updates,
        {"early": F.col("arrived_at"), "final": timestamp_literal(MAX_TIMESTAMP_US)},
    )


def changelog(trades: DataFrame, updates: DataFrame) -> DataFrame:
    """Return an early row for every trade, plus a correction if the full update history changes the result."""
    enriched = with_early_and_final_matches(trades, updates).withColumns(
        {
            "early_info": customer_info_or_default(F.col("early")),
            "final_info": customer_info_or_default(F.col("final")),
        }
    )
    return build_phase_rows(enriched, is_new=F.lit(True), is_final=F.lit(True))


def is_corrected(is_final: Column) -> Column:
    """Return whether an enriched trade has a final result that differs from its early result."""
    return is_final & ~F.col("early_info").eqNullSafe(F.col("final_info"))


def build_phase_rows(
    enriched: DataFrame, *, is_new: Column, is_final: Column
) -> DataFrame:
    """Build early rows for new trades and correction rows for trades whose final result differs."""
    phases = F.array(F.when(is_new, EARLY), F.when(is_corrected(is_final), CORRECTED))
    info = F.when(F.col("phase") == EARLY, F.col("early_info")).otherwise(
        F.col("final_info")
    )
    return (
        enriched.withColumn("phase", F.explode(phases))
        .filter(F.col("phase").isNotNull())
        .select("msg_id", "phase", *TRADE_COLUMNS, info.alias("customer_info"))
    )
