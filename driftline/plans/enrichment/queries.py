"""Enrichment queries over a directory of recorded feeds. Outputs and state are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from driftline.functions.times import HOUR_MS
from driftline.plans.enrichment import join, reports
from driftline.plans.enrichment.history import CustomerHistory
from driftline.plans.enrichment.ordering import (
    LateTradesJob,
    ReorderJob,
    ResentTradesJob,
)
from driftline.plans.enrichment.streams import (
    CustomerStateJob,
    EnrichedTableJob,
    EnrichmentJob,
    LatestInfoJob,
)
from driftline.sources.feeds import CUSTOMER_UPDATES, FEED_MARKS, TRADES
from driftline.sources.loads import iter_hourly_batches
from driftline.storage.scratch import scratch_path
from driftline.streaming.replay import replay


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to the customer record in effect at its event time."""
    trades, updates = _read_trades_and_updates(spark, data_dir)
    return join.enrich_trades(trades.drop("arrived_at"), updates)


def build_asof_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's enrichment at arrival time, plus any correction from the full update history."""
    return join.changelog(*_read_trades_and_updates(spark, data_dir))


def build_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per minute how many trades needed a correction and how long the correct record took to arrive."""
    return reports.corrections_by_minute(*_read_trades_and_updates(spark, data_dir))


def trades_by_tier(
    spark: SparkSession, data_dir: str, period_ms: int = HOUR_MS
) -> DataFrame:
    """Count trades and distinct customers by period (hourly by default) and customer tier at trade time."""
    return reports.activity_by_tier(
        *_read_trades_and_updates(spark, data_dir), period_ms
    )


def compute_watermark_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count released and pending trades at each advance of the join's watermark."""
    return reports.backlog_by_advance(
        TRADES.recorded(spark, data_dir), FEED_MARKS.recorded(spark, data_dir)
    )


def customer_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer history table by merging the change feed in hourly batches."""
    history = CustomerHistory(spark, scratch_path(spark, "customer-history"))
    for batch in iter_hourly_batches(CUSTOMER_UPDATES.recorded(spark, data_dir)):
        history.merge(batch)
    return history.read()


def trade_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming join, restarting halfway, and return its early rows and corrections."""
    return replay(
        EnrichmentJob(spark, scratch_path(spark, "enrichment")), data_dir, runs=2
    ).result()


def upsert_enriched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streaming join's output into a table and return the latest result for each trade."""
    return replay(
        EnrichedTableJob(spark, scratch_path(spark, "enrichment")), data_dir
    ).result()


def backfill_enriched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill incorrectly enriched trades in the streaming join's table and return the affected trades."""
    job = replay(EnrichedTableJob(spark, scratch_path(spark, "enrichment")), data_dir)
    return job.repair(CUSTOMER_UPDATES.recorded(spark, data_dir))


def latest_info_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to the latest customer record known at its arrival time."""
    return replay(
        LatestInfoJob(spark, scratch_path(spark, "latest-info")), data_dir
    ).result()


def customer_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer updates retained in state as of the final watermark."""
    return replay(
        CustomerStateJob(spark, scratch_path(spark, "customer-state")), data_dir, runs=2
    ).result()


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades that arrived behind the join's watermark, with the watermark at their arrival time."""
    late = replay(
        LateTradesJob(spark, scratch_path(spark, "late-trades")), data_dir
    ).result()
    return late.select("msg_id", "customer_id", "trade_ms", "watermark_ms")


def reorder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time trades with per-customer sequence numbers in event-time order."""
    ordered = replay(
        ReorderJob(spark, scratch_path(spark, "reorder")), data_dir
    ).result()
    return ordered.select("msg_id", "customer_id", "trade_ms", "seq_no")


def deduplicate_trades_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate trades that arrive within ten minutes of the previous occurrence."""
    return replay(
        ResentTradesJob(spark, scratch_path(spark, "resent")), data_dir
    ).result()


def _read_trades_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return TRADES.recorded(spark, data_dir), CUSTOMER_UPDATES.recorded(spark, data_dir)
