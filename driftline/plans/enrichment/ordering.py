"""Streaming jobs that clean the trade feed: late data routing, event-time ordering and deduplication."""

from dataclasses import dataclass

from pyspark.sql import functions as F

from driftline.functions.nulls import is_true
from driftline.functions.times import MINUTE_MS, add_millis
from driftline.operators.latest import latest_per_key
from driftline.operators.scan import running_max, running_sum, scan
from driftline.operators.timeline import Timeline
from driftline.plans.enrichment.join import JOINED_FEEDS, TRADE_COLUMNS
from driftline.sources.feeds import ARRIVAL_ORDER, FEED_MARKS, TRADES, index_by_name
from driftline.streaming.incremental import IncrementalJob, MicroBatch
from driftline.streaming.watermark import Watermark, is_late


@dataclass(kw_only=True)
class LateTradesJob(IncrementalJob):
    """Write trades that arrive behind the join's watermark to `late`, and all others to `on_time`."""

    inputs = index_by_name(TRADES, FEED_MARKS)
    main_output = "late"
    waits_for_input = False

    def step(self, batch: MicroBatch) -> None:
        trades = Watermark.in_batch(batch, JOINED_FEEDS).on_arrival(batch[TRADES.name])
        batch.emit("late", trades.filter(is_late(F.col("trade_ms"))))
        batch.emit(
            "on_time", trades.filter(~is_late(F.col("trade_ms"))).drop("watermark_ms")
        )


@dataclass(kw_only=True)
class ReorderJob(IncrementalJob):
    """Buffer trades until the feed's watermark reaches them, then number them per customer by event time.

    Writes to `ordered`. Trades that are late or have a null `trade_ms` or `customer_id` go to `set_aside`.
    """

    inputs = index_by_name(TRADES, FEED_MARKS)
    main_output = "ordered"

    def step(self, batch: MicroBatch) -> None:
        watermark = Watermark.in_batch(batch, [TRADES.name])
        is_incomplete = F.col("trade_ms").isNull() | F.col("customer_id").isNull()
        reject_reason = F.when(is_incomplete, "incomplete").when(
            is_late(F.col("trade_ms")), "late"
        )
        valid_trades = batch.set_aside(
            "set_aside", watermark.on_arrival(batch[TRADES.name]), reject_reason
        )
        ready_trades = batch.when_due(
            "held",
            valid_trades.drop("watermark_ms"),
            F.col("trade_ms"),
            watermark.complete_ms,
        )

        # A customer's stored count has a null event time, so it sorts first and offsets the sequence numbers.
        counters = self.state_table(
            "released", "customer_id bigint, n bigint", ["customer_id"]
        )
        ready_trades = ready_trades.withColumn("n", F.lit(1).cast("bigint"))
        rows = ready_trades.unionByName(
            batch.lookup(counters, ready_trades.select("customer_id")),
            allowMissingColumns=True,
        )
        timeline = Timeline.of(ready_trades, ["customer_id"], ["trade_ms", "msg_id"])
        sequenced = scan(rows, timeline, seq_no=running_sum(F.col("n")))
        batch.emit("ordered", sequenced.filter(F.col("msg_id").isNotNull()).drop("n"))
        batch.upsert(counters, rows.groupBy("customer_id").agg(F.sum("n").alias("n")))


@dataclass(kw_only=True)
class ResentTradesJob(IncrementalJob):
    """Drop duplicates that arrive within `memory_ms` of the previous occurrence; write the rest to `trades`.

    Unlike `dropDuplicatesWithinWatermark`, dropped duplicates also refresh the state TTL.
    """

    inputs = index_by_name(TRADES)
    main_output = "trades"
    waits_for_input = False

    memory_ms: int = 10 * MINUTE_MS

    def step(self, batch: MicroBatch) -> None:
        incoming = batch[TRADES.name]
        # Only reprocess trades from state that have a duplicate in this batch.
        dedup_key = F.struct(*TRADE_COLUMNS).alias("trade")
        seen_trades = batch.with_waiting("remembered", incoming.limit(0)).select(
            "*", dedup_key
        )
        matched_trades = seen_trades.join(
            incoming.select(dedup_key).distinct(), "trade", "left_semi"
        ).drop("trade")
        trades = incoming.withColumn("is_new", F.lit(True)).unionByName(
            matched_trades, allowMissingColumns=True
        )
        timeline = Timeline.of(trades, TRADE_COLUMNS, ARRIVAL_ORDER)
        occurrences = scan(
            trades,
            timeline,
            previous_at=running_max(F.col("arrived_at"), inclusive=False),
        )
        is_duplicate = is_true(
            F.col("arrived_at") < add_millis("previous_at", self.memory_ms)
        )
        batch.emit(
            "trades",
            occurrences.filter(F.col("is_new") & ~is_duplicate).drop(
                "is_new", "previous_at"
            ),
        )

        expires_at = add_millis("arrived_at", self.memory_ms)
        latest_occurrences = latest_per_key(
            incoming.filter(expires_at > batch.clock), TRADE_COLUMNS, ARRIVAL_ORDER
        )
        batch.wait(
            "remembered", latest_occurrences, F.unix_micros(expires_at), batch.clock_us
        )
