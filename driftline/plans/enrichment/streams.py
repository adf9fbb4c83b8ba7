"""Streaming joins of trades and customer updates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import LONG_MIN
from driftline.functions.times import MAX_TIMESTAMP_US, timestamp_literal
from driftline.operators.asof import asof_join
from driftline.plans.enrichment.join import (
    CORRECTED,
    EARLY,
    JOINED_FEEDS,
    UPDATE_ORDER_COLUMNS,
    TRADE_COLUMNS,
    customer_info_or_default,
    enrich_trades,
    is_corrected,
    join_known_updates,
    build_phase_rows,
    filter_valid_updates,
)
from driftline.sources.feeds import CUSTOMER_UPDATES, FEED_MARKS, TRADES, index_by_name
from driftline.storage.scratch import materialize
from driftline.storage.tables import KeyedTable
from driftline.streaming.incremental import IncrementalJob, MicroBatch
from driftline.streaming.watermark import Watermark, is_late

REPAIRED = "repaired"

# Phases in ascending precedence: a row from a later phase overwrites an earlier one, never the reverse.
_PHASES = (EARLY, CORRECTED, REPAIRED)


def latest_update_table(job: IncrementalJob, name: str) -> KeyedTable:
    """Return a state table that retains the latest update upserted for each customer."""
    return job.state_table(
        name, CUSTOMER_UPDATES.schema, ["customer_id"], precedence=UPDATE_ORDER_COLUMNS
    )


@dataclass(kw_only=True)
class CustomerStateJob(IncrementalJob):
    """Retain only the customer updates that future trades may need.

    State holds all updates at or above the watermark, plus each customer's latest update below it.
    """

    inputs = index_by_name(CUSTOMER_UPDATES, FEED_MARKS)

    def step(self, batch: MicroBatch) -> None:
        self.expire_updates(batch, Watermark.in_batch(batch, JOINED_FEEDS))

    def result(self) -> DataFrame:
        return self.kept_updates().select(
            "msg_id", "customer_id", "update_ms", "customer_info"
        )

    def kept_updates(self) -> DataFrame:
        """Return all updates retained in the job's state."""
        return self.settled.read().unionByName(
            self.waiting("recent_updates", CUSTOMER_UPDATES.schema)
        )

    @property
    def settled(self) -> KeyedTable:
        """State table holding each customer's latest update below the watermark."""
        return latest_update_table(self, "settled_updates")

    def expire_updates(self, batch: MicroBatch, watermark: Watermark) -> DataFrame:
        """Compact updates below the watermark into `settled`; return all incoming and previously buffered updates."""
        incoming = filter_valid_updates(batch[CUSTOMER_UPDATES.name])
        update_ms = F.col("update_ms")
        recent_updates = batch.with_waiting("recent_updates", incoming)
        if not batch.is_empty:
            cutoff_ms = (
                None
                if watermark.after_ms in (None, LONG_MIN)
                else watermark.after_ms - 1
            )
            expired = batch.with_waiting(
                "recent_updates",
                incoming.filter(update_ms < watermark.after),
                cutoff_ms,
            )
            batch.upsert(self.settled, expired)
            batch.wait(
                "recent_updates", incoming, update_ms, cutoff_ms, past_the_end=True
            )
        return recent_updates


@dataclass(kw_only=True)
class EnrichmentJob(CustomerStateJob):
    """Enrich each trade on arrival, and emit a correction if the result differs once the watermark reaches it.

    Early rows and corrections are appended to `changelog`. A trade that arrives behind the
    watermark is enriched only once, using the updates still in state.
    """

    inputs = index_by_name(TRADES, CUSTOMER_UPDATES, FEED_MARKS)
    main_output = "changelog"

    def step(self, batch: MicroBatch) -> None:
        watermark = Watermark.in_batch(batch, JOINED_FEEDS)
        recent_updates = self.expire_updates(batch, watermark)

        trades = self._trades_to_answer(batch, watermark)
        cutoffs = {
            "early": F.when(F.col("is_new"), F.col("arrived_at")),
            "final": F.col("settles_at"),
        }
        updates = recent_updates.unionByName(
            batch.lookup(self.settled, trades.select("customer_id"))
        )
        matched = join_known_updates(
            trades, updates, cutoffs, at="lookup_ms", sample_from=recent_updates
        )

        early_match = F.when(
            F.col("early.update_ms") <= F.col("trade_ms"), F.col("early")
        )
        info_columns = {
            "early_info": F.when(
                F.col("is_new"), customer_info_or_default(early_match)
            ).otherwise(F.col("early_info")),
            "final_info": customer_info_or_default(F.col("final")),
        }
        enriched = matched.withColumns(info_columns).drop(*cutoffs)
        is_final = F.col("settles_at").isNotNull()
        self.write(batch, enriched, is_final)

        pending = enriched.filter(F.col("may_change") & ~is_final).drop(
            "final_info", "settles_at"
        )
        pending = pending.withColumn("is_new", F.lit(False))
        batch.wait("waiting_trades", pending, F.col("trade_ms"), watermark.complete_ms)

    def write(self, batch: MicroBatch, enriched: DataFrame, is_final: Column) -> None:
        """Write the batch's early rows and corrections."""
        batch.emit(
            self.main_output,
            build_phase_rows(enriched, is_new=F.col("is_new"), is_final=is_final),
        )

    def result(self) -> DataFrame:
        return self.written(self.main_output).read()

    @staticmethod
    def _trades_to_answer(batch: MicroBatch, watermark: Watermark) -> DataFrame:
        """Return new trades and buffered trades now due, with `settles_at` set on those finalized in this batch."""
        trade_ms = F.col("trade_ms")
        watermark_ms = F.col("watermark_ms")
        incoming = watermark.on_arrival(batch[TRADES.name]).withColumns(
            {
                # Only the latest update below the watermark is retained, so a late trade matches it or nothing.
                "lookup_ms": F.greatest(
                    trade_ms, F.try_subtract(watermark_ms, F.lit(1))
                ),
                "may_change": ~is_late(trade_ms)
                & trade_ms.isNotNull()
                & F.col("customer_id").isNotNull(),
                "is_new": F.lit(True),
                "early_info": F.lit(None).cast("string"),
            }
        )
        trades = batch.with_waiting(
            "waiting_trades", incoming.drop("watermark_ms"), watermark.complete_ms
        )
        end_of_input = timestamp_literal(MAX_TIMESTAMP_US if batch.is_final else None)
        return watermark.reached_at(trades, trade_ms, "settles_at").withColumn(
            "settles_at",
            F.when(F.col("may_change"), F.coalesce("settles_at", end_of_input)),
        )


@dataclass(kw_only=True)
class EnrichedTableJob(EnrichmentJob):
    """Upsert early rows and corrections into the `enriched_trades` table, one row per trade."""

    @property
    def table(self) -> KeyedTable:
        schema = (
            "msg_id bigint, phase string, trade_ms bigint, customer_id bigint, trade_info string, "
            "customer_info string, revision int"
        )
        return KeyedTable(
            self.output_folder / "enriched_trades", schema, ["msg_id"], ["revision"]
        )

    def write(self, batch: MicroBatch, enriched: DataFrame, is_final: Column) -> None:
        latest_rows = build_phase_rows(
            enriched,
            is_new=F.col("is_new") & ~is_corrected(is_final),
            is_final=is_final,
        )
        batch.upsert(self.table, _with_revision(latest_rows), distinct=True)

    def result(self) -> DataFrame:
        return self.table.read().drop("revision")

    def repair(self, updates: DataFrame) -> DataFrame:
        """Overwrite results that differ from a join against all updates, and return the mismatches.

        Mismatches occur when a trade or its customer update arrived late. Run this only while the
        job is stopped. It is idempotent: a second run finds no mismatches.
        """
        streamed = (
            self.result()
            .drop("phase")
            .withColumnRenamed("customer_info", "streamed_info")
        )
        recomputed = enrich_trades(streamed, updates)
        mismatches = materialize(
            recomputed.filter(
                ~F.col("streamed_info").eqNullSafe(F.col("customer_info"))
            )
        )
        repairs = mismatches.select(
            "msg_id", F.lit(REPAIRED).alias("phase"), *TRADE_COLUMNS, "customer_info"
        )
        self.table.upsert(_with_revision(repairs), distinct=True)
        return mismatches.select(
            "msg_id",
            "customer_id",
            "streamed_info",
            F.col("customer_info").alias("complete_info"),
        )


@dataclass(kw_only=True)
class LatestInfoJob(IncrementalJob):
    """Enrich each trade with the latest customer record known on arrival, without history or corrections."""

    inputs = index_by_name(TRADES, CUSTOMER_UPDATES)
    main_output = "enriched_trades"
    waits_for_input = False

    def step(self, batch: MicroBatch) -> None:
        current_records = latest_update_table(self, "current_records")
        trades = batch[TRADES.name].select("msg_id", "customer_id", "arrived_at")
        updates = filter_valid_updates(batch[CUSTOMER_UPDATES.name])
        joined = asof_join(
            trades,
            updates.unionByName(
                batch.lookup(current_records, trades.select("customer_id"))
            ),
            on=["customer_id"],
            left_time=["arrived_at"],
            right_time=["arrived_at"],
            prefer=UPDATE_ORDER_COLUMNS,
        )
        info = customer_info_or_default(F.col("match")).alias("customer_info")
        batch.emit(
            self.main_output,
            joined.select("msg_id", "customer_id", "match.update_ms", info),
        )
        batch.upsert(current_records, updates)


def _with_revision(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "revision", F.array_position(F.lit(list(_PHASES)), F.col("phase"))
    )
