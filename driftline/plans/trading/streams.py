"""The streaming trading job and the jobs that build on its trades and holdings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.numbers import LONG_MIN, WIDE_INTEGER, try_cast_long
from driftline.functions.times import (
    MINUTE_MS,
    add_millis,
    epoch_micros,
    timestamp_literal,
    period_start,
)
from driftline.plans.trading.book import HOLDING_SCHEMA, Pricing
from driftline.plans.trading.lines import parse_lines, quarantine, filter_valid_lines
from driftline.plans.trading.matching import (
    POSITION_COLUMNS,
    TRADE_COLUMNS,
    future_ticks,
    resume_matching,
)
from driftline.sources.feeds import (
    ARRIVAL_ORDER,
    BID_LINES,
    POSITION_LINES,
    index_by_name,
)
from driftline.storage.folders import Folder
from driftline.storage.scratch import materialize, scratch_scope
from driftline.storage.tables import KeyedTable
from driftline.streaming.incremental import IncrementalJob, MicroBatch

# Name of the state table in which trading jobs expose their holdings to external readers.
POSITION_STATE = "position"

_HANDOVER_FILE = "_handover.json"


def holdings_table(state_folder: Folder, n_buckets: int = 1) -> KeyedTable:
    return KeyedTable(
        state_folder / POSITION_STATE,
        f"symbol string, {HOLDING_SCHEMA}",
        ["symbol"],
        n_buckets=n_buckets,
    )


def look_up_positions(
    spark: SparkSession, state_path: str, symbols: Sequence[str]
) -> DataFrame:
    """Read the current holdings for `symbols` from the state directory of a `TradingJob`.

    Safe to call while the job is running. Only the symbols' buckets are read, and symbols without
    a holding are omitted.
    """
    state_folder = Folder(spark, state_path)
    if not state_folder.exists():
        raise FileNotFoundError(f"no trading job keeps its state at {state_path}")
    return holdings_table(state_folder).find(symbols).select(*POSITION_COLUMNS)


@dataclass(kw_only=True)
class TradingJob(IncrementalJob):
    """Match bid lines against the decaying asks of position lines.

    Writes trades to `trades` and malformed lines to `quarantine`. State consists of the holdings,
    which `look_up_positions` reads, and the pending ticks. Each batch processes only the symbols
    that have a line or a tick in it.
    """

    inputs = index_by_name(POSITION_LINES, BID_LINES)
    main_output = "trades"
    waits_for_input = False

    pricing: Pricing = Pricing()

    def step(self, batch: MicroBatch) -> None:
        self._trade(batch, batch[POSITION_LINES.name], batch[BID_LINES.name])

    def bootstrap(
        self, position_lines: DataFrame, bid_lines: DataFrame, handover: datetime
    ) -> Self:
        """Replay the lines recorded before `handover` and save the resulting state.

        A stream started from this state reads only lines at or after `handover`. The filter is
        pushed down to the Parquet scan, so earlier lines can remain in the input.
        """
        handover_us = epoch_micros(handover)
        is_before_handover = F.col("arrived_at") < timestamp_literal(handover_us)
        batch = self.opening_batch()
        self.state_folder.publish_json(_HANDOVER_FILE, {"handover_us": handover_us})
        if self._handover_us() != handover_us:
            raise ValueError(
                f"{self.state_folder.path} was prepared for another hand-over"
            )
        with scratch_scope():
            self._trade(
                batch,
                position_lines.filter(is_before_handover),
                bid_lines.filter(is_before_handover),
            )
            batch.commit()
        return self

    def taken(self, rows: DataFrame) -> DataFrame:
        handover_us = self._handover_us()
        return (
            rows
            if handover_us is None
            else rows.filter(F.col("arrived_at") >= timestamp_literal(handover_us))
        )

    def describe(self, batch: MicroBatch, trades: DataFrame) -> DataFrame:
        """Hook for adding columns to a batch's trades before they are written."""
        return trades

    def follow_up(
        self,
        batch: MicroBatch,
        trades: DataFrame,
        upserts: DataFrame,
        deletes: DataFrame,
    ) -> None:
        """Hook for writing additional output from a batch's trades and its holding upserts and deletes."""

    def _trade(
        self, batch: MicroBatch, position_lines: DataFrame, bid_lines: DataFrame
    ) -> None:
        parsed = materialize(parse_lines(position_lines, bid_lines))
        lines = filter_valid_lines(parsed)
        # Outside wall-clock mode, only valid lines advance ticks, so malformed lines can't move a price.
        now = (
            F.max("arrived_at")
            if self.wall_clock_lag_ms is None
            else F.greatest(F.max("arrived_at"), batch.clock)
        )
        until_ms = lines.agg(F.coalesce(F.unix_millis(now), F.lit(LONG_MIN))).first()[0]
        new_ticks = future_ticks(lines, self.pricing)
        due_ms = F.col("due_ms")
        due_ticks = batch.with_waiting(
            "ticks", new_ticks.filter(due_ms <= until_ms), until_ms
        )

        table = holdings_table(self.state_folder, self.state_buckets)
        holdings = batch.lookup(
            table, lines.select("symbol").union(due_ticks.select("symbol"))
        )
        matched = materialize(
            resume_matching(lines, due_ticks, holdings, until_ms, self.pricing)
        )
        trades = matched.filter(F.col("closing").isNull()).select(*TRADE_COLUMNS)
        books = matched.filter(F.col("closing").isNotNull()).select(
            "symbol", "closing.*"
        )
        upserts = books.filter(F.col("holding").isNotNull()).select(
            "symbol", "holding.*"
        )
        deletes = books.filter(F.col("holding").isNull())

        batch.emit("trades", self.describe(batch, trades))
        batch.emit("quarantine", quarantine(parsed))
        batch.upsert(table, upserts, delete=deletes)
        batch.wait(
            "ticks",
            new_ticks.union(books.select("symbol", F.explode("ticks"))),
            due_ms,
            until_ms,
        )
        self.follow_up(batch, trades, upserts, deletes)

    def _handover_us(self) -> int | None:
        if (self.state_folder / _HANDOVER_FILE).exists():
            return self.state_folder.read_json(_HANDOVER_FILE)["handover_us"]
        return None


@dataclass(kw_only=True)
class PositionTableJob(TradingJob):
    """Match trades and maintain a `positions` table with one row per symbol that has a holding."""

    @property
    def table(self) -> KeyedTable:
        schema = (
            "symbol string, shares bigint, buy_price float, ask_price float, "
            "last_trade_price float, profit float"
        )
        return KeyedTable(self.output_folder / "positions", schema, ["symbol"])

    def follow_up(
        self,
        batch: MicroBatch,
        trades: DataFrame,
        upserts: DataFrame,
        deletes: DataFrame,
    ) -> None:
        batch.upsert(self.table, upserts, delete=deletes)

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass(kw_only=True)
class TradeBarsJob(TradingJob):
    """Match trades and write an OHLCV bar to `bars` for each symbol and completed period."""

    main_output = "bars"
    waits_for_input = True

    bar_ms: int = MINUTE_MS

    def follow_up(
        self,
        batch: MicroBatch,
        trades: DataFrame,
        upserts: DataFrame,
        deletes: DataFrame,
    ) -> None:
        # Treat each trade as a partial bar, so the same aggregation merges open bars from earlier batches.
        timestamped_price = F.struct(*ARRIVAL_ORDER, "price")
        aggregations = {
            "first": (timestamped_price, F.min),
            "last": (timestamped_price, F.max),
            "high_price": (F.col("price"), F.max),
            "low_price": (F.col("price"), F.min),
            "n_trades": (F.lit(1).cast("bigint"), F.sum),
            "volume": (F.col("quantity").cast(WIDE_INTEGER), F.sum),
            "turnover": (F.col("quantity") * F.col("price").cast("double"), F.sum),
        }
        partial_bars = trades.select(
            "symbol",
            period_start("arrived_at", self.bar_ms).alias("minute_start"),
            *(value.alias(name) for name, (value, _) in aggregations.items()),
        )
        bars = materialize(
            batch.with_kept("open_bars", partial_bars)
            .groupBy("symbol", "minute_start")
            .agg(
                *(
                    agg_fn(name).alias(name)
                    for name, (_, agg_fn) in aggregations.items()
                )
            )
        )
        is_closed = add_millis("minute_start", self.bar_ms) <= batch.clock
        batch.keep("open_bars", bars.filter(~is_closed))
        batch.emit(
            "bars",
            bars.filter(is_closed).select(
                "symbol",
                "minute_start",
                F.col("first.price").alias("open_price"),
                "high_price",
                "low_price",
                F.col("last.price").alias("close_price"),
                "n_trades",
                try_cast_long(F.col("volume")).alias("volume"),
                F.try_divide("turnover", F.col("volume").cast("double")).alias("vwap"),
            ),
        )
