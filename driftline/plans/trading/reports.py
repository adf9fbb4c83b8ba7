"""Reports built by replaying recorded lines. Each takes the valid lines from `lines.parse_lines`."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.numbers import (
    array_sum,
    floor_to_multiple,
    try_cast_long,
    wide_sum,
)
from driftline.functions.search import constant_array
from driftline.functions.times import MINUTE_MS
from driftline.operators.blocks import sum_covering_ranges
from driftline.operators.count_windows import sliding_count_windows
from driftline.plans.trading.book import BID, POSITION, Pricing
from driftline.plans.trading.lines import is_position
from driftline.plans.trading.matching import (
    POSITION_COLUMNS,
    match_trades,
    poll_holdings,
    trade_subtotals,
)
from driftline.sources.feeds import ARRIVAL_ORDER
from driftline.storage.scratch import materialize


def final_positions(lines: DataFrame, pricing: Pricing = Pricing()) -> DataFrame:
    """Return the holdings after applying the last line and every tick due by then."""
    last_ms = lines.agg(F.max(F.unix_millis("arrived_at"))).first()[0]
    polls_ms = [] if last_ms is None else [last_ms + 1]
    return poll_holdings(lines, polls_ms, pricing).select(*POSITION_COLUMNS)


def polled_positions(
    lines: DataFrame, every_ms: int = 15 * MINUTE_MS, pricing: Pricing = Pricing()
) -> DataFrame:
    """Return the holdings at the end of each period that contains at least one line."""
    # Safe to collect: one value per period, regardless of the number of lines.
    period_ends = lines.select(
        floor_to_multiple(F.unix_millis("arrived_at"), every_ms) + every_ms
    ).distinct()
    polls_ms = [row[0] for row in period_ends.collect()]
    return poll_holdings(lines, polls_ms, pricing).select(
        "polled_at", *POSITION_COLUMNS
    )


def lot_profits(lines: DataFrame, pricing: Pricing = Pricing()) -> DataFrame:
    """Return each position line's sales (including its final sale), realized profit and end state."""
    margin = F.col("price").cast("double") - F.col("buy_price").cast("double")
    sales = (
        match_trades(lines, pricing)
        .groupBy(F.col("position_msg_id").alias("msg_id"))
        .agg(
            F.count("*").alias("n_trades"),
            wide_sum(F.col("quantity")).alias("sold_quantity"),
            F.sum(margin * F.col("quantity")).alias("realized_profit"),
            F.bool_or(_remaining_shares().isNull()).alias("sold_out"),
        )
    )
    lots = lines.filter(is_position())
    latest_msg_id = F.max_by("msg_id", F.struct(F.unix_millis("arrived_at"), "msg_id"))
    latest_lots = lots.groupBy("symbol").agg(
        latest_msg_id.alias("msg_id"), F.lit(True).alias("in_force")
    )
    end_state = (
        F.when(F.col("sold_out"), "sold_out")
        .when(F.col("in_force"), "open")
        .otherwise("replaced")
    )
    return (
        lots.join(sales, "msg_id", "left")
        .join(latest_lots.drop("symbol"), "msg_id", "left")
        .select(
            "msg_id",
            "symbol",
            F.coalesce("n_trades", F.lit(0)).alias("n_trades"),
            try_cast_long(F.coalesce("sold_quantity", F.lit(0))).alias("sold_quantity"),
            F.coalesce("realized_profit", F.lit(0.0)).alias("realized_profit"),
            end_state.alias("end_state"),
        )
    )


def compare_tick_sizes(
    lines: DataFrame, steps_cents: Sequence[int] = (5, 10, 25)
) -> DataFrame:
    """Return the trade count, volume and turnover for each combination of up and down steps."""
    step_pairs = list(product(steps_cents, steps_cents))
    subtotals = trade_subtotals(
        lines, [Pricing(up / 100, down / 100) for up, down in step_pairs]
    )
    zero_subtotals = lines.sparkSession.range(len(step_pairs), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(0), F.lit(0), F.lit(0.0)
    )
    step_pair = F.get(constant_array(step_pairs, "array<int>"), F.col("setting"))
    return (
        subtotals.drop("symbol")
        .union(zero_subtotals)
        .groupBy(step_pair[0].alias("up_cents"), step_pair[1].alias("down_cents"))
        .agg(
            F.sum("n_trades").alias("n_trades"),
            try_cast_long(F.sum("volume")).alias("volume"),
            F.sum("turnover").alias("turnover"),
        )
    )


def moving_prices(
    lines: DataFrame, size: int = 10, pricing: Pricing = Pricing()
) -> DataFrame:
    """For each trade, return the mean price and total volume over its symbol's last `size` trades."""
    trades = materialize(
        match_trades(lines, pricing).select(
            "symbol", *ARRIVAL_ORDER, "quantity", "price"
        )
    )
    windows = sliding_count_windows(
        trades,
        keys=["symbol"],
        order=ARRIVAL_ORDER,
        value=F.struct("price", "quantity"),
        size=size,
    )
    price_sum = F.aggregate("window.price", F.lit(0.0), lambda acc, price: acc + price)
    return windows.select(
        "msg_id",
        "symbol",
        F.size("window").alias("n_trades"),
        (price_sum / F.size("window")).alias("mean_price"),
        try_cast_long(array_sum(F.col("window.quantity"))).alias("volume"),
    )


def exposure_by_minute(lines: DataFrame, pricing: Pricing = Pricing()) -> DataFrame:
    """Return the count and total cost basis of holdings at the end of each minute that contains a line."""
    minute = F.floor(F.unix_millis("arrived_at") / MINUTE_MS).alias("minute")
    first_minute, last_minute = (
        lines.select(minute).agg(F.min("minute"), F.max("minute")).fillna(0).first()
    )

    def to_holding_updates(
        df: DataFrame, kind: int, shares: Column, price_column: str
    ) -> DataFrame:
        sort_key = (
            F.unix_millis("arrived_at").alias("at_ms"),
            F.lit(kind).alias("kind"),
            "msg_id",
        )
        holding = F.struct(
            *sort_key,
            shares.alias("shares"),
            F.col(price_column).cast("double").alias("price")
        )
        return df.select("symbol", minute, holding.alias("holding"))

    position_updates = to_holding_updates(
        lines.filter(is_position()), POSITION, F.col("quantity"), "price"
    )
    trade_updates = to_holding_updates(
        match_trades(lines, pricing), BID, _remaining_shares(), "buy_price"
    )
    # After aggregating to one row per minute, even the hottest symbol is small enough for a plain window.
    per_minute = (
        position_updates.union(trade_updates)
        .groupBy("symbol", "minute")
        .agg(F.max("holding").alias("holding"))
    )
    next_change = F.lead("minute", default=last_minute + 1).over(
        Window.partitionBy("symbol").orderBy("minute")
    )
    shares = F.col("holding.shares")
    price = F.col("holding.price")
    is_finite = F.abs(price) < math.inf
    holding_intervals = (
        per_minute.withColumn("until", next_change)
        .filter(shares.isNotNull())
        .withColumns(
            {"open_symbols": F.lit(1), "total_value": F.when(is_finite, shares * price)}
        )
    )
    totals = sum_covering_ranges(
        lines.select(minute).distinct(),
        holding_intervals,
        point="minute",
        start="minute",
        end="until",
        values=["open_symbols", "total_value"],
        longest=last_minute + 1 - first_minute,
    )
    return totals.fillna(0).select(
        F.timestamp_millis(F.col("minute") * MINUTE_MS).alias("minute_start"),
        "open_symbols",
        "total_value",
    )


def _remaining_shares() -> Column:
    """Return the shares held after a trade, or null if the trade closed the holding."""
    return F.nullif(F.try_subtract("held_quantity", "quantity"), F.lit(0))
