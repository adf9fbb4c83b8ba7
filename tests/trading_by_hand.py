"""Tick-by-tick reference implementation of the trading rules, independent of the library's implementation."""

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from itertools import groupby, product

import numpy as np

from driftline.plans import expected_sql
from driftline.plans.trading import queries
from tests.comparing import connect_duckdb
from tests.feeds import epoch_ms

f32 = np.float32


@dataclass(frozen=True)
class OrderMessage:
    msg_id: int
    arrived_at: datetime
    symbol: str
    quantity: int
    price: float
    expiration_ms: int | None = None

    @property
    def is_bid(self) -> bool:
        return self.expiration_ms is None

    @property
    def ms(self) -> int:
        return epoch_ms(self.arrived_at)


@dataclass
class Lot:
    msg_id: int
    shares: int
    buy: np.float32
    ask: np.float32
    last: np.float32
    profit: np.float32


@dataclass
class MarketState:
    up: float = 0.10
    down: float = 0.10
    lots: dict[str, Lot] = field(default_factory=dict)
    ticks: dict[str, set[int]] = field(default_factory=lambda: defaultdict(set))
    bids: list[tuple[OrderMessage, str, Lot | None]] = field(default_factory=list)

    @np.errstate(all="ignore")
    def take(self, order: OrderMessage) -> None:
        self.fire_ticks(order.symbol, order.ms)
        price = f32(order.price)
        lot = self.lots.get(order.symbol)
        if not order.is_bid:
            self.lots[order.symbol] = Lot(
                order.msg_id, order.quantity, price, price + f32(self.up), price, f32(0)
            )
            self.ticks[order.symbol].add(order.expiration_ms + 3000)
            self.fire_ticks(order.symbol, order.ms)
        elif lot is None:
            self.bids.append((order, "no_position", None))
        elif order.quantity > lot.shares:
            self.bids.append((order, "too_large", replace(lot)))
        elif price >= lot.ask:
            self.bids.append((order, "traded", replace(lot)))
            lot.profit += (price - lot.buy) * f32(order.quantity)
            lot.shares, lot.ask, lot.last = (
                lot.shares - order.quantity,
                price + f32(self.up),
                price,
            )
            if lot.shares == 0:
                del self.lots[order.symbol]
        else:
            self.bids.append((order, "below_ask", replace(lot)))

    def fire_ticks(self, symbol: str, now_ms: int) -> None:
        pending_ticks = self.ticks[symbol]
        lot = self.lots.get(symbol)
        while pending_ticks and (due_ms := min(pending_ticks)) <= now_ms:
            pending_ticks.remove(due_ms)
            if lot and lot.ask > 0:
                is_ask_unchanged = lot.ask - f32(self.down) == lot.ask
                lot.ask -= f32(self.down)
                # If the ask is too large to change in float32, skip past now_ms to avoid firing decades of ticks.
                pending_ticks.add(
                    now_ms + 3000 - (now_ms - due_ms) % 3000
                    if is_ask_unchanged
                    else due_ms + 3000
                )

    def holdings(self, now_ms: int) -> list[tuple]:
        for symbol in self.lots:
            self.fire_ticks(symbol, now_ms)
        return [
            (symbol, lot.shares, *map(float, (lot.buy, lot.ask, lot.last, lot.profit)))
            for symbol, lot in self.lots.items()
        ]

    @property
    def trades(self) -> list[OrderMessage]:
        return [bid for bid, outcome, _ in self.bids if outcome == "traded"]


def sort_in_trading_order(orders: Iterable[OrderMessage]) -> list[OrderMessage]:
    return sorted(orders, key=lambda order: (order.ms, order.is_bid, order.msg_id))


class ReferenceResults:
    """Expected trading query results for a directory of recorded feeds, with methods named after the queries."""

    def __init__(self, data_dir: str):
        connection = connect_duckdb(data_dir)
        bids = connection.sql(expected_sql(queries.bids_good)).fetchall()
        positions = connection.sql(expected_sql(queries.positions_good)).fetchall()
        self.lines = sort_in_trading_order(
            [OrderMessage(*r[:5]) for r in bids]
            + [OrderMessage(*r[:5], r[8]) for r in positions]
        )
        self.landings = connection.sql(
            "SELECT feed_name, cut_at, landed_at FROM feed_landings"
        ).fetchall()
        self.market = self._replay()

    def trade_match_decay(self) -> list[tuple]:
        return [
            (t.msg_id, t.arrived_at, t.symbol, t.quantity, t.price)
            for t in self.market.trades
        ]

    trading_stream = trading_wall_clock = trade_match_decay

    def skewed_landing_trades(self) -> list[tuple]:
        def get_settled_at(arrived_at: datetime) -> datetime | None:
            landing_times = [
                min(
                    (
                        landed_at
                        for name, cut_at, landed_at in self.landings
                        if name == feed and cut_at > arrived_at
                    ),
                    default=None,
                )
                for feed in ("position_lines", "bid_lines")
            ]
            return max(landing_times) if all(landing_times) else None

        return [
            (*trade, get_settled_at(trade[1])) for trade in self.trade_match_decay()
        ]

    def position_watch(self) -> list[tuple]:
        rows = []
        for polled_at in queries.HOURLY_POLLS:
            market = MarketState()
            prior_orders = [
                order for order in self.lines if order.arrived_at < polled_at
            ]
            for order in prior_orders:
                market.take(order)
            holdings = market.holdings(prior_orders[-1].ms) if prior_orders else []
            rows += [
                (polled_at, *row) for row in holdings if row[0] in queries.WATCHLIST
            ]
        return rows

    def trading_state_bootstrap(self) -> list[tuple]:
        return [
            (*t, "replay" if t[1] < queries.HANDOVER_AT else "stream")
            for t in self.trade_match_decay()
        ]

    def bid_outcomes(self) -> list[tuple]:
        return [
            (
                bid.msg_id,
                bid.symbol,
                outcome,
                *((lot.msg_id, lot.shares, float(lot.ask)) if lot else [None] * 3),
            )
            for bid, outcome, lot in self.market.bids
        ]

    def position_snapshot(self) -> list[tuple]:
        return self.market.holdings(self.lines[-1].ms) if self.lines else []

    position_table_upsert = position_snapshot

    def position_lookup(self) -> list[tuple]:
        return [row for row in self.position_snapshot() if row[0] in queries.WATCHLIST]

    def position_history(self) -> list[tuple]:
        return [
            (_moment(end_ms), *row)
            for end_ms, rows in self._period_ends(900_000)
            for row in rows
        ]

    def exposure_over_time(self) -> list[tuple]:
        return [
            (
                _moment(end_ms - 60_000),
                len(rows),
                math.fsum(r[1] * r[2] for r in rows if math.isfinite(r[2])),
            )
            for end_ms, rows in self._period_ends(60_000)
        ]

    def position_lot_profit(self) -> list[tuple]:
        positions = [order for order in self.lines if not order.is_bid]
        latest_by_symbol = {order.symbol: order for order in positions}
        rows = []
        for order in positions:
            fills = [
                (b, lot)
                for b, outcome, lot in self.market.bids
                if outcome == "traded" and lot.msg_id == order.msg_id
            ]
            is_sold_out = any(bid.quantity == lot.shares for bid, lot in fills)
            end_state = (
                "sold_out"
                if is_sold_out
                else "open" if latest_by_symbol[order.symbol] is order else "replaced"
            )
            profit = sum(
                ((bid.price - order.price) * bid.quantity for bid, _ in fills), 0.0
            )
            rows.append(
                (
                    order.msg_id,
                    order.symbol,
                    len(fills),
                    sum(b.quantity for b, _ in fills),
                    profit,
                    end_state,
                )
            )
        return rows

    def tick_size_backtest(self) -> list[tuple]:
        rows = []
        for up_cents, down_cents in product((5, 10, 25), repeat=2):
            trades = self._replay(up=up_cents / 100, down=down_cents / 100).trades
            rows.append(
                (
                    up_cents,
                    down_cents,
                    len(trades),
                    _total_volume(trades),
                    _total_turnover(trades),
                )
            )
        return rows

    def trade_moving_price(self) -> list[tuple]:
        trades_by_symbol, rows = defaultdict(list), []
        for trade in self.market.trades:
            trades_by_symbol[trade.symbol].append(trade)
            window = trades_by_symbol[trade.symbol][-10:]
            rows.append(
                (
                    trade.msg_id,
                    trade.symbol,
                    len(window),
                    sum(t.price for t in window) / len(window),
                    _total_volume(window),
                )
            )
        return rows

    def trade_bars_stream(self) -> list[tuple]:
        trades_by_bar, rows = defaultdict(list), []
        for trade in self.market.trades:
            trades_by_bar[trade.symbol, _moment(trade.ms - trade.ms % 60_000)].append(
                trade
            )
        for key, trades in trades_by_bar.items():
            prices = [trade.price for trade in trades]
            volume = _total_volume(trades)
            vwap = _total_turnover(trades) / volume if volume else None
            rows.append(
                (
                    *key,
                    prices[0],
                    max(prices),
                    min(prices),
                    prices[-1],
                    len(trades),
                    volume,
                    vwap,
                )
            )
        return rows

    def _replay(self, **tick_sizes: float) -> MarketState:
        market = MarketState(**tick_sizes)
        for order in self.lines:
            market.take(order)
        return market

    def _period_ends(self, period_ms: int) -> Iterable[tuple[int, list[tuple]]]:
        market = MarketState()
        for period, orders in groupby(
            self.lines, key=lambda order: order.ms // period_ms
        ):
            for order in orders:
                market.take(order)
            end_ms = (period + 1) * period_ms
            yield end_ms, market.holdings(end_ms - 1)


def _moment(timestamp_ms: int) -> datetime:
    return datetime.fromtimestamp(timestamp_ms // 1000, UTC)


def _total_volume(trades: list[OrderMessage]) -> int:
    return sum(trade.quantity for trade in trades)


def _total_turnover(trades: list[OrderMessage]) -> float:
    return sum((trade.quantity * trade.price for trade in trades), 0.0)
