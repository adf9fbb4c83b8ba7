"""Trading rules for a single symbol, shared by batch replays, streaming jobs and the live job.

Prices are 32-bit floats and every operation rounds to float32, so sums must not be reassociated.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from ctypes import c_float
from dataclasses import dataclass

import numpy as np

from driftline.functions.numbers import LONG_MAX

# Event types, in the order they are applied within the same millisecond.
TICK, POSITION, BID = range(3)

# Bid outcomes.
NO_POSITION = "no_position"
TOO_LARGE = "too_large"
BELOW_ASK = "below_ask"
TRADED = "traded"

HOLDING_SCHEMA = (
    "position_msg_id bigint, shares bigint, buy_price float, ask_price float, "
    "last_trade_price float, profit float"
)


@dataclass(frozen=True)
class Pricing:
    """Pricing rules: the ask is the last price plus `up`. After a position expires, each tick subtracts `down`."""

    up: float = 0.10
    down: float = 0.10
    tick_every_ms: int = 3000
    decays: bool = True


@dataclass
class Holding:
    """A symbol's shares available for sale. Fields match `HOLDING_SCHEMA`."""

    position_msg_id: int
    shares: int
    buy_price: float
    ask_price: float
    last_trade_price: float
    profit: float

    def values(self) -> tuple:
        return tuple(vars(self).values())


class Book:
    """A symbol's holding and the timestamps of its pending ticks.

    While the ask is positive, each tick lowers it and schedules the next, acting as a recurring timer.
    A timer outlives the position that started it, and timers due at the same time are deduplicated.
    """

    def __init__(self, pricing: Pricing, holding: Holding | None = None, ticks=()):
        self.holding = holding
        self.ticks: list[int] = sorted(ticks)
        self._up = _float32(pricing.up)
        self._down = _float32(pricing.down)
        self._period = pricing.tick_every_ms

    def apply(
        self,
        event_type: int,
        event_ms: int,
        msg_id: int,
        quantity: int,
        price: float,
        due_ms: int,
    ) -> tuple | None:
        """Apply the symbol's next event.

        A position's first tick, at `due_ms`, fires here only if it is already due; otherwise it must
        be passed as a separate event. For a bid, return its outcome and the holding's state before the
        bid: position message id, shares, buy price and ask price.
        """
        if event_type == TICK:
            self.advance(event_ms - 1)
            self.schedule(event_ms)
            return None
        self.advance(event_ms)
        if event_type == BID:
            return self._bid(quantity, price)
        self.holding = Holding(
            msg_id, quantity, price, _float32(price + self._up), price, 0.0
        )
        if due_ms <= event_ms:
            self.schedule(due_ms)
            self.advance(event_ms)
        return None

    def schedule(self, due_ms: int) -> None:
        index = bisect_left(self.ticks, due_ms)
        if self.ticks[index : index + 1] != [due_ms]:
            self.ticks.insert(index, due_ms)

    def advance(self, until_ms: int) -> None:
        """Fire all ticks due at or before `until_ms`, computing their count instead of iterating over them."""
        if not self.ticks or self.ticks[0] > until_ms:
            return
        n_timers = bisect_right(self.ticks, until_ms)
        next_ticks, n_due = set(), 0
        for due_ms in self.ticks[:n_timers]:
            count = (until_ms - due_ms) // self._period + 1
            if (next_ms := due_ms + count * self._period) not in next_ticks:
                next_ticks.add(next_ms)
                n_due += count
        del self.ticks[:n_timers]
        if self.holding is None:
            return
        self.holding.ask_price, n_unused = _decay_ask(
            self.holding.ask_price, self._down, n_due
        )
        # Unused ticks (the ask was no longer positive) are the latest ones, and each stops its timer.
        for next_ms in sorted(next_ticks, reverse=True)[n_unused:]:
            self.schedule(next_ms)

    def _bid(self, quantity: int, price: float) -> tuple:
        holding = self.holding
        if holding is None:
            return NO_POSITION, None, None, None, None
        snapshot = (
            holding.position_msg_id,
            holding.shares,
            holding.buy_price,
            holding.ask_price,
        )
        if quantity > holding.shares:
            return TOO_LARGE, *snapshot
        if not price >= holding.ask_price:
            return BELOW_ASK, *snapshot
        margin = _float32(price - holding.buy_price)
        holding.profit = _float32(
            holding.profit + _float32(margin * float(np.float32(np.int64(quantity))))
        )
        holding.ask_price, holding.last_trade_price = _float32(price + self._up), price
        holding.shares -= quantity
        # A negative bid quantity can push the share count beyond 64 bits, which also closes the holding.
        if not 0 < holding.shares <= LONG_MAX:
            self.holding = None
        return TRADED, *snapshot


def _float32(number: float) -> float:
    return c_float(number).value


_SCALAR_TICK_THRESHOLD = 16
_TICK_CHUNK_SIZE = 65_536


def _decay_ask(ask: float, step: float, n_ticks: int) -> tuple[float, int]:
    """Subtract `step` once per tick while the ask is positive. Return the new ask and the unused tick count."""
    while n_ticks and ask > 0:
        next_ask = _float32(ask - step)
        if next_ask == ask:
            return ask, 0
        ask, n_ticks = next_ask, n_ticks - 1
        if n_ticks > _SCALAR_TICK_THRESHOLD and ask > _SCALAR_TICK_THRESHOLD * step:
            prices = np.full(
                min(n_ticks, int(ask / step), _TICK_CHUNK_SIZE) + 1, step, np.float32
            )
            prices[0] = ask
            prices = np.subtract.accumulate(prices)
            n_applied = int(np.count_nonzero(prices[:-1] > 0))
            ask = float(prices[n_applied])
            n_ticks = n_ticks - n_applied
    return ask, n_ticks
