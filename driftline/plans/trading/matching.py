"""Match bids to positions by replaying parsed lines through one `Book` per symbol.

A position's first tick may be hours in the future. It is added to the symbol's timeline as a row
rather than stored in state, so a book holds only the active tick chains: at most one per
millisecond of a tick period. This keeps the state small and short-lived enough to split hot
symbols into slices.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StructType

from driftline.functions.numbers import LONG_MAX, WIDE_INTEGER
from driftline.operators.fold import fold_in_order
from driftline.plans.trading.book import (
    BID,
    HOLDING_SCHEMA,
    POSITION,
    TICK,
    TRADED,
    Book,
    Holding,
    Pricing,
)
from driftline.plans.trading.lines import is_position

TRADE_COLUMNS = ("msg_id", "arrived_at", "symbol", "quantity", "price")
POSITION_COLUMNS = (
    "symbol",
    "shares",
    "buy_price",
    "ask_price",
    "last_trade_price",
    "profit",
)

_EVENT_COLUMNS = ("kind", "at_ms", "msg_id", "quantity", "price", "due_ms")
_MATCH_SCHEMA = (
    "msg_id bigint, arrived_at timestamp, quantity bigint, price float, outcome string, "
    "position_msg_id bigint, held_quantity bigint, buy_price float, ask_price float"
)
_NULL_MATCH_ROW = tuple(None for _ in _MATCH_SCHEMA.split(","))


def match_bids(lines: DataFrame, pricing: Pricing = Pricing()) -> DataFrame:
    """Return every valid bid with its `outcome` and the holding and ask it was evaluated against."""
    return _match(
        _build_timeline(lines, pricing),
        partial(_BidMatcher, pricing=pricing, only_trades=False),
    )


def match_trades(lines: DataFrame, pricing: Pricing = Pricing()) -> DataFrame:
    """Return the rows of `match_bids` that resulted in a trade."""
    return _match(
        _build_timeline(lines, pricing), partial(_BidMatcher, pricing=pricing)
    )


def poll_holdings(
    lines: DataFrame, polls_ms: Sequence[int], pricing: Pricing = Pricing()
) -> DataFrame:
    """Snapshot all holdings at each `polled_at`, applying only lines and ticks strictly before it."""
    poller = partial(_HoldingPoller, pricing=pricing, polls_ms=sorted(polls_ms))
    return _fold(
        _build_timeline(lines, pricing),
        _EVENT_COLUMNS,
        poller,
        f"polled_at timestamp, {HOLDING_SCHEMA}",
    )


def trade_subtotals(lines: DataFrame, pricings: Sequence[Pricing]) -> DataFrame:
    """Compute trade subtotals for each pricing config, indexed by `setting`, in a single shuffle."""
    if len({(pricing.tick_every_ms, pricing.decays) for pricing in pricings}) != 1:
        raise ValueError("the pricings may differ only in their up and down steps")
    schema = f"setting int, n_trades bigint, volume {WIDE_INTEGER}, turnover double"
    return _fold(
        _build_timeline(lines, pricings[0]),
        _EVENT_COLUMNS,
        partial(_Backtest, pricings=pricings),
        schema,
    )


def resume_matching(
    lines: DataFrame,
    ticks: DataFrame,
    holdings: DataFrame,
    until_ms: int,
    pricing: Pricing,
) -> DataFrame:
    """Resume matching from `holdings`, applying the lines and ticks up to `until_ms`.

    Returns the rows of `match_trades`, plus one row per symbol whose `closing` column contains its
    final holding and active ticks.
    """
    return _match(
        _line_events(lines, pricing).unionByName(_tick_events(ticks)),
        partial(_ClosingMatcher, pricing=pricing, until_ms=until_ms),
        f"{_MATCH_SCHEMA}, closing struct<holding struct<{HOLDING_SCHEMA}>, ticks array<bigint>>",
        holdings.select("symbol", _holding_state_json().alias("saved")),
    )


def first_tick_ms(pricing: Pricing) -> Column:
    """Return when a position line's first tick is due, or `LONG_MAX` for other lines or if decay is off."""
    due_ms = F.try_add("expiration_ms", F.lit(pricing.tick_every_ms))
    return F.coalesce(due_ms, F.lit(LONG_MAX)) if pricing.decays else F.lit(LONG_MAX)


def future_ticks(lines: DataFrame, pricing: Pricing) -> DataFrame:
    """Return `symbol` and `due_ms` for first ticks that are due after their position arrives."""
    due_ms = first_tick_ms(pricing)
    has_future_tick = (
        is_position() & (due_ms > F.unix_millis("arrived_at")) & (due_ms < LONG_MAX)
    )
    return lines.filter(has_future_tick).select("symbol", due_ms.alias("due_ms"))


def _build_timeline(lines: DataFrame, pricing: Pricing) -> DataFrame:
    return _line_events(lines, pricing).unionByName(
        _tick_events(future_ticks(lines, pricing))
    )


def _line_events(lines: DataFrame, pricing: Pricing) -> DataFrame:
    return lines.select(
        "symbol",
        F.when(is_position(), POSITION).otherwise(BID).alias("kind"),
        F.unix_millis("arrived_at").alias("at_ms"),
        "msg_id",
        "quantity",
        "price",
        first_tick_ms(pricing).alias("due_ms"),
        F.unix_micros("arrived_at").alias("arrived_us"),
    )


def _tick_events(ticks: DataFrame) -> DataFrame:
    placeholders = {name: F.lit(0) for name in ("msg_id", "quantity", "arrived_us")}
    return ticks.withColumns(
        {
            "kind": F.lit(TICK),
            "at_ms": F.col("due_ms"),
            "price": F.lit(0).cast("float"),
            **placeholders,
        }
    )


def _match(
    events: DataFrame,
    machine_factory: Callable,
    schema: str = _MATCH_SCHEMA,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    return _fold(
        events, (*_EVENT_COLUMNS, "arrived_us"), machine_factory, schema, initial_state
    )


def _fold(
    events: DataFrame,
    input_columns: Sequence[str],
    machine_factory: Callable,
    schema: str,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    return fold_in_order(
        events,
        keys=["symbol"],
        order=["at_ms", "kind", "msg_id"],
        inputs=input_columns,
        machine=machine_factory,
        output=schema,
        initial=initial_state,
    )


def _serialize_book(book: Book) -> dict:
    return {"holding": book.holding and vars(book.holding), "ticks": book.ticks}


def _holding_state_json() -> Column:
    """Encode a holding row as JSON in the `_serialize_book` format. Prices are cast to double to stay exact."""
    fields = (
        F.col(field.name)
        .cast("double" if isinstance(field.dataType, FloatType) else field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(HOLDING_SCHEMA)
    )
    return F.to_json(
        F.struct(F.struct(*fields).alias("holding"), F.array().alias("ticks"))
    )


def _deserialize_book(saved: dict | None, pricing: Pricing) -> Book:
    if saved is None:
        return Book(pricing)
    # Spark serializes NaN and infinite values as JSON strings.
    fields = {
        name: float(v) if isinstance(v, str) else v
        for name, v in (saved["holding"] or {}).items()
    }
    return Book(pricing, Holding(**fields) if fields else None, saved["ticks"])


class _BidMatcher:
    """State machine that emits bid outcomes."""

    def __init__(self, saved: dict | None, pricing: Pricing, only_trades: bool = True):
        self.book = _deserialize_book(saved, pricing)
        self.only_trades = only_trades

    def run(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        for kind, at_ms, msg_id, quantity, price, due_ms, arrived_us in rows:
            match_result = self.book.apply(kind, at_ms, msg_id, quantity, price, due_ms)
            if match_result and (match_result[0] == TRADED or not self.only_trades):
                yield msg_id, arrived_us, quantity, price, *match_result

    def finish(self) -> Iterable[tuple]:
        return ()

    def save(self) -> dict:
        return _serialize_book(self.book)


class _ClosingMatcher(_BidMatcher):
    """State machine that emits trades, then a row whose last column is the book state at `until_ms`."""

    def __init__(self, saved: dict | None, pricing: Pricing, until_ms: int):
        super().__init__(saved, pricing)
        self.until_ms = until_ms

    def run(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        return ((*trade, None) for trade in super().run(rows))

    def finish(self) -> Iterable[tuple]:
        self.book.advance(self.until_ms)
        return [(*_NULL_MATCH_ROW, self.save())]


class _HoldingPoller:
    """State machine that emits a snapshot of the holding at each poll time."""

    def __init__(self, saved: dict | None, pricing: Pricing, polls_ms: Sequence[int]):
        self.book = _deserialize_book(saved, pricing)
        self.polls_ms = polls_ms
        self.n_polled = saved["n_polled"] if saved else 0

    def run(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        for kind, at_ms, msg_id, quantity, price, due_ms in rows:
            if (n_due := bisect_right(self.polls_ms, at_ms)) > self.n_polled:
                yield from self._poll(n_due)
            self.book.apply(kind, at_ms, msg_id, quantity, price, due_ms)

    def finish(self) -> Iterable[tuple]:
        return self._poll(len(self.polls_ms))

    def save(self) -> dict:
        return {**_serialize_book(self.book), "n_polled": self.n_polled}

    def _poll(self, n_due: int) -> Iterator[tuple]:
        if self.book.holding:
            for poll_ms in self.polls_ms[self.n_polled : n_due]:
                self.book.advance(poll_ms - 1)
                yield poll_ms * 1000, *self.book.holding.values()
        self.n_polled = n_due


class _Backtest:
    """State machine that maintains one book per pricing config and emits trade subtotals for each."""

    def __init__(self, saved: list | None, pricings: Sequence[Pricing]):
        self.books = list(
            map(_deserialize_book, saved or [None] * len(pricings), pricings)
        )

    def run(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        rows = list(rows)
        for pricing_index, book in enumerate(self.books):
            n_trades, volume, turnover = 0, 0, 0.0
            for kind, at_ms, msg_id, quantity, price, due_ms in rows:
                match_result = book.apply(kind, at_ms, msg_id, quantity, price, due_ms)
                if match_result and match_result[0] == TRADED:
                    n_trades += 1
                    volume += quantity
                    turnover += quantity * price
            if n_trades:
                yield pricing_index, n_trades, volume, turnover

    def finish(self) -> Iterable[tuple]:
        return ()

    def save(self) -> list:
        return [_serialize_book(book) for book in self.books]
