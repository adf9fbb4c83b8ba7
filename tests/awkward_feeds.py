"""Small synthetic feeds that cover the edge cases their schemas allow.

Each feed is skewed, with one hot key in about half of its rows. Timestamps lie on a coarse grid, so ties and
exact deadline hits are common, and cluster around the times at which jobs start, hand over and stop training.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from driftline.functions.numbers import LONG_MAX
from driftline.functions.times import HOUR_MS
from driftline.sources import feeds
from tests.feeds import at, epoch_ms, write_feed

ALL_FEEDS = [feed for feed in vars(feeds).values() if isinstance(feed, feeds.Feed)]

_BURSTS_MS = (0, 420_000, 900_000, 3 * HOUR_MS, 4 * HOUR_MS)

# Deliberately malformed or extreme field values.
_EDGE_CASE_QUANTITIES = [
    "0",
    "-3",
    "+4",
    "007",
    "",
    " 5",
    "3e2",
    "5.0",
    "9" * 19,
    "٥",
    str(2**53 + 1),
]
_EDGE_CASE_PRICES = [
    *("NaN", "-NaN", "Infinity", "-Infinity", "inf", "nan", "n/a", "", "."),
    *(
        "1.",
        ".9",
        "12e-1",
        "1.1f",
        "1.2D",
        "\t1.3 ",
        "0x1p0",
        "0x1.8p0",
        "0x1",
        "-0.5",
        "3000000",
        '"1.0"',
    ),
]
_EDGE_CASE_EXPIRIES = [
    "0",
    "-1000",
    "-3000",
    "-10000",
    "",
    "5ms",
    str(LONG_MAX),
    "3600000",
]
_EDGE_CASE_LINES = [
    "",
    ",,,",
    "HOT",
    "HOT,5",
    "HOT,,1.5",
    "HOT;5;1.5;0",
    "HOT,5,1.5,,",
    "HOT,5,1.5,3000,x",
    "A,5\n,1",
]
_EDGE_CASE_TICKS = [
    None,
    "",
    " 7",
    "7\n",
    "5.0",
    "0x1f",
    "-1",
    "+12",
    "0012",
    "9" * 20,
    "-2147483649",
    "-2147483648",
]
_EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        "\n",
        "---",
        "--x",
        "x--",
        "a\r\nb\rc\r\r\n\nlast",
        "one\n\n",
        "ends\r",
    ),
    *(
        "To be, or not to BE",
        "snake_case 42 café ÉTÉ",
        "İstanbul Kelvin",
        "same same\nsame\n",
    ),
]
_EDGE_CASE_CUSTOMER_INFOS = [
    None,
    "",
    "tier=",
    "tier=gold",
    "tier=gold;desk=a",
    "tier= Plus;desk=b",
    "Tier=gold",
    "desk=c;tier=x",
]
_EDGE_CASE_IP_ADDRESSES = [
    *(
        None,
        "",
        "192.168.0.40",
        "010.001.000.099",
        "0.0.0.0",
        "255.255.255.255",
        "256.1.1.1",
        "1.2.3",
    ),
    *(
        " 10.0.0.1",
        "10.0.0.1\n",
        "10.0.0.1:80",
        "::1",
        "host.invalid",
        "1.2.3.0004",
        "١.2.3.4",
        "1.2.3.4.5",
    ),
]


def write_empty_feeds(data_dir: Path) -> str:
    for feed in ALL_FEEDS:
        write_feed(feed, [], data_dir)
    return str(data_dir)


def write_edge_case_feeds(data_dir: Path, seed: int = 0) -> str:
    generator = _FeedGenerator(seed)
    for feed in ALL_FEEDS:
        rows = getattr(generator, feed.name)()
        generator.shuffle(rows)
        write_feed(feed, rows, data_dir)
    return str(data_dir)


class _FeedGenerator(random.Random):
    """Random row generator with one method per feed, named after that feed."""

    def trades(self) -> list[tuple]:
        def make_trade(ts: datetime) -> tuple:
            return (
                self._event_ms(ts),
                self._key(),
                self.choice([None, "", "buy", "Buy"]),
                ts,
            )

        resent_trades = [(1, 1, "resent", ts) for ts in self._moments(60)]
        return self._numbered([*map(make_trade, self._moments(500)), *resent_trades])

    def customer_updates(self) -> list[tuple]:
        return self._numbered(
            [
                (
                    self._event_ms(ts),
                    self._key(),
                    self.choice(_EDGE_CASE_CUSTOMER_INFOS),
                    ts,
                )
                for ts in self._moments(400)
            ]
        )

    def feed_marks(self) -> list[tuple]:
        feed_names = [
            "trades",
            "customer_updates",
            "playback_events",
            "map_events",
            "other",
        ]
        lags_ms = [0, 1, 3000, 3001, 5000, 20_000]
        watermarks = [
            (self.choice(feed_names), epoch_ms(ts) - self.choice(lags_ms), ts)
            for ts in self._moments(200)
        ]
        return watermarks + watermarks[:10]

    def feed_landings(self) -> list[tuple]:
        feed_names = ["position_lines", "bid_lines", "Bid_lines"]
        delays_ms = [0, 500, 60_000, 2 * HOUR_MS]
        cutoffs = [
            ts for ts in self._moments(90, whole_ms=True) if ts < at(4 * HOUR_MS)
        ]
        rows = [
            (
                self.choice(feed_names),
                ts,
                ts + timedelta(milliseconds=self.choice(delays_ms)),
            )
            for ts in cutoffs
        ]
        return rows + rows[:10]

    def position_lines(self) -> list[tuple]:
        def make_fields() -> list[str]:
            expiry = self._mostly(
                str(self.choice([500, 1000, 3000, 9000])), _EDGE_CASE_EXPIRIES
            )
            return [
                self._mostly(str(self.choice([4, 10, 30])), _EDGE_CASE_QUANTITIES),
                self._price(),
                expiry,
            ]

        return self._numbered(
            [
                (self._line(make_fields()), ts)
                for ts in self._moments(220, whole_ms=True)
            ]
        )

    def bid_lines(self) -> list[tuple]:
        def make_fields() -> list[str]:
            return [
                self._mostly(str(self.choice([1, 2, 4])), _EDGE_CASE_QUANTITIES),
                self._price(),
            ]

        return self._numbered(
            [
                (self._line(make_fields()), ts)
                for ts in self._moments(900, whole_ms=True)
            ]
        )

    def playback_events(self) -> list[tuple]:
        rows = [(self._event_ms(ts), self._key(), ts) for ts in self._moments(500)]
        return rows + rows[:20]

    def map_events(self) -> list[tuple]:
        def make_event(ts: datetime) -> tuple:
            user_id = self._key()
            session_id = self._mostly(
                10 * ((user_id or 0) // 2) + self.randrange(1, 4), [None, 0, -5]
            )
            return self._event_ms(ts), user_id, session_id, ts

        rows = list(map(make_event, self._moments(350)))
        return rows + rows[:20]

    def watched_events(self) -> list[tuple]:
        return self._numbered([(self._key(), ts) for ts in self._moments(900)])

    def observations(self) -> list[tuple]:
        def make_reading() -> int | None:
            typical_value = self.choice(
                [self.randrange(1000), self.randrange(895, 1001)]
            )
            return self._mostly(typical_value, [None, 900, 901, -9999, 4294967295])

        return self._numbered(
            [(self._key(), make_reading(), ts) for ts in self._moments(800)]
        )

    def counter_ticks(self) -> list[tuple]:
        def make_tick(ts: datetime) -> tuple:
            counter_value = (
                epoch_ms(ts) - epoch_ms(at(0)) - self.choice([0, 0, 0, 500, 2000])
            )
            feed_name = self._mostly("main", ["standby", "standby", "Main"])
            return feed_name, self._mostly(str(counter_value), _EDGE_CASE_TICKS), ts

        max_value_ticks = [("main", str(LONG_MAX), at(5 * HOUR_MS))] * 2
        return self._numbered([*map(make_tick, self._moments(600)), *max_value_ticks])

    def folder_entries(self) -> list[tuple]:
        rows = []
        for i, ts in enumerate(self._moments(150)):
            path = self.choice(["", "", "sub/", "sub/deep/"]) + self.choice(
                ["f", ".f", "_f", "Ü [1]%20"]
            )
            rows.append(
                (f"{path}{i}", self.random() < 0.1, ts, self.choice(_EDGE_CASE_TEXTS))
            )
            if (
                delay_ms := self.choice(
                    [None, -500_000, 0, 1000, 59_999, 60_000, 90_000]
                )
            ) is not None:
                marker_ts = at(epoch_ms(ts) - epoch_ms(at(0)) + delay_ms)
                rows.append((f"{path}{i}.done", self.random() < 0.1, marker_ts, ""))
        return [
            *rows,
            ("orphan.done", False, at(0), None),
            ("orphan.done.done", False, at(0), ""),
        ]

    def persons(self) -> list[tuple]:
        return [
            (i // 2, None, address) for i, address in enumerate(_EDGE_CASE_IP_ADDRESSES)
        ] * 2

    def documents(self) -> list[tuple]:
        return [(text,) for text in _EDGE_CASE_TEXTS * 2]

    def _moments(self, n_timestamps: int, whole_ms: bool = False) -> list[datetime]:
        jitter_ms = [-1, 1] if whole_ms else [-1, 1, -0.001, 0.25]
        return [
            at(
                self.choice(_BURSTS_MS)
                + 500 * self.randrange(-50, 50)
                + self._mostly(0, jitter_ms)
            )
            for _ in range(n_timestamps)
        ]

    def _event_ms(self, arrived_at: datetime) -> int | None:
        lag_ms = self.choice([0, 0, 500, 1000, 3000, 6000, 15_000, -2000])
        return self._mostly(
            epoch_ms(arrived_at) - lag_ms, [None, 0, -1, epoch_ms(arrived_at) - 420_000]
        )

    def _key(self) -> int | None:
        return self.choice([1] * 8 + [2, 2, 3, 4, -5, 0, None, self.randrange(6, 40)])

    def _price(self) -> str:
        return self._mostly(f"{self.randrange(4, 40) / 20:.2f}", _EDGE_CASE_PRICES)

    def _line(self, fields: list[str]) -> str:
        symbol = self.choice(
            ["HOT"] * 6 + ["A", "A", "a", "A ", "", "Ø", f"S{self.randrange(12)}"]
        )
        return (
            self.choice(_EDGE_CASE_LINES)
            if self.random() < 0.04
            else ",".join([symbol, *fields])
        )

    def _mostly(self, typical_value, edge_cases: list):
        return self.choice(edge_cases) if self.random() < 0.15 else typical_value

    def _numbered(self, rows: list[tuple]) -> list[tuple]:
        return [
            (msg_id, *row)
            for msg_id, row in zip(self.sample(range(-50, 5000), len(rows)), rows)
        ]
