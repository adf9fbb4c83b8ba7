"""Trading on live feeds, driven by wall-clock time."""

from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from driftline.plans.trading.streams import TradingJob
from driftline.sources.sockets import read_socket_lines

POSITION_ADDRESS = "localhost:2000"
BID_ADDRESS = "localhost:3000"


@dataclass(kw_only=True)
class LiveTradingJob(TradingJob):
    """Match bids against asks that decay in wall-clock time, even while both feeds are idle.

    Each line takes effect at its wall-clock ingestion time, so ticks fire between the lines
    of a batch regardless of batch size.
    """

    wall_clock_lag_ms: int | None = 0

    def start_on_sockets(
        self, position_address: str = POSITION_ADDRESS, bid_address: str = BID_ADDRESS
    ) -> StreamingQuery:
        """Connect to the two servers, each given as `host:port`, and run until stopped."""
        return self.start(
            position_lines=read_socket_lines(self.spark, position_address),
            bid_lines=read_socket_lines(self.spark, bid_address),
        )
