"""Trading on file feeds that can lag each other by an arbitrary amount."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.times import MIN_TIMESTAMP_US
from driftline.plans.trading.streams import TradingJob
from driftline.sources.feeds import (
    BID_LINES,
    FEED_LANDINGS,
    POSITION_LINES,
    index_by_name,
)
from driftline.streaming.incremental import MicroBatch
from driftline.streaming.watermark import Watermark

LINE_FEEDS = (POSITION_LINES.name, BID_LINES.name)


@dataclass(kw_only=True)
class LandedTradingJob(TradingJob):
    """Match bids only up to the time at which landing notices confirm both feeds are complete.

    A notice confirms that all of a feed's lines before `cut_at` have landed. The leading feed's lines
    are buffered with no timeout, so the trades match those of synchronized feeds. Each trade's
    `settled_at` is the landing time at which both feeds were complete past its bid, or null if the input ended first.
    """

    inputs = index_by_name(POSITION_LINES, BID_LINES, FEED_LANDINGS)
    unordered_inputs = (FEED_LANDINGS.name,)

    @property
    def follows_files(self) -> bool:
        """Always true: even without a batch limit, a file listing race can pick up a notice but miss its lines."""
        return True

    def complete_before_us(self, batch: MicroBatch) -> int:
        cutoffs_us = batch.memo.setdefault(
            "cuts_us", dict.fromkeys(LINE_FEEDS, MIN_TIMESTAMP_US)
        )
        for feed, mark_ms in (
            _to_watermark_marks(batch[FEED_LANDINGS.name])
            .groupBy("feed_name")
            .max("mark_ms")
            .collect()
        ):
            cutoffs_us[feed] = max(cutoffs_us[feed], (mark_ms + 1) * 1000)
        return min(cutoffs_us.values())

    def describe(self, batch: MicroBatch, trades: DataFrame) -> DataFrame:
        marks = batch.with_kept(
            "notices", _to_watermark_marks(batch[FEED_LANDINGS.name])
        )
        batch.keep(
            "notices",
            marks.filter(F.col("mark_ms") >= batch.released_before_us // 1000),
        )
        return Watermark(marks, LINE_FEEDS).reached_at(
            trades, F.unix_millis("arrived_at"), "settled_at"
        )


def _to_watermark_marks(notices: DataFrame) -> DataFrame:
    """Convert each landing notice to an arrival-time watermark one millisecond before its `cut_at`."""
    return notices.filter(F.col("feed_name").isin(*LINE_FEEDS)).select(
        "feed_name",
        (F.unix_millis("cut_at") - 1).alias("mark_ms"),
        F.timestamp_millis(F.unix_millis("landed_at")).alias("arrived_at"),
    )
