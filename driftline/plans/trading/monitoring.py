"""Jobs that monitor the position and bid feeds without executing trades."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.times import MINUTE_MS, SECOND_MS
from driftline.operators.latest import latest_per_key
from driftline.operators.patterns import TIMEOUT, followed_by
from driftline.plans.trading.lines import (
    BIDS,
    POSITIONS,
    is_malformed,
    is_position,
    parse_lines,
    filter_valid_lines,
)
from driftline.sources.feeds import BID_LINES, POSITION_LINES, index_by_name
from driftline.storage.scratch import materialize
from driftline.storage.tables import KeyedTable
from driftline.streaming.incremental import IncrementalJob, MicroBatch
from driftline.streaming.job import UpsertJob


@dataclass(kw_only=True)
class UnansweredPositionsJob(IncrementalJob):
    """Emit an alert for each position line that receives no bid for its symbol within `timeout_ms`."""

    inputs = index_by_name(POSITION_LINES, BID_LINES)
    main_output = "alerts"

    timeout_ms: int = 10 * SECOND_MS

    def step(self, batch: MicroBatch) -> None:
        parsed = parse_lines(batch[POSITION_LINES.name], batch[BID_LINES.name])
        columns = ("feed_name", "msg_id", "symbol", "arrived_at")
        lines = batch.with_kept(
            "open",
            filter_valid_lines(materialize(parsed.select(*columns, "bad_field"))),
        )
        bids = lines.filter(~is_position())
        match_results = followed_by(
            lines.filter(is_position()),
            bids.select("symbol", "arrived_at"),
            on=["symbol"],
            order=["arrived_at"],
            within_ms=self.timeout_ms,
        )
        unmatched = materialize(
            match_results.filter(F.col("outcome") == TIMEOUT).select(
                *columns, "deadline"
            )
        )
        is_timed_out = F.col("deadline") <= batch.clock
        batch.emit("alerts", unmatched.filter(is_timed_out).drop("feed_name"))
        # A bid at the batch's final timestamp can still match a position with that timestamp in the next batch.
        last_bids = latest_per_key(
            bids.filter(F.col("arrived_at") >= batch.clock), ["symbol"], ["msg_id"]
        )
        batch.keep(
            "open",
            unmatched.filter(~is_timed_out).select(*columns).unionByName(last_bids),
        )


@dataclass(kw_only=True)
class FeedQualityJob(UpsertJob):
    """Maintain a table of total and malformed line counts per trading feed and minute.

    The `feed_quality` observed metrics report the counts for the latest batch. Late data is always
    counted, so windows are never evicted from Spark's state, which grows by two small rows a minute.
    """

    inputs = index_by_name(POSITION_LINES, BID_LINES)

    period_ms: int = MINUTE_MS

    @property
    def table(self) -> KeyedTable:
        schema = "feed_name string, minute_start timestamp, n_lines bigint, n_bad bigint, bad_share double"
        return KeyedTable(self.output_folder, schema, ["feed_name", "minute_start"])

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        parsed = parse_lines(streams[POSITION_LINES.name], streams[BID_LINES.name])
        metrics = []
        for feed in (POSITIONS, BIDS):
            is_from_feed = F.col("feed_name") == feed
            metrics.append(F.count_if(is_from_feed).alias(f"{feed}_lines"))
            metrics.append(
                F.count_if(is_from_feed & is_malformed()).alias(f"{feed}_bad")
            )
        return (
            parsed.observe("feed_quality", *metrics)
            .groupBy(
                "feed_name", F.window("arrived_at", f"{self.period_ms} milliseconds")
            )
            .agg(F.count("*").alias("n_lines"), F.count("bad_field").alias("n_bad"))
            .withColumns(
                {
                    "minute_start": F.col("window.start"),
                    "bad_share": F.col("n_bad") / F.col("n_lines"),
                }
            )
        )
