"""Run the trading jobs on a directory of recorded feeds. Outputs and state go to scratch storage."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.times import MINUTE_MS, epoch_micros, timestamp_literal
from driftline.plans.trading import reports
from driftline.plans.trading.book import Pricing
from driftline.plans.trading.fill_model import train_and_score_fill_model
from driftline.plans.trading.landings import LandedTradingJob
from driftline.plans.trading.lines import (
    parse_lines,
    quarantine,
    typed_bids,
    typed_positions,
    filter_valid_lines,
)
from driftline.plans.trading.live import LiveTradingJob
from driftline.plans.trading.matching import TRADE_COLUMNS, match_bids, match_trades
from driftline.plans.trading.monitoring import FeedQualityJob, UnansweredPositionsJob
from driftline.plans.trading.streams import (
    PositionTableJob,
    TradeBarsJob,
    TradingJob,
    look_up_positions,
)
from driftline.plans.trading.watch import PositionWatcher
from driftline.sources.feeds import BID_LINES, POSITION_LINES
from driftline.storage.scratch import materialize, scratch_path
from driftline.storage.tables import write_table
from driftline.streaming.replay import (
    replay_at_cutoffs,
    replay_by_landing_notices,
    read_recorded_inputs,
    replay,
)

WATCHLIST = ("QVORAX", "ZELMIQ", "XUNDRO", "NOSUCH")
HOURLY_POLLS = tuple(
    datetime(2025, 3, 10, 22, tzinfo=UTC) + timedelta(hours=hours) for hours in range(6)
)
HANDOVER_AT = datetime(2025, 3, 11, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 3, 11, 1, tzinfo=UTC)


def bids_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid bid lines as typed columns, including each bid's value."""
    return typed_bids(BID_LINES.recorded(spark, data_dir))


def positions_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid position lines as typed columns, including expiration time and value."""
    return typed_positions(POSITION_LINES.recorded(spark, data_dir))


def bad_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a table of malformed lines from both feeds, with their parse errors."""
    return write_table(quarantine(_read_parsed_lines(spark, data_dir)), output)


def trade_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades matched from the recorded lines with ask decay disabled."""
    return match_trades(
        _read_valid_lines(spark, data_dir), Pricing(decays=False)
    ).select(*TRADE_COLUMNS)


def trade_match_decay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pricing: Pricing = Pricing(),
) -> DataFrame:
    """Write and return a table of the trades the trading job would produce from the recorded lines."""
    return write_table(
        match_trades(_read_valid_lines(spark, data_dir), pricing).select(
            *TRADE_COLUMNS
        ),
        output,
    )


def bid_outcomes(
    spark: SparkSession, data_dir: str, pricing: Pricing = Pricing()
) -> DataFrame:
    """Return each bid's outcome (traded or rejection reason) and the holding and ask it was evaluated against."""
    return match_bids(_read_valid_lines(spark, data_dir), pricing).select(
        "msg_id", "symbol", "outcome", "position_msg_id", "held_quantity", "ask_price"
    )


def position_snapshot(
    spark: SparkSession, data_dir: str, pricing: Pricing = Pricing()
) -> DataFrame:
    """Return each symbol's shares, prices and profit at the end of the recording."""
    return reports.final_positions(_read_valid_lines(spark, data_dir), pricing)


def position_history(
    spark: SparkSession,
    data_dir: str,
    every_ms: int = 15 * MINUTE_MS,
    pricing: Pricing = Pricing(),
) -> DataFrame:
    """Return periodic snapshots of all holdings, every 15 minutes by default."""
    return reports.polled_positions(
        _read_valid_lines(spark, data_dir), every_ms, pricing
    )


def position_lot_profit(
    spark: SparkSession, data_dir: str, pricing: Pricing = Pricing()
) -> DataFrame:
    """Return the sales and realized profit for each position line."""
    return reports.lot_profits(_read_valid_lines(spark, data_dir), pricing)


def tick_size_backtest(
    spark: SparkSession, data_dir: str, steps_cents: Sequence[int] = (5, 10, 25)
) -> DataFrame:
    """Return trading totals for each combination of up and down steps (5, 10 and 25 cents by default)."""
    return reports.compare_tick_sizes(_read_valid_lines(spark, data_dir), steps_cents)


def trade_moving_price(
    spark: SparkSession, data_dir: str, size: int = 10, pricing: Pricing = Pricing()
) -> DataFrame:
    """Return the rolling mean price and total volume over each symbol's last `size` trades."""
    return reports.moving_prices(_read_valid_lines(spark, data_dir), size, pricing)


def exposure_over_time(
    spark: SparkSession, data_dir: str, pricing: Pricing = Pricing()
) -> DataFrame:
    """Return the count and total value of holdings per minute."""
    return reports.exposure_by_minute(_read_valid_lines(spark, data_dir), pricing)


def bid_fill_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Return the predicted fill probability and actual outcome for each bid at or after `cutoff`."""
    return train_and_score_fill_model(
        _read_valid_lines(spark, data_dir),
        cutoff,
        model_path or scratch_path(spark, "fill-model"),
    )


def trading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trading job with a restart halfway through and return its trades."""
    return replay(
        TradingJob(spark, scratch_path(spark, "trading")), data_dir, runs=2
    ).result()


def position_lookup(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Run the trading job and look up the holdings for `symbols` in its final state."""
    job = replay(TradingJob(spark, scratch_path(spark, "trading")), data_dir)
    return look_up_positions(spark, job.state_folder.path, symbols)


def position_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of current holdings that the trading job maintains through upserts."""
    return replay(
        PositionTableJob(spark, scratch_path(spark, "positions")), data_dir, runs=2
    ).result()


def trading_state_bootstrap(
    spark: SparkSession, data_dir: str, handover: datetime = HANDOVER_AT
) -> DataFrame:
    """Return the trades from a batch replay up to `handover` and from the stream that resumes from its state."""
    job = TradingJob(
        spark,
        scratch_path(spark, "trading"),
        state=scratch_path(spark, "trading-state"),
    )
    job.bootstrap(**read_recorded_inputs(job, data_dir), handover=handover)
    is_before_handover = F.col("arrived_at") < timestamp_literal(epoch_micros(handover))
    trades = replay(job, data_dir).result()
    return trades.withColumn(
        "made_by", F.when(is_before_handover, "replay").otherwise("stream")
    )


def trade_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute OHLCV bars for the trading job's trades."""
    return replay(TradeBarsJob(spark, scratch_path(spark, "bars")), data_dir).result()


def unanswered_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for position lines that receive no bid within ten seconds."""
    return replay(
        UnansweredPositionsJob(spark, scratch_path(spark, "unanswered")), data_dir
    ).result()


def feed_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and malformed-line rate per trading feed and minute."""
    return replay(
        FeedQualityJob(spark, scratch_path(spark, "feed-quality")), data_dir
    ).result()


def trading_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live job's trades, replaying the lines as received but from files instead of sockets."""
    return replay(
        LiveTradingJob(spark, scratch_path(spark, "live-trading")), data_dir
    ).result()


def skewed_landing_trades(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Replay lines in landing order, restarting twice by default, and return trades with their settlement times."""
    job = LandedTradingJob(spark, scratch_path(spark, "landed-trading"))
    for input_dirs in replay_by_landing_notices(
        job, read_recorded_inputs(job, data_dir), runs
    ):
        job.catch_up(**input_dirs)
    return job.finish().result()


def position_watch(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] = WATCHLIST,
    poll_times: Sequence[datetime] = HOURLY_POLLS,
) -> DataFrame:
    """Snapshot the holdings for `symbols` from the trading job's state as it reaches each of `poll_times`."""
    job = TradingJob(spark, scratch_path(spark, "trading"))
    watcher = PositionWatcher(
        spark, job.state_folder.path, symbols, scratch_path(spark, "polls")
    )
    cutoffs_us = dict.fromkeys(job.inputs, sorted(map(epoch_micros, poll_times)))
    for input_dirs, polled_at in zip_longest(
        replay_at_cutoffs(job, read_recorded_inputs(job, data_dir), cutoffs_us),
        sorted(poll_times),
    ):
        job.catch_up(**input_dirs)
        if polled_at:
            watcher.poll(polled_at)
    return watcher.result()


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(
        POSITION_LINES.recorded(spark, data_dir), BID_LINES.recorded(spark, data_dir)
    )


def _read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines, materialized after parsing because a replay scans them several times."""
    return filter_valid_lines(
        materialize(_read_parsed_lines(spark, data_dir).drop("raw_line"))
    )
