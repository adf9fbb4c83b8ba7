"""Streaming jobs over counter feeds."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import floor_to_multiple, parse_int
from driftline.plans.counters.ticks import (
    finalize_windows,
    merge_windows,
    parse_valid_ticks,
    to_singleton_windows,
    with_previous_max,
)
from driftline.sources.feeds import COUNTER_TICKS, Feed, index_by_name
from driftline.storage.scratch import materialize
from driftline.streaming.incremental import IncrementalJob, MicroBatch
from driftline.streaming.job import AppendJob

PARSE_GAUGE = "parsed_ticks"


@dataclass(kw_only=True)
class UnionSumJob(IncrementalJob):
    """Union feeds of ascending ticks and write the sum of each window to `windows`.

    Event time is tracked after the union, so an idle feed does not block progress. A tick lower than
    any earlier one is late, and a window closes on the first tick past its end.
    """

    main_output = "windows"

    feeds: tuple[str, ...] = ("main", "standby")
    length_ms: int = 1

    @property
    def inputs(self) -> Mapping[str, Feed]:
        return dict.fromkeys(self.feeds, COUNTER_TICKS)

    def step(self, batch: MicroBatch) -> None:
        ticks = reduce(DataFrame.union, (batch[name] for name in self.feeds))
        previous_max = F.lit(batch.memo.get("highest")).cast("bigint")
        on_time_ticks = with_previous_max(ticks, []).filter(
            F.col("tick") == F.greatest("tick", "highest_before", previous_max)
        )
        windows = batch.with_kept(
            "open_window", to_singleton_windows(on_time_ticks, self.length_ms)
        )
        windows = materialize(merge_windows(windows))

        batch.memo["highest"] = (
            parse_valid_ticks(ticks)
            .agg(F.greatest(F.max("tick"), previous_max))
            .first()[0]
        )
        open_window_start = floor_to_multiple(
            F.lit(batch.memo["highest"]).cast("bigint"), self.length_ms
        )
        is_open = F.col("start_ms").eqNullSafe(open_window_start) & F.lit(
            not batch.is_final
        )
        batch.emit("windows", finalize_windows(windows.filter(~is_open)))
        batch.keep("open_window", windows.filter(is_open))


@dataclass(kw_only=True)
class ParseTicksJob(AppendJob):
    """Parse `tick_text` into a 32-bit `tick`. Invalid input yields null, or fails the job if `strict` is set.

    The `parsed_ticks` gauge reports `n_texts`, `n_bad` and `highest_tick` for the latest batch.
    """

    inputs = index_by_name(COUNTER_TICKS)

    strict: bool = False

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        tick = parse_int(F.col("tick_text"), strict=self.strict)
        parsed = streams[COUNTER_TICKS.name].select(
            "msg_id", "tick_text", tick.alias("tick")
        )
        return parsed.observe(
            PARSE_GAUGE,
            F.count("*").alias("n_texts"),
            F.count_if(F.col("tick").isNull()).alias("n_bad"),
            F.max("tick").alias("highest_tick"),
        )
