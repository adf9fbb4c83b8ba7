"""Source-provided watermarks.

A mark declares that its feed will send no more events at or below `mark_ms`. The watermark across
feeds is the minimum of their highest marks, and is undefined until every feed has sent one. It is
evaluated per row, using the marks that arrived strictly before it, regardless of batch boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.nulls import is_true, all_not_null
from driftline.functions.numbers import LONG_MAX
from driftline.functions.search import constant_array, count_at_most
from driftline.operators.asof import asof_join
from driftline.operators.scan import running_max, scan
from driftline.operators.timeline import Timeline
from driftline.sources.feeds import FEED_MARKS
from driftline.storage.scratch import materialize
from driftline.streaming.incremental import MicroBatch

# Session config: up to this many marks are inlined as literals in the query plan, which avoids
# shuffling the rows. Above this limit, rows and marks are joined like any two large tables.
MAX_INLINE_MARKS = "spark.driftline.maxInlineMarks"
_DEFAULT_MAX_INLINE_MARKS = 20_000


def watermark_advances(
    marks_df: DataFrame,
    feeds: Sequence[str],
    highest_before: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return `advanced_at` and `watermark_ms` for each time the watermark is first set or advances."""
    marks_df = marks_df.filter(F.col("feed_name").isin(*feeds))
    initial_marks = [_long_literal((highest_before or {}).get(feed)) for feed in feeds]
    running_maxes = {
        f"_feed{index}": running_max(
            F.when(F.col("feed_name") == feed, F.col("mark_ms"))
        )
        for index, feed in enumerate(feeds)
    }
    watermark = _min_across_feeds(
        [F.greatest(name, mark) for name, mark in zip(running_maxes, initial_marks)]
    )
    return (
        scan(
            marks_df,
            Timeline.of(marks_df, [], ["arrived_at", "mark_ms"]),
            **running_maxes,
        )
        .groupBy("arrived_at")
        .agg(F.max(watermark).alias("watermark_ms"))
        .filter(~F.col("watermark_ms").eqNullSafe(_min_across_feeds(initial_marks)))
        .groupBy("watermark_ms")
        .agg(F.min("arrived_at").alias("advanced_at"))
        .select("advanced_at", "watermark_ms")
    )


def is_late(event_ms: Column) -> Column:
    """Check whether `event_ms` is at or below the watermark added by `Watermark.on_arrival`."""
    return is_true(event_ms <= F.col("watermark_ms"))


class _WatermarkAdvance(NamedTuple):
    """The time at which the watermark advanced, and its new value."""

    micros: int
    value: int


class Watermark:
    """Tracks the combined watermark of a set of feeds over a batch of marks.

    `highest_before` holds each feed's highest mark from before the batch.
    """

    def __init__(
        self,
        marks_df: DataFrame,
        feeds: Sequence[str],
        highest_before: Mapping[str, int] | None = None,
        *,
        input_ends: bool = False,
    ):
        self._marks = marks_df.filter(F.col("feed_name").isin(*feeds))
        self._feeds = feeds
        self._input_ends = input_ends
        self._highest_before = dict(highest_before or {})
        self._highest = dict(self._highest_before)
        self._inline_steps: list[_WatermarkAdvance] | None = None

        limit = int(
            marks_df.sparkSession.conf.get(
                MAX_INLINE_MARKS, str(_DEFAULT_MAX_INLINE_MARKS)
            )
        )
        arrivals_df = self._marks.select(
            F.unix_micros("arrived_at").alias("micros"), "feed_name", "mark_ms"
        )
        if (
            len(
                earliest_marks := arrivals_df.orderBy("micros")
                .limit(limit + 1)
                .collect()
            )
            <= limit
        ):
            self._inline_steps = self._follow(earliest_marks)
        else:
            for feed, mark in self._marks.groupBy("feed_name").max("mark_ms").collect():
                self._raise(feed, mark)

    @classmethod
    def in_batch(cls, batch: MicroBatch, feeds: Sequence[str]) -> Watermark:
        """Build the watermark from a micro-batch's marks and save its state for the next batch."""
        marks_df = batch[FEED_MARKS.name]
        watermark = cls(
            marks_df, feeds, batch.memo.get("highest_marks"), input_ends=batch.is_final
        )
        batch.memo["highest_marks"] = watermark._highest
        return watermark

    @property
    def before(self) -> Column:
        """The watermark at the start of the batch, or null if undefined."""
        return _long_literal(self._value(self._highest_before))

    @property
    def after(self) -> Column:
        """The watermark at the end of the batch, or null if undefined."""
        return _long_literal(self.after_ms)

    @property
    def after_ms(self) -> int | None:
        return self._value(self._highest)

    @property
    def complete_ms(self) -> int | None:
        """The latest event time for which `has_reached` is true."""
        return LONG_MAX if self._input_ends else self.after_ms

    def has_reached(self, event_ms: Column) -> Column:
        """Check whether the end-of-batch watermark has reached `event_ms`. Always true at the end of input."""
        return F.lit(True) if self._input_ends else is_true(event_ms <= self.after)

    def on_arrival(self, rows: DataFrame) -> DataFrame:
        """Add `watermark_ms`, the watermark just before each row's arrival, or null if undefined."""
        before_arrival_us = F.unix_micros("arrived_at") - 1
        result_df = self._look_up(
            rows, before_arrival_us, "micros", "value", "watermark_ms", forward=False
        )
        return result_df.withColumn(
            "watermark_ms", F.coalesce("watermark_ms", self.before)
        )

    def reached_at(
        self, rows: DataFrame, event_ms: Column, output_col: str
    ) -> DataFrame:
        """Add the time of the batch's first watermark advance to `event_ms` or beyond."""
        result_df = self._look_up(
            rows, event_ms, "value", "micros", output_col, forward=True
        )
        return result_df.withColumn(output_col, F.timestamp_micros(output_col))

    def next_advance(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the time of the first watermark advance at or after each row's arrival."""
        arrival_us = F.unix_micros("arrived_at")
        result_df = self._look_up(
            rows, arrival_us, "micros", "micros", output_col, forward=True
        )
        return result_df.withColumn(output_col, F.timestamp_micros(output_col))

    def _raise(self, feed: str, mark: int) -> None:
        self._highest[feed] = max(mark, self._highest.get(feed, mark))

    def _value(self, highest_marks: Mapping[str, int]) -> int | None:
        return (
            min(highest_marks.values())
            if len(highest_marks) == len(self._feeds)
            else None
        )

    def _follow(self, marks: Sequence[tuple[int, str, int]]) -> list[_WatermarkAdvance]:
        """Apply marks already sorted by arrival time and return the resulting watermark advances."""
        advances = {}
        for micros, feed, mark in marks:
            previous = self._value(self._highest)
            self._raise(feed, mark)
            if (value := self._value(self._highest)) != previous:
                advances[micros] = value
        return [_WatermarkAdvance(*advance) for advance in advances.items()]

    @cached_property
    def _step_table(self) -> DataFrame:
        advances_df = watermark_advances(self._marks, self._feeds, self._highest_before)
        return materialize(
            advances_df.select(F.unix_micros("advanced_at"), "watermark_ms").toDF(
                *_WatermarkAdvance._fields
            )
        )

    def _look_up(
        self,
        rows: DataFrame,
        probe: Column,
        key_field: str,
        value_field: str,
        output_col: str,
        *,
        forward: bool,
    ) -> DataFrame:
        """Add `value_field` of the matching watermark advance as `output_col`, using an as-of lookup.

        Matches the last advance with `key_field <= probe`, or if `forward`, the first with `key_field >= probe`.
        """
        if self._inline_steps is None:
            joined_df = asof_join(
                rows.withColumn("_probe", probe),
                self._step_table,
                on=[],
                left_time=["_probe"],
                right_time=[key_field],
                forward=forward,
                into=output_col,
            )
            return materialize(
                joined_df.withColumn(output_col, F.col(output_col)[value_field]).drop(
                    "_probe"
                )
            )
        pairs = [
            (getattr(advance, key_field), getattr(advance, value_field))
            for advance in self._inline_steps
        ]
        if forward:
            pairs, probe = [
                (~key, value) for key, value in reversed(pairs)
            ], F.bitwise_not(probe)
        index = count_at_most([key for key, _ in pairs], probe) - 1
        return rows.withColumn(
            output_col, F.get(constant_array([value for _, value in pairs]), index)
        )


def _long_literal(value: int | None) -> Column:
    return F.lit(value).cast("bigint")


def _min_across_feeds(marks: Sequence[Column]) -> Column:
    """Return the minimum mark, or null if any feed has none."""
    return F.when(all_not_null(*marks), reduce(F.least, marks))
