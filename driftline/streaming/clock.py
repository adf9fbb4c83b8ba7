"""Track the read progress of each input of a job and the arrival-time watermark across all of them.

Spark rate-limits each input independently, so one can run hours ahead of another. An idle input
must not hold back the watermark, but one with a backlog of unread files must. The two cases are
distinguished by checking for rows in the files that come after the last one read.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.times import MIN_TIMESTAMP_US


class ArrivalStats(NamedTuple):
    """Arrival time range of a batch's rows from one input, or from one file if the input's files are tracked."""

    input: str
    file: tuple[int, int] | None
    earliest_us: int | None
    latest_us: int | None


def file_identity() -> Column:
    """Return a struct of the source file's modification time (the order streams read in) and path hash."""
    modified_ms = F.unix_millis("_metadata.file_modification_time")
    return F.struct(
        modified_ms.alias("modified_ms"),
        F.xxhash64("_metadata.file_path").alias("path_hash"),
    )


@dataclass
class ArrivalClock:
    """Arrival-time watermark: no more rows will arrive before `now_us`. All fields are JSON-serializable."""

    now_us: int | None = None
    reached_us: dict[str, int] = field(default_factory=dict)
    # Per input, the most recently read files that share the same modification time.
    last_files: dict[str, list[list[int]]] = field(default_factory=dict)

    def take(self, arrival_stats: Iterable[ArrivalStats]) -> None:
        """Update each input's read progress from a batch's arrival stats."""
        for input_name, file_id, _, latest_us in sorted(
            arrival_stats, key=lambda stats: stats.file or ()
        ):
            self.reached_us[input_name] = max(
                latest_us, self.reached_us.get(input_name, latest_us)
            )
            if file_id:
                same_mtime_files = [
                    other
                    for other in self.last_files.get(input_name, [])
                    if other[0] == file_id[0]
                ]
                self.last_files[input_name] = [*same_mtime_files, list(file_id)]

    def unread(
        self, input_name: str, input_df: DataFrame, arrival_us: Column
    ) -> DataFrame:
        """Filter the full contents of an input's directory to the rows the stream hasn't read yet."""
        if not (files := self.last_files.get(input_name)):
            return input_df
        file_id = file_identity()
        is_unread_file = (file_id["modified_ms"] >= files[0][0]) & ~file_id[
            "path_hash"
        ].isin([file[1] for file in files])
        return input_df.filter(
            is_unread_file & (arrival_us >= self.reached_us[input_name])
        )

    def reached_by(self, input_name: str) -> int:
        return self.reached_us.get(input_name, MIN_TIMESTAMP_US)

    def advance(
        self,
        inputs: Collection[str],
        max_lag_us: int,
        wall_clock_us: int | None,
        limit_us: int,
    ) -> None:
        """Advance the watermark, but not past `limit_us`.

        The target is the latest of the slowest input, `max_lag_us` behind the fastest, and `wall_clock_us` if given.
        """
        candidates_us = [] if wall_clock_us is None else [wall_clock_us]
        if self.reached_us:
            candidates_us += [
                max(self.reached_us.values()) - max_lag_us,
                min(map(self.reached_by, inputs)),
            ]
        if candidates_us:
            watermark_us = min(max(candidates_us), limit_us)
            self.now_us = (
                watermark_us if self.now_us is None else max(watermark_us, self.now_us)
            )
