"""Helpers for writing feeds as Parquet files and delivering them to a streaming job in batches."""

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from driftline.sources.feeds import Feed
from driftline.streaming.job import StreamJob

START = datetime(2025, 3, 10, 21, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Breaks arrival-time ties between feeds. Lower ranks sort first; unlisted feeds have rank 0.
_TIEBREAK_RANK = {"customer_updates": -1, "position_lines": -1, "feed_marks": 1}


def at(offset_ms: float) -> datetime:
    """Return the timestamp `offset_ms` milliseconds after `START`."""
    return START + timedelta(milliseconds=offset_ms)


def epoch_ms(ts: datetime) -> int:
    return START_MS + (ts - START) // timedelta(milliseconds=1)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, schema: str | Feed, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(getattr(schema, "schema", schema), rows))


def write_feed(feed: Feed, rows: Iterable[tuple], data_dir: Path) -> None:
    pq.write_table(arrow_table(feed.schema, rows), feed.path_in(str(data_dir)))


def read_feed(feed: Feed, data_dir: str) -> list[dict]:
    return pq.read_table(feed.path_in(data_dir)).to_pylist()


class InputFolders:
    """Landing directories for test data, one per job input."""

    def __init__(self, inputs: Mapping[str, Feed], base_dir: Path):
        self.inputs = inputs
        self.paths = {name: str(base_dir / "inbox" / name) for name in inputs}
        self._file_numbers = count()
        for path in self.paths.values():
            Path(path).mkdir(parents=True)

    def land(self, **rows: Sequence[tuple]) -> dict[str, str]:
        """Write a new Parquet file for each named input and return the paths of all input directories."""
        for name, new_rows in rows.items():
            staging_path = Path(self.paths[name]) / "_landing"
            pq.write_table(
                arrow_table(self.inputs[name].schema, new_rows), staging_path
            )
            file_number = next(self._file_numbers)
            os.utime(staging_path, (START.timestamp() + file_number,) * 2)
            staging_path.rename(staging_path.with_name(f"{file_number}.parquet"))
        return self.paths


def merge_by_arrival(
    inputs: Mapping[str, Feed], rows: Mapping[str, list[dict]]
) -> list[tuple[str, dict]]:
    """Merge all inputs into one list of (input name, row) pairs in arrival order."""

    def sort_key(entry: tuple[str, dict]) -> tuple:
        name, row = entry
        return (
            row[inputs[name].clock],
            _TIEBREAK_RANK.get(name, 0),
            row.get("msg_id", 0),
        )

    return sorted(((name, row) for name in inputs for row in rows[name]), key=sort_key)


def pieces(
    job: StreamJob, rows: Mapping[str, list[dict]], fractions: Sequence[float]
) -> Iterator[dict]:
    """Split the job's merged input into batches near the given fractions, between rows with equal arrival times.

    Rows are reversed within each batch, since results must not depend on their stored order.
    """
    merged = merge_by_arrival(job.inputs, rows)
    arrival_times = [row[job.inputs[name].clock] for name, row in merged]
    tie_indices = [
        i for i in range(1, len(merged)) if arrival_times[i - 1] == arrival_times[i]
    ]
    split_indices = [
        min(tie_indices, key=lambda i: abs(i - fraction * len(merged)))
        for fraction in fractions
    ]
    for start, stop in pairwise([0, *split_indices, len(merged)]):
        batch = merged[start:stop][::-1]
        yield {
            name: [tuple(row.values()) for source, row in batch if source == name]
            for name in job.inputs
        }
