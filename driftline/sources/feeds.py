"""Input feed definitions and schemas.

A receiver records each feed as Parquet files. Every record gets an `arrived_at` ingestion
timestamp, which the jobs use as their clock. Most also get a `msg_id`, which is unique within the
feed and breaks ties. Columns ending in `_ms` are event times in epoch milliseconds; they are set by
producers, so they may hold arbitrary values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("arrived_at", "msg_id")


@dataclass(frozen=True)
class Feed:
    """A named input and its schema. `clock` is the timestamp column that orders the stream, if any."""

    name: str
    schema: str
    clock: str | None = "arrived_at"

    def path_in(self, data_dir: str) -> str:
        """Return the path of this feed's recording under `data_dir`."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def recorded(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this feed's full recording from `data_dir`."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all rows from a Parquet file, or recursively from a directory."""
        return spark.read.schema(self.schema).parquet(path, recursiveFileLookup=True)

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read `path` as a stream: existing files oldest first, then new files as they arrive."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path, recursiveFileLookup=True)


TRADES = Feed(
    "trades",
    "msg_id bigint, trade_ms bigint, customer_id bigint, trade_info string, arrived_at timestamp",
)
CUSTOMER_UPDATES = Feed(
    "customer_updates",
    "msg_id bigint, update_ms bigint, customer_id bigint, customer_info string, arrived_at timestamp",
)
FEED_MARKS = Feed(
    "feed_marks", "feed_name string, mark_ms bigint, arrived_at timestamp"
)
POSITION_LINES = Feed(
    "position_lines", "msg_id bigint, raw_line string, arrived_at timestamp"
)
BID_LINES = Feed("bid_lines", "msg_id bigint, raw_line string, arrived_at timestamp")
PLAYBACK_EVENTS = Feed(
    "playback_events", "event_ms bigint, user_id bigint, arrived_at timestamp"
)
MAP_EVENTS = Feed(
    "map_events",
    "event_ms bigint, user_id bigint, session_id bigint, arrived_at timestamp",
)
WATCHED_EVENTS = Feed(
    "watched_events", "msg_id bigint, entity_id bigint, arrived_at timestamp"
)
OBSERVATIONS = Feed(
    "observations",
    "msg_id bigint, sensor_id bigint, reading bigint, arrived_at timestamp",
)
COUNTER_TICKS = Feed(
    "counter_ticks",
    "msg_id bigint, feed_name string, tick_text string, arrived_at timestamp",
)
FOLDER_ENTRIES = Feed(
    "folder_entries",
    "rel_path string, is_dir boolean, created_at timestamp, file_text string",
    clock="created_at",
)
PERSONS = Feed(
    "persons", "person_id bigint, person_name string, ip_text string", clock=None
)
DOCUMENTS = Feed("documents", "text string", clock=None)
FEED_LANDINGS = Feed(
    "feed_landings",
    "feed_name string, cut_at timestamp, landed_at timestamp",
    clock="landed_at",
)


def row_index_column() -> Column:
    """Return a row's index within its file as `row_no`, to distinguish exact duplicates that have no ID."""
    return F.col("_metadata.row_index").alias("row_no")


def index_by_name(*feeds: Feed) -> dict[str, Feed]:
    """Return the feeds keyed by name, as the inputs of a job that reads each feed once."""
    return {feed.name: feed for feed in feeds}
