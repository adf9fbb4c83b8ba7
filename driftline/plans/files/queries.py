"""Text and file queries over a directory of recorded feeds. Outputs and state are written to scratch space."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from driftline.plans.files.counts import count_words
from driftline.plans.files.streams import (
    FrequentWordsJob,
    IngestJob,
    MissingMarkerJob,
    NewEntriesJob,
    RunningWordCountJob,
)
from driftline.sources.feeds import DOCUMENTS
from driftline.storage.scratch import scratch_path
from driftline.storage.tables import write_table
from driftline.streaming.replay import replay

WATCH_START = datetime(2025, 3, 10, 21, tzinfo=UTC)


def word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count occurrences of each word in the documents and write the result as a table."""
    return write_table(count_words(DOCUMENTS.recorded(spark, data_dir)), output)


def new_file_monitor(
    spark: SparkSession, data_dir: str, since: datetime = WATCH_START
) -> DataFrame:
    """Return the names of entries created directly in the watched directory at or after `since`."""
    return replay(
        NewEntriesJob(spark, scratch_path(spark, "new-entries"), since=since), data_dir
    ).result()


def new_file_ingest(
    spark: SparkSession, data_dir: str, since: datetime = WATCH_START
) -> DataFrame:
    """Ingest numbered lines from files created directly in the watched directory at or after `since`."""
    return replay(
        IngestJob(spark, scratch_path(spark, "lines"), since=since), data_dir
    ).result()


def new_file_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running word counts after all files have arrived."""
    return replay(
        RunningWordCountJob(spark, scratch_path(spark, "word-counts")), data_dir
    ).result()


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for at least 0.1% of the words in all files, using a fixed-size sketch."""
    return replay(
        FrequentWordsJob(spark, scratch_path(spark, "frequent-words")), data_dir
    ).result()


def missing_marker_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for data files whose completion marker did not arrive within a minute."""
    return replay(
        MissingMarkerJob(spark, scratch_path(spark, "markers")), data_dir
    ).result()
