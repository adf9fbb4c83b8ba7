"""Streaming jobs that process the entries of a watched folder."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.nulls import is_true
from driftline.functions.text import lines, words
from driftline.functions.times import (
    MINUTE_MS,
    add_millis,
    epoch_micros,
    timestamp_literal,
)
from driftline.operators.partitions import repartition_if_few_splits
from driftline.sources.feeds import FOLDER_ENTRIES, index_by_name
from driftline.sources.watching import WatchOptions, watch_folder
from driftline.storage.scratch import materialize
from driftline.storage.tables import KeyedTable
from driftline.streaming.incremental import IncrementalJob, MicroBatch
from driftline.streaming.job import AppendJob, UpsertJob

MARKER_SUFFIX = ".done"

_WATCH_START_FILE = "_watch.json"


@dataclass(kw_only=True)
class FolderWatcher:
    """Mixin for jobs that read the `folder_entries` feed from a recording or a live folder."""

    inputs = index_by_name(FOLDER_ENTRIES)
    needs_subfolders = True
    needs_text = True

    watching: WatchOptions = WatchOptions()

    def entries_of(self, folder: str) -> DataFrame:
        """Return the job's input stream for a live folder."""
        return watch_folder(
            self.spark,
            folder,
            recursive=self.needs_subfolders,
            with_text=self.needs_text,
            how=self.watching,
        )


@dataclass(kw_only=True)
class NewEntriesJob(FolderWatcher, AppendJob):
    """Write the name of each top-level folder entry created at or after `since`.

    `since` defaults to the job's first start time, which is persisted so no entries are missed during downtime.
    """

    needs_subfolders = False
    needs_text = False

    since: datetime | None = None

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return self.new_entries(streams).select(
            F.col("rel_path").alias("entry_name"), "created_at"
        )

    def new_entries(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        is_new = F.col("created_at") >= timestamp_literal(
            epoch_micros(self._watch_start())
        )
        return streams[FOLDER_ENTRIES.name].filter(
            is_new & ~F.col("rel_path").contains("/")
        )

    def _watch_start(self) -> datetime:
        if self.since is not None:
            return self.since
        self.state_folder.publish_json(
            _WATCH_START_FILE, {"since": datetime.now(UTC).isoformat()}
        )
        return datetime.fromisoformat(
            self.state_folder.read_json(_WATCH_START_FILE)["since"]
        )


@dataclass(kw_only=True)
class IngestJob(NewEntriesJob):
    """Append each line of every new file to a table exactly once, with its source path and line number."""

    needs_text = True

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        lines_df = _filter_files(self.new_entries(streams)).select(
            "rel_path", F.posexplode(lines(F.col("file_text")))
        )
        line_no = F.col("pos").cast("bigint") + 1
        return lines_df.select(
            "rel_path", line_no.alias("line_no"), F.col("col").alias("line_text")
        )


@dataclass(kw_only=True)
class RunningWordCountJob(FolderWatcher, UpsertJob):
    """Maintain a table of each word's occurrence count, file count and first-seen time."""

    @property
    def table(self) -> KeyedTable:
        schema = (
            "word string, n_occurrences bigint, n_files bigint, first_seen_at timestamp"
        )
        return KeyedTable(self.output_folder, schema, ["word"])

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        # Prepend each file's distinct words to its full word list, so those rows count the file once per word.
        exploded_words = (
            _filter_files(streams[FOLDER_ENTRIES.name])
            .select("created_at", words(F.col("file_text")).alias("words"))
            .withColumn("distinct_words", F.array_distinct("words"))
            .withColumn("n_distinct", F.size("distinct_words"))
            .select(
                "created_at",
                "n_distinct",
                F.posexplode(F.concat("distinct_words", "words")),
            )
        )
        is_file_count_row = F.col("pos") < F.col("n_distinct")
        return exploded_words.groupBy(F.col("col").alias("word")).agg(
            F.count_if(~is_file_count_row).alias("n_occurrences"),
            F.count_if(is_file_count_row).alias("n_files"),
            F.min("created_at").alias("first_seen_at"),
        )


@dataclass(kw_only=True)
class FrequentWordsJob(FolderWatcher, IncrementalJob):
    """Track words with a relative frequency of at least `share`, using at most `capacity` counters.

    Implements the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", PODS 2012): add
    each batch's counts, then decrement all counters until at most `capacity` remain. Each word is
    undercounted by at most `1 / (capacity + 1)` of the total word count, regardless of batch boundaries.
    """

    unordered_inputs = (FOLDER_ENTRIES.name,)

    share: float = 0.001
    capacity: int = 8000

    def step(self, batch: MicroBatch) -> None:
        texts = repartition_if_few_splits(
            _filter_files(batch[FOLDER_ENTRIES.name]).select("file_text")
        )
        new_words = texts.select(
            F.explode(words(F.col("file_text"))).alias("word"),
            F.lit(1).cast("bigint").alias("n"),
        )
        counters = materialize(
            batch.with_kept("counters", new_words)
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        largest_evicted = (
            counters.orderBy(F.desc("n"))
            .limit(self.capacity + 1)
            .offset(self.capacity)
            .first()
        )
        decrement = largest_evicted.n if largest_evicted else 0
        retained_counters = counters.filter(F.col("n") > decrement).withColumn(
            "n", F.col("n") - decrement
        )
        batch.keep("counters", retained_counters, past_the_end=True)

        # The total word count is the sum of the counters plus all earlier decrements.
        n_counted, n_decremented = (
            counters.agg(F.sum("n"), F.sum(F.least("n", F.lit(decrement))))
            .fillna(0)
            .first()
        )
        batch.memo["n_words"] = batch.memo.get("n_cut", 0) + n_counted
        batch.memo["n_cut"] = batch.memo.get("n_cut", 0) + n_decremented
        batch.memo["max_shortfall"] = batch.memo.get("max_shortfall", 0) + decrement

    def result(self) -> DataFrame:
        """Return every word that may meet the `share` threshold, with a lower bound on its count."""
        memo = self.saved_memo()
        may_be_frequent = (F.col("n") + memo["max_shortfall"]) / max(
            memo["n_words"], 1
        ) >= self.share
        counters = self.kept("counters", "word string, n bigint")
        return counters.filter(may_be_frequent).withColumnRenamed("n", "n_occurrences")


@dataclass(kw_only=True)
class MissingMarkerJob(FolderWatcher, IncrementalJob):
    """Write an alert for each data file whose completion marker does not arrive within `timeout_ms`.

    A marker can arrive arbitrarily long before its file, so unmatched markers are kept in state.
    """

    main_output = "alerts"
    needs_text = False

    timeout_ms: int = MINUTE_MS

    def step(self, batch: MicroBatch) -> None:
        entries = _filter_files(batch[FOLDER_ENTRIES.name]).select(
            "rel_path", "created_at"
        )
        path = F.col("rel_path")
        is_marker = path.endswith(MARKER_SUFFIX)
        data_file_path = F.left(path, F.length(path) - len(MARKER_SUFFIX))
        markers = (
            entries.filter(is_marker)
            .select(data_file_path, "created_at")
            .toDF("rel_path", "marked_at")
        )

        marker_state = self.state_table(
            "spare_markers", "rel_path string, marked_at timestamp", ["rel_path"]
        )
        early_markers = batch.lookup(
            marker_state, entries.filter(~is_marker).select(path)
        )
        file_status = materialize(
            batch.with_kept("waiting_files", entries.filter(~is_marker))
            .unionByName(markers.union(early_markers), allowMissingColumns=True)
            .groupBy(path)
            .agg(
                F.min("created_at").alias("created_at"),
                F.min("marked_at").alias("marked_at"),
            )
        ).withColumn("deadline", add_millis("created_at", self.timeout_ms))

        has_file = F.col("created_at").isNotNull()
        unmarked_files = file_status.filter(
            has_file & ~is_true(F.col("marked_at") < F.col("deadline"))
        )
        is_overdue = F.col("deadline") <= batch.clock
        batch.emit("alerts", unmarked_files.filter(is_overdue).drop("marked_at"))
        batch.keep(
            "waiting_files", unmarked_files.filter(~is_overdue).select(*entries.columns)
        )
        batch.upsert(marker_state, file_status.filter(~has_file), delete=early_markers)


def _filter_files(entries: DataFrame) -> DataFrame:
    return entries.filter(~F.col("is_dir"))
