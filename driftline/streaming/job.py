"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass, field
from typing import ClassVar, Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from driftline.sources.feeds import Feed
from driftline.storage.folders import Folder
from driftline.storage.tables import AppendTable, KeyedTable, empty_table

Source = str | DataFrame

# Subdirectory of a job's state folder that holds Spark's checkpoint.
CHECKPOINT_DIR = "checkpoint"


@dataclass
class StreamJob(ABC):
    """A Structured Streaming query from named inputs to an output folder.

    `state` is where the job saves its progress, by default inside the output folder. A job started
    with existing state resumes from it without losing or duplicating output rows. Each batch reads
    all available files, or at most `files_per_batch` per input.
    """

    inputs: ClassVar[Mapping[str, Feed]]

    spark: SparkSession
    output: str
    state: str | None = None
    _: KW_ONLY
    interval_ms: int = 1000
    files_per_batch: int | None = None
    query: StreamingQuery | None = field(default=None, init=False)

    @abstractmethod
    def writer(self, streams: Mapping[str, DataFrame]) -> DataStreamWriter:
        """Build the stream writer, leaving the trigger and checkpoint location unset."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, **sources: Source) -> StreamingQuery:
        """Run until stopped, saving state every `interval_ms`.

        Pass each input by name, as a folder of Parquet files or as any streaming DataFrame.
        """
        return self._launch(sources, processingTime=f"{self.interval_ms} milliseconds")

    def catch_up(self, **sources: Source) -> Self:
        """Process the input that has arrived since the last run, then stop."""
        self._launch(sources, availableNow=True).awaitTermination()
        return self

    def finish(self) -> Self:
        """Mark the input as complete and flush any pending output."""
        return self

    def gauges(self) -> dict[str, Row]:
        """Return the latest value of each observed metric. Can be called while the job runs."""
        progress_updates = self.query.recentProgress if self.query else []
        return {
            name: value
            for progress in progress_updates
            if progress.numInputRows
            for name, value in progress.observedMetrics.items()
        }

    @property
    def output_folder(self) -> Folder:
        return Folder(self.spark, self.output)

    @property
    def state_folder(self) -> Folder:
        return (
            Folder(self.spark, self.state)
            if self.state
            else self.output_folder / "_state"
        )

    @property
    def checkpoint(self) -> Folder:
        return self.state_folder / CHECKPOINT_DIR

    def _launch(self, sources: Mapping[str, Source], **trigger) -> StreamingQuery:
        if sources.keys() != self.inputs.keys():
            raise ValueError(
                f"{type(self).__name__} needs the inputs {', '.join(self.inputs)}"
            )
        has_output = any(name[0] not in "._" for name in self.output_folder.names())
        if has_output and not self.state_folder.names():
            raise ValueError(
                f"{self.output} holds rows that this job's state knows nothing of"
            )
        streams = {name: self._open(name, source) for name, source in sources.items()}
        writer = self.writer(streams).option("checkpointLocation", self.checkpoint.path)
        self.query = writer.trigger(**trigger).start()
        return self.query

    def _open(self, name: str, source: Source) -> DataFrame:
        return (
            self.inputs[name].stream(self.spark, source, self.files_per_batch)
            if isinstance(source, str)
            else source
        )


@dataclass
class AppendJob(StreamJob):
    """A job that writes to Spark's built-in exactly-once Parquet sink."""

    @abstractmethod
    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Return the rows to write."""

    def writer(self, streams: Mapping[str, DataFrame]) -> DataStreamWriter:
        return (
            self.transform(streams)
            .writeStream.format("parquet")
            .option("path", self.output)
        )

    def result(self) -> DataFrame:
        empty_inputs = {
            name: empty_table(self.spark, feed.schema)
            for name, feed in self.inputs.items()
        }
        return self.output_folder.read(self.transform(empty_inputs).schema)


@dataclass
class UpsertJob(StreamJob):
    """A streaming aggregation in Spark's state store whose changed rows are upserted into a table.

    Spark runs a partial aggregation before the shuffle, so a hot key costs no more than any other.
    """

    @property
    @abstractmethod
    def table(self) -> KeyedTable:
        """The target table for upserts."""

    @abstractmethod
    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Return the aggregation, which must include all of the target table's columns."""

    def writer(self, streams: Mapping[str, DataFrame]) -> DataStreamWriter:
        return (
            self.transform(streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _upsert(self, changed_df: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(changed_df, batch_id):
            force_state_commit(changed_df)


@dataclass
class FanOutJob(StreamJob):
    """A job that reads its input once and writes several outputs, each with its own schema.

    If it stops between two writes, the batch is retried and only the missing writes run.
    """

    @abstractmethod
    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Return the stream that all outputs derive from."""

    @abstractmethod
    def outputs(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        """Return the rows that a batch appends to each output, keyed by output path."""

    def writer(self, streams: Mapping[str, DataFrame]) -> DataStreamWriter:
        stream = self.transform(streams)
        for path, output_df in self.outputs(stream).items():
            self.written(path).declare(output_df.schema)
        return stream.writeStream.foreachBatch(self._fan_out)

    def written(self, path: str) -> AppendTable:
        return AppendTable(Folder(self.spark, path))

    def _fan_out(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                for path, output_df in self.outputs(batch_df).items():
                    self.written(path).append(output_df, batch_id)
        finally:
            batch_df.unpersist()


def force_state_commit(batch_df: DataFrame) -> None:
    """Evaluate a batch whose output is already written, since Spark only commits state on evaluation."""
    batch_df.write.format("noop").mode("append").save()
