"""Track each sensor's latest reading in streaming state, across a state migration, and in a keyed table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from driftline.functions.nulls import is_true, all_not_null
from driftline.sources.feeds import ARRIVAL_ORDER, OBSERVATIONS, index_by_name
from driftline.storage.folders import Folder
from driftline.storage.tables import AppendTable, KeyedTable, empty_table
from driftline.streaming.incremental import IncrementalJob, MicroBatch
from driftline.streaming.job import CHECKPOINT_DIR, StreamJob, force_state_commit

LAST_VALUE_STATE = "lastValue"


def read_last_values(spark: SparkSession, state_path: str) -> DataFrame:
    """Read each sensor's latest reading and message ID from the state folder of a `LastValueJob`."""
    checkpoint = Folder(spark, state_path) / CHECKPOINT_DIR
    if not checkpoint.exists():
        raise FileNotFoundError(f"no job keeps its state at {state_path}")
    if not (checkpoint / "commits").names():
        return empty_table(
            spark, "sensor_id bigint, last_reading bigint, last_msg_id bigint"
        )
    state_df = (
        spark.read.format("statestore").load(checkpoint.path).select("key.*", "value.*")
    )
    last_value = F.col(LAST_VALUE_STATE)
    return state_df.toDF("sensor_id", LAST_VALUE_STATE).select(
        "sensor_id",
        last_value["reading"].alias("last_reading"),
        last_value["msg_id"].alias("last_msg_id"),
    )


@dataclass(kw_only=True)
class LastValueJob(StreamJob):
    """Pass readings through to the output and track each sensor's latest in Spark's state store.

    `keep_if` is a SQL filter applied after the stateful operator. Like any stateless step, it can be
    added or changed between runs without losing state.
    """

    inputs = index_by_name(OBSERVATIONS)

    keep_if: str | None = None

    def writer(self, streams: Mapping[str, DataFrame]) -> DataStreamWriter:
        readings = streams[OBSERVATIONS.name]
        # Aggregate state separately from the pass-through rows to shuffle only one row per sensor and task.
        last_values = (
            readings.filter(all_not_null("sensor_id"))
            .groupBy("sensor_id")
            .agg(F.max(F.struct(*ARRIVAL_ORDER, "reading")).alias(LAST_VALUE_STATE))
        )
        readings_and_state = readings.unionByName(last_values, allowMissingColumns=True)
        return readings_and_state.writeStream.outputMode("update").foreachBatch(
            self._pass_through
        )

    def result(self) -> DataFrame:
        return read_last_values(self.spark, self.state_folder.path)

    @property
    def passed_through(self) -> AppendTable:
        return AppendTable(self.output_folder)

    def _pass_through(self, batch: DataFrame, batch_id: int) -> None:
        readings = batch.filter(F.col(LAST_VALUE_STATE).isNull()).drop(LAST_VALUE_STATE)
        if self.keep_if is not None:
            readings = readings.filter(self.keep_if)
        if not self.passed_through.append(readings, batch_id):
            force_state_commit(batch)


@dataclass(kw_only=True)
class ReadingChangeJob(IncrementalJob):
    """Successor to `LastValueJob` that also tracks each sensor's previous reading and reading count."""

    inputs = index_by_name(OBSERVATIONS)
    waits_for_input = False

    @property
    def sensors(self) -> KeyedTable:
        schema = (
            "sensor_id bigint, last_reading bigint, previous_reading bigint, "
            "n_since_upgrade bigint, migrated boolean"
        )
        return self.state_table("sensors", schema, ["sensor_id"])

    def take_over_from(self, old_state_path: str) -> Self:
        """Migrate the saved state of a stopped `LastValueJob` into this job's initial state."""
        new_columns = {
            "previous_reading": F.lit(None),
            "n_since_upgrade": F.lit(0),
            "migrated": F.lit(True),
        }
        batch = self.opening_batch()
        batch.upsert(
            self.sensors,
            read_last_values(self.spark, old_state_path).withColumns(new_columns),
        )
        batch.commit()
        return self

    def step(self, batch: MicroBatch) -> None:
        readings = batch[OBSERVATIONS.name].filter(all_not_null("sensor_id"))
        counts = readings.groupBy("sensor_id").count()
        # Spark applies the row_number limit before the shuffle, which avoids skew from hot sensors.
        recency_rank = F.row_number().over(
            Window.partitionBy("sensor_id").orderBy(*map(F.desc, ARRIVAL_ORDER))
        )
        last_two = (
            readings.withColumn("age", recency_rank)
            .filter(F.col("age") <= 2)
            .groupBy("sensor_id")
            .agg(
                F.min_by("reading", "age").alias("newest"),
                F.max_by("reading", "age").alias("second"),
            )
        )
        prior_state = batch.lookup(self.sensors, readings.select("sensor_id"))
        previous_reading = F.when(F.col("count") > 1, F.col("second")).otherwise(
            F.col("last_reading")
        )
        updates = {
            "last_reading": F.col("newest"),
            "previous_reading": previous_reading,
            "n_since_upgrade": F.coalesce("n_since_upgrade", F.lit(0)) + F.col("count"),
            "migrated": is_true(F.col("migrated")),
        }
        merged = last_two.join(counts, "sensor_id").join(
            prior_state, "sensor_id", "left"
        )
        batch.upsert(self.sensors, merged.withColumns(updates))

    def result(self) -> DataFrame:
        return self.sensors.read()


@dataclass(frozen=True)
class LastValueTable:
    """A table of each sensor's latest reading, with idempotent, order-independent upserts."""

    spark: SparkSession
    path: str

    def merge(self, observations: DataFrame) -> None:
        column_mapping = {
            "reading": "last_reading",
            "msg_id": "last_msg_id",
            "arrived_at": "last_seen_at",
        }
        self._table.upsert(
            observations.filter(all_not_null("sensor_id")).withColumnsRenamed(
                column_mapping
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            Folder(self.spark, self.path),
            "sensor_id bigint, last_reading bigint, last_msg_id bigint, last_seen_at timestamp",
            ["sensor_id"],
            precedence=["last_seen_at", "last_msg_id"],
        )
