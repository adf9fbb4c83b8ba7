"""Jobs that route a stream of readings to multiple partitions or outputs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.plans.sensors.windows import HIGH_READING_THRESHOLD
from driftline.sources.feeds import OBSERVATIONS, index_by_name
from driftline.streaming.job import AppendJob, FanOutJob


@dataclass(kw_only=True)
class PartitionTagJob(AppendJob):
    """Hash the readings by sensor into `workers` partitions and tag each with its partition ID.

    The purpose is to show which partition each key maps to, so hot keys are deliberately not split.
    """

    inputs = index_by_name(OBSERVATIONS)

    workers: int = 10

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        readings = streams[OBSERVATIONS.name].select("msg_id", "sensor_id", "reading")
        return readings.repartition(self.workers, "sensor_id").withColumn(
            "worker_index", F.spark_partition_id()
        )


@dataclass(kw_only=True)
class MultiOutputJob(FanOutJob):
    """Write the readings unchanged to `output` and their `is_high` flags to `derived_output`."""

    inputs = index_by_name(OBSERVATIONS)

    derived_output: str
    above: int = HIGH_READING_THRESHOLD

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return streams[OBSERVATIONS.name]

    def outputs(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        derived = batch.select(
            "msg_id", "sensor_id", (F.col("reading") > self.above).alias("is_high")
        )
        return {self.output: batch, self.derived_output: derived}

    def result(self) -> DataFrame:
        """Return the union of both outputs, labeled by `output_name`."""
        original = (
            self.written(self.output)
            .read()
            .withColumn("output_name", F.lit("original"))
        )
        derived = (
            self.written(self.derived_output)
            .read()
            .withColumn("output_name", F.lit("derived"))
        )
        return original.unionByName(derived, allowMissingColumns=True).select(
            "output_name", "msg_id", "sensor_id", "reading", "is_high"
        )
