"""An incrementally merged customer history table with validity periods (SCD Type 2)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators.scan import running_min, scan
from driftline.operators.timeline import Timeline
from driftline.plans.enrichment.join import filter_valid_updates
from driftline.storage.folders import Folder
from driftline.storage.scratch import materialize, scratch_scope
from driftline.storage.tables import KeyedTable

_SCHEMA = (
    "customer_id bigint, valid_from_ms bigint, valid_to_ms bigint, customer_info string, "
    "arrived_at timestamp, msg_id bigint"
)
_VERSION_KEYS = ("customer_id", "valid_from_ms")


@dataclass(frozen=True)
class CustomerHistory:
    """A history table with one row per customer and update time, valid until the customer's next update.

    Each version records its source update, so merges are idempotent and order-independent.
    """

    spark: SparkSession
    path: str
    n_buckets: int = 16

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of updates into the history, upserting only new or changed versions."""
        incoming = filter_valid_updates(updates).withColumnRenamed(
            "update_ms", "valid_from_ms"
        )
        source = F.struct("arrived_at", "msg_id", "customer_info")
        with scratch_scope():
            existing = self._table.lookup(incoming.select("customer_id"))
            existing = existing.withColumn("stored", F.struct("msg_id", "valid_to_ms"))
            versions = materialize(
                existing.unionByName(incoming, allowMissingColumns=True)
                .groupBy(*_VERSION_KEYS)
                .agg(F.max(source).alias("source"), F.max("stored").alias("stored"))
                .select(*_VERSION_KEYS, "source.*", "stored")
            )
            timeline = Timeline.of(
                versions, ["customer_id"], ["valid_from_ms"], descending=True
            )
            next_start = running_min(F.col("valid_from_ms"), inclusive=False)
            periods = scan(versions, timeline, valid_to_ms=next_start)
            is_unchanged = F.col("stored").eqNullSafe(F.struct("msg_id", "valid_to_ms"))
            self._table.upsert(periods.filter(~is_unchanged))

    def read(self) -> DataFrame:
        """Return all versions. `valid_to_ms` is exclusive, and null for a customer's latest version."""
        return self._table.read().drop("arrived_at", "msg_id")

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            Folder(self.spark, self.path),
            _SCHEMA,
            _VERSION_KEYS,
            n_buckets=self.n_buckets,
        )
