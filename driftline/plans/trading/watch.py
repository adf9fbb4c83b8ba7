"""Poll the holdings of selected symbols from outside a trading job."""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession

from driftline.functions.times import epoch_micros, timestamp_literal
from driftline.plans.trading.matching import POSITION_COLUMNS
from driftline.plans.trading.streams import holdings_table
from driftline.storage.folders import Folder
from driftline.storage.tables import AppendTable


@dataclass(frozen=True)
class PositionWatcher:
    """Read the holdings for `symbols` from a job's `state` directory and append snapshots to `output`.

    Each poll reads only the symbols' buckets, as of a single completed batch. The job may be
    running, stopped or not yet started. Symbols without a holding are omitted.
    """

    spark: SparkSession
    state: str
    symbols: Sequence[str]
    output: str

    def poll(self, polled_at: datetime) -> None:
        """Append a snapshot of the current holdings, timestamped with `polled_at`."""
        holdings = holdings_table(Folder(self.spark, self.state)).find(self.symbols)
        snapshot = holdings.select(
            timestamp_literal(epoch_micros(polled_at)).alias("polled_at"),
            *POSITION_COLUMNS
        )
        self._answers.append(snapshot, self._answers.next_batch_no())

    def keep_polling(self, every_ms: int, n_polls: int | None = None) -> None:
        """Poll at a wall-clock interval of `every_ms`, either `n_polls` times or until stopped."""
        next_poll = time.monotonic()
        for _ in islice(count(), n_polls):
            time.sleep(max(next_poll - time.monotonic(), 0))
            next_poll = time.monotonic() + every_ms / 1000
            self.poll(datetime.now(UTC))

    def result(self) -> DataFrame:
        """Return all snapshots written so far."""
        return self._answers.read()

    @property
    def _answers(self) -> AppendTable:
        return AppendTable(Folder(self.spark, self.output))
