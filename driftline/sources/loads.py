"""Split a recorded feed into the loads that a receiver would have delivered."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import floor_to_multiple
from driftline.functions.times import HOUR_MS
from driftline.storage.folders import Folder
from driftline.storage.scratch import scratch_folder


def split_into_loads(rows: DataFrame, load_no: Column) -> dict[int, Folder]:
    """Write one scratch directory per load, without a shuffle, and return them by ascending load number."""
    folder = scratch_folder(rows.sparkSession, "loads")
    rows.withColumn("load", load_no).write.partitionBy("load").parquet(folder.path)
    load_numbers = (
        int(name.removeprefix("load="))
        for name in folder.names()
        if name.startswith("load=")
    )
    return {number: folder / f"load={number}" for number in sorted(load_numbers)}


def iter_hourly_batches(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per UTC arrival hour, in chronological order."""
    arrival_hour = floor_to_multiple(F.unix_millis("arrived_at"), HOUR_MS)
    for folder in split_into_loads(rows, arrival_hour).values():
        yield folder.read(rows.schema)
