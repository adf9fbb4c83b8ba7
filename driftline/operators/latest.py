"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's row with the greatest `order` values. Each task shuffles only one row per key."""
    value_struct = F.struct(*(name for name in rows.columns if name not in keys))
    latest = rows.groupBy(*keys).agg(
        F.max_by(value_struct, F.struct(*order)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*rows.columns)
