"""Many-to-one joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.operators.timeline import Timeline


def join_per_key(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a table with at most one row per key, using an inner, left or semi join.

    Adaptive query execution can't split a skewed join whose other side is aggregated by the join key,
    which is the usual case here. Hot keys therefore use a broadcast join, which avoids shuffling
    their rows. Each hot key fills at least half a shuffle partition, which limits the broadcast to
    about two rows per partition. `sample_from` can be a cheaper table with the same hot keys as `rows`.
    """
    timeline = Timeline.of(rows if sample_from is None else sample_from, keys, order=[])
    if not timeline.cuts:
        return rows.join(per_key, list(keys), how)
    is_hot = timeline.is_cut
    cold_joined = rows.filter(~is_hot).join(per_key, list(keys), how)
    hot_joined = rows.filter(is_hot).join(
        F.broadcast(per_key.filter(is_hot)), list(keys), how
    )
    return cold_joined.union(hot_joined)
