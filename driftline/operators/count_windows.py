"""Count-based windows, sized by number of rows rather than by time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.operators.scan import TrailingWindow, row_number, scan
from driftline.operators.timeline import Timeline


def trailing_values(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    size: int,
) -> DataFrame:
    """Like `sliding_count_windows` with `slide=1`, but omits `seq_no`, which is costly for hot keys."""
    _require_positive(size=size)
    return scan(
        rows, Timeline.of(rows, keys, order), window=TrailingWindow(value, size)
    )


def sliding_count_windows(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    size: int,
    slide: int = 1,
    rows_before: int = 0,
) -> DataFrame:
    """Return every `slide`-th row per key with its row number (`seq_no`) and last `size` values (`window`).

    The initial windows hold fewer than `size` values. With no keys, all rows form a single sequence
    that is still processed in parallel. `rows_before` offsets `seq_no` to continue from an earlier batch.
    """
    _require_positive(size=size, slide=slide)
    timeline = Timeline.of(rows, keys, order)
    windows_df = scan(
        rows, timeline, seq_no=row_number(), window=TrailingWindow(value, size)
    )
    windows_df = windows_df.withColumn("seq_no", F.col("seq_no") + rows_before)
    return windows_df if slide == 1 else windows_df.filter(F.col("seq_no") % slide == 0)


def number_count_groups(
    rows: DataFrame, *, keys: Sequence[str], order: Sequence[str], size: int
) -> DataFrame:
    """Add `group_no`, the 1-based index of each group of `size` consecutive rows within a key."""
    _require_positive(size=size)
    numbered_df = scan(rows, Timeline.of(rows, keys, order), group_no=row_number())
    return numbered_df.withColumn(
        "group_no", F.expr(f"(group_no - 1) div {size:d} + 1")
    )


def tumbling_count_windows(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate each key's rows in tumbling windows of `size` rows, dropping incomplete windows."""
    return (
        number_count_groups(rows, keys=keys, order=order, size=size)
        .groupBy(*keys, "group_no")
        .agg(F.count("*").alias("_n_rows"), *aggregates)
        .filter(F.col("_n_rows") == size)
        .drop("_n_rows")
    )


def _require_positive(**params: int) -> None:
    for name, value in params.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
