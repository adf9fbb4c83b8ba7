"""Dyadic decomposition of row number ranges into aligned blocks with power-of-two sizes.

This turns a range query into an equi-join on block ids, with O(log n) rows per range instead of
O(n).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LEVEL = "_level"


def explode_prefix_blocks(rows: DataFrame, length_col: str, *, into: str) -> DataFrame:
    """Explode each row into the blocks that together cover row numbers 1 to `length_col`.

    A block's id is the last row number it contains.
    """
    quotient = _shift_right(F.col(length_col))
    levels_df = _explode_levels(rows, F.col(length_col))
    return (
        levels_df.filter(_is_odd(quotient))
        .withColumn(into, _shift_left(quotient))
        .drop(_LEVEL)
    )


def explode_containing_blocks(
    rows: DataFrame, row_number_col: str, longest: str, *, into: str
) -> DataFrame:
    """Explode each row into the prefix blocks containing `row_number_col`, for prefixes up to `longest`."""
    quotient = _shift_right(F.col(row_number_col) - 1)
    levels_df = _explode_levels(rows, F.col(longest))
    blocks_df = levels_df.filter(~_is_odd(quotient)).withColumn(
        into, _shift_left(quotient + 1)
    )
    return blocks_df.filter(F.col(into) <= F.col(longest)).drop(_LEVEL)


def sum_covering_ranges(
    points: DataFrame,
    ranges: DataFrame,
    *,
    point: str,
    start: str,
    end: str,
    values: Sequence[str],
    longest: int,
) -> DataFrame:
    """For each distinct point, sum `values` over the ranges `[start, end)` that contain it.

    No range may be longer than `longest`. Sums are null for points outside every range. A running
    sum that adds at `start` and subtracts at `end` would be simpler, but one very large value would
    then cause floating-point precision loss in every later sum.
    """
    start_block = -_shift_right(-F.col(start))
    end_block = _shift_right(F.col(end))
    boundary_blocks = F.array(
        F.when(_is_odd(start_block), start_block),
        F.when(_is_odd(end_block), end_block - 1),
    )
    sums = [F.sum(name).alias(name) for name in values]
    block_sums_df = (
        _explode_levels(ranges, F.col(end) - F.col(start))
        .filter(start_block < end_block)
        .withColumn("_block", F.explode(boundary_blocks))
        .filter(F.col("_block").isNotNull())
        .groupBy(_LEVEL, "_block")
        .agg(*sums)
    )
    point_blocks_df = _explode_levels(points, F.lit(longest)).withColumn(
        "_block", _shift_right(F.col(point))
    )
    return (
        point_blocks_df.join(block_sums_df, [_LEVEL, "_block"], "left")
        .groupBy(point)
        .agg(*sums)
    )


def _explode_levels(rows: DataFrame, max_size: Column) -> DataFrame:
    """Replicate each row once per power-of-two block size up to `max_size`."""
    return rows.withColumn(
        _LEVEL, F.explode(F.sequence(F.lit(0), F.length(F.bin(max_size)) - 1))
    )


def _shift_right(value: Column) -> Column:
    return F.call_function("shiftright", value, F.col(_LEVEL))


def _shift_left(value: Column) -> Column:
    return F.call_function("shiftleft", value, F.col(_LEVEL))


def _is_odd(value: Column) -> Column:
    return value.bitwiseAND(1) == 1
