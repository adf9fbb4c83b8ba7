"""Binary search over sorted array columns and literals, for lookups without a shuffle."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str = "bigint") -> Column:
    """Build a single array literal. `F.lit` would need one expression and JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(
    sorted_values: Sequence, value: Column, element_type: str = "bigint"
) -> Column:
    """Count the elements of an ascending list that are at most `value`. Return 0 if `value` is null."""
    elements = constant_array(sorted_values, element_type)
    strides = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def binary_search(target: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            return F.when(
                F.get(elements, count + stride - 1) <= target, count + stride
            ).otherwise(count)

        return F.aggregate(constant_array(strides, "int"), F.lit(0), advance)

    # Bind the value to a lambda argument so that it is evaluated once, not once per stride.
    return F.transform(F.array(value), binary_search)[0]


def find_partition_point(
    elements: Column,
    predicate: Callable[[Column], Column],
    then: Callable[[Column], Column],
) -> Column:
    """Count the elements matching `predicate` and apply `then` to the count. Matches must form a prefix."""
    highest_bit = F.log2(F.greatest(F.size(elements), F.lit(1))).cast("int")

    def advance(count: Column, bit: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(predicate(F.get(elements, next_count - 1)), next_count).otherwise(
            count
        )

    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), advance, then)
