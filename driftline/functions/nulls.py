"""Null-handling predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: Column | str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return reduce(and_, map(F.isnotnull, columns))


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that negating the result selects all remaining rows."""
    return condition.eqNullSafe(True)
