"""Wrap plain Python functions as UDFs for jobs that expect a column function."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def make_arrow_udf(
    function: Callable[..., object], result_type: str
) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF.

    Arrays are passed and returned as lists, and structs as dicts. Built-in functions are much faster.
    """

    def apply_to_columns(*columns: Column) -> Column:
        arrow_type = to_arrow_type(DataType.fromDDL(result_type))

        def apply_to_batch(*arrays: pa.Array) -> pa.Array:
            return pa.array(
                [
                    function(*values)
                    for values in zip(*(array.to_pylist() for array in arrays))
                ],
                arrow_type,
            )

        return F.arrow_udf(apply_to_batch, result_type)(*columns)

    return apply_to_columns
