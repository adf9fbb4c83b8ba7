"""Load plain text into a DataFrame with a single `text` column."""

import io
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from driftline.sources.folders import (
    SPLIT_BYTES,
    iter_chunks,
    list_file_splits,
    open_file_system,
)

_BUFFER_BYTES = 2**20


def create_text_df(spark: SparkSession, texts: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one row per in-memory string."""
    return spark.createDataFrame([(text,) for text in texts], "text string")


def read_text_lines(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read one row per line from a file, or from all files under a directory regardless of name.

    Only LF and CRLF are line terminators; a lone carriage return is not.
    """
    file_system, _ = open_file_system(spark, path)

    def read_split_lines(file_path: str, offset: int) -> Iterator[str]:
        with io.BufferedReader(
            file_system.open_input_file(file_path), _BUFFER_BYTES
        ) as file:
            position = file.seek(offset - 1) + len(file.readline()) if offset else 0
            while position < offset + split_bytes and (line := file.readline()):
                position += len(line)
                yield line.removesuffix(b"\r\n").removesuffix(b"\n").decode(
                    errors="replace"
                )

    def read_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        splits = (
            split for chunk in chunks for split in zip(chunk["path"], chunk["offset"])
        )
        return map(
            pd.DataFrame,
            iter_chunks(line for split in splits for line in read_split_lines(*split)),
        )

    return list_file_splits(spark, path, split_bytes).mapInPandas(
        read_partition, "text string"
    )
