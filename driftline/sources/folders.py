"""List and read the files under a directory as DataFrames.

Spark's file sources skip subdirectories, empty files and names that begin with a dot or an
underscore, and they decompress files based on their extension. Every entry in a drop folder counts
regardless of its name, so tasks list and read them through PyArrow instead. The directory must be
on a file system that PyArrow supports, such as HDFS or a mount shared by all executors.
"""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice
from typing import TypeVar

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators.partitions import repartition_by
from driftline.storage.folders import Folder
from driftline.storage.scratch import materialize

T = TypeVar("T")

SPLIT_BYTES = 64 * 2**20

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 2**17
_CHUNK_ROWS = 10_000
_LISTING_SCHEMA = "path string, is_dir boolean, n_bytes bigint"


def open_file_system(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve `path` as Spark would and return the PyArrow file system and the path within it."""
    return fs.FileSystem.from_uri(Folder(spark, path).uri)


def iter_chunks(items: Iterable[T]) -> Iterator[list[T]]:
    """Iterate over the items in lists of at most `_CHUNK_ROWS`."""
    items = iter(items)
    return iter(lambda: list(islice(items, _CHUNK_ROWS)), [])


def children(
    file_system: fs.FileSystem, folder: str, name_filter: Callable[[str], bool] = bool
) -> Iterator[fs.FileInfo]:
    """List the files and subdirectories whose names pass `name_filter`. Local mounts are listed lazily."""
    if isinstance(file_system, fs.LocalFileSystem):
        paths = (entry.path for entry in os.scandir(folder) if name_filter(entry.name))
        entries = (
            entry
            for chunk in iter_chunks(paths)
            for entry in file_system.get_file_info(chunk)
        )
    else:
        entries = (
            entry
            for entry in file_system.get_file_info(fs.FileSelector(folder))
            if name_filter(entry.base_name)
        )
    return (
        entry
        for entry in entries
        if entry.type in (fs.FileType.File, fs.FileType.Directory)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `path` and `n_bytes` for a file, or for all files under a directory, listed breadth-first."""
    file_system, root = open_file_system(spark, path)
    root_info = file_system.get_file_info(root)
    if root_info.type == fs.FileType.NotFound:
        raise FileNotFoundError(path)

    def list_children(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries = (
            entry
            for chunk in chunks
            for folder in chunk["path"]
            for entry in children(file_system, folder)
        )
        return map(
            pd.DataFrame,
            iter_chunks(
                (entry.path, not entry.is_file, entry.size or 0) for entry in entries
            ),
        )

    root_df = spark.range(1, numPartitions=1).select(
        F.lit(root).alias("path"),
        F.lit(not root_info.is_file).alias("is_dir"),
        F.lit(root_info.size or 0).cast("bigint").alias("n_bytes"),
    )
    levels = [root_df]
    while not (dirs_df := levels[-1].where("is_dir")).isEmpty():
        levels.append(
            materialize(
                repartition_by(dirs_df, "path").mapInPandas(
                    list_children, _LISTING_SCHEMA
                )
            )
        )
    return reduce(DataFrame.union, levels).where(~F.col("is_dir")).drop("is_dir")


def list_file_splits(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return `path`, `n_bytes` and `offset` for each file split, with about `split_bytes` per partition."""
    files_df = list_files(spark, path).where(F.col("n_bytes") > 0)
    cost_bytes = (
        files_df.agg(
            F.sum(F.col("n_bytes") + min(_OPEN_COST_BYTES, split_bytes))
        ).first()[0]
        or 0
    )
    n_partitions = max(
        math.ceil(cost_bytes / split_bytes), spark.sparkContext.defaultParallelism
    )
    offsets = F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(split_bytes))
    return files_df.withColumn("offset", F.explode(offsets)).repartition(n_partitions)


def count_lines_per_split(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return `path` and `n_lines` for each file split, so that large files are also counted in parallel.

    Lines end with a line feed. An unterminated last line counts too.
    """
    file_system, _ = open_file_system(spark, path)

    def count_split_lines(file_path: str, offset: int, n_bytes: int) -> int:
        with file_system.open_input_file(file_path) as file:
            data = file.read_at(min(split_bytes, n_bytes - offset), offset)
        has_unterminated_line = offset + split_bytes >= n_bytes and not data.endswith(
            b"\n"
        )
        return data.count(b"\n") + has_unterminated_line

    @F.pandas_udf("bigint")
    def count_lines(
        paths: pd.Series, offsets: pd.Series, sizes: pd.Series
    ) -> pd.Series:
        return pd.Series(map(count_split_lines, paths, offsets, sizes))

    splits_df = list_file_splits(spark, path, split_bytes)
    return splits_df.select(
        "path", count_lines("path", "offset", "n_bytes").alias("n_lines")
    )
