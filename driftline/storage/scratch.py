"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

Unlike cached blocks they outlive any executor, and later steps read only the columns they need.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from driftline.storage.folders import Folder

_scope: ContextVar[list[Folder] | None] = ContextVar("scratch_scope", default=None)
_application_paths: dict[tuple[str, str], str] = {}


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a new shared path that is cleaned up when the application or enclosing `scratch_scope` ends."""
    folder = _get_application_folder(spark).unique_child(prefix)
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new `scratch_folder`."""
    return scratch_folder(spark, prefix).path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write the DataFrame to scratch space and read it back, truncating its lineage."""
    folder = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder.path, compression=compression)
    return folder.read(rows.schema)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they don't accumulate in long-running jobs."""
    folders: list[Folder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def _get_shared_path(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if path := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return path
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="driftline-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> Folder:
    shared_path = _get_shared_path(spark)
    cache_key = spark.sparkContext.applicationId, shared_path
    if cache_key not in _application_paths:
        folder = Folder(spark, shared_path).unique_child("driftline").create()
        folder.discard_on_exit()
        _application_paths[cache_key] = folder.path
    return Folder(spark, _application_paths[cache_key])
