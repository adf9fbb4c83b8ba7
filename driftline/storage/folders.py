"""Directory operations on any file system that Spark can access."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

# Directories created and owned by this process. Nothing else is ever deleted.
_made_here: set[str] = set()

# `<prefix><subdirectory>` is a pending-commit marker that names the staging directory being moved there.
_STAGING_PREFIX = ".publishing-"


@dataclass(frozen=True)
class Folder:
    """Path wrapper with the file system operations that Spark's readers and writers don't provide."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def published_names(self) -> list[str]:
        """Return `names`, excluding hidden entries and subdirectories that `publish` hasn't committed."""
        names = set(self.names())
        return sorted(
            name
            for name in names
            if name[0] not in "._" and _STAGING_PREFIX + name not in names
        )

    def n_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def create(self) -> Folder:
        """Create the directory. This process owns it only if it didn't already exist."""
        if not self.exists() and self._file_system.mkdirs(self._hadoop_path):
            _made_here.add(self.path)
        return self

    def unique_child(self, prefix: str) -> Folder:
        """Return a uniquely named child path, owned by this process."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        _made_here.add(child.path)
        return child

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet files in the directory."""
        return self.spark.read.schema(schema).parquet(self.path)

    def publish(
        self,
        name: str,
        rows: DataFrame,
        *,
        discardable: bool = False,
        split_by: str | None = None,
    ) -> bool:
        """Write a Parquet subdirectory exactly once. Return False if an earlier attempt already wrote it.

        Rows are written to a staging directory, which is then renamed. Object stores rename file by file,
        so a marker file next to the target lets a retry complete an interrupted move. The last step
        moves the marker into the subdirectory to mark it as committed.
        """
        target = self / name
        marker_name = _STAGING_PREFIX + name
        if is_new := not (self / marker_name).exists():
            if target.exists():
                return False
            staging_dir = self._draft()
            rows.write.parquet(staging_dir.path, partitionBy=split_by)
            self.publish_json(
                marker_name, {"draft": staging_dir.path.rpartition("/")[2]}
            )
        else:
            staging_dir = self / self.read_json(marker_name)["draft"]
        staging_dir._move_missing_to(target)
        (self / marker_name).move_to(target / f"_published-{uuid.uuid4().hex}")
        if discardable and is_new:
            _made_here.add(target.path)
        return is_new

    def read_json(self, name: str) -> dict:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: dict) -> None:
        """Atomically write a small JSON file, unless it already exists."""
        if (self / name).exists():
            return
        staging_file = self._draft()
        stream = self._file_system.create(staging_file._hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        staging_file.move_to(self / name)

    def discard(self) -> None:
        """Delete the directory if this process created it; otherwise do nothing."""
        if self.path in _made_here:
            self._file_system.delete(self._hadoop_path, True)
            _made_here.remove(self.path)

    def discard_on_exit(self) -> None:
        """Delete the directory on application exit if this process created it."""
        if self.path in _made_here:
            self._file_system.deleteOnExit(self._hadoop_path)

    def _move_missing_to(self, target: Folder) -> None:
        if not target.exists():
            self.move_to(target)
        elif self._file_system.isDirectory(self._hadoop_path):
            for name in self.names():
                (self / name)._move_missing_to(target / name)

    def _draft(self) -> Folder:
        """Return a new staging path in this directory that Spark's readers ignore."""
        return self / f"_draft-{uuid.uuid4().hex}"

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def run_concurrently(spark: SparkSession, writes: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent writes concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        return [future.result() for future in futures]
