"""Directory, materialization and caching helpers for storage shared by all executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

_temporary_paths: ContextVar[list[str] | None] = ContextVar(
    "temporary_paths", default=None
)


class Folder:
    """A directory on any Hadoop file system that supports atomic renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def _remove(self) -> None:
        self._files.delete(self._locate(), True)

    def has(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def file_size(self, name: str) -> int | None:
        """Return the size of `name` in bytes, or None if it is not a file."""
        path = self._locate(name)
        return (
            self._files.getFileStatus(path).getLen()
            if self._files.isFile(path)
            else None
        )

    def numbers(self, prefix: str = "") -> list[int]:
        """Return the integer N of each entry named `<prefix>N`, in ascending order."""
        if not self.has():
            return []
        # Fetch the listing as one string to avoid a Py4J call per batch in long-running jobs.
        apache = self._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._locate())
        )
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            map(int, re.findall(rf"/{re.escape(prefix)}(-?\d+)(?=,\w+:/|}}$)", listing))
        )

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and atomically rename it to `name` if the block succeeds."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        if self.has(name) or not self._files.rename(
            self._locate(staging_name), self._locate(name)
        ):
            raise OSError(
                f"cannot publish {self.path}/{name}: is another writer running?"
            )

    def write_text(self, name: str, text: str) -> None:
        with self.publishing(name) as staging_path:
            stream = self._files.create(self._path_class(staging_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under the shared folder that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillwork-"))
        root = sc.getCheckpointDir()
    path = f"{root.rstrip('/')}/rillwork/{label}-{uuid.uuid4().hex}"
    if (temp_paths := _temporary_paths.get()) is not None:
        temp_paths.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read it back, so that reuse does not recompute it."""
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch directories and tables created within the block on exit.

    Yields a variant of `materialize` for results that must outlive the block.
    """
    outer_context, temp_paths = copy_context(), []
    token = _temporary_paths.set(temp_paths)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _temporary_paths.reset(token)
        for path in temp_paths:
            Folder(spark, path)._remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
