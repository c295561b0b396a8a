"""Scratch space on shared storage, and the few file-system calls that the DataFrame API lacks.

Intermediate results are written under the directory set in `spark.checkpoint.dir`, so losing an executor
never loses more than the tasks it was running.
"""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Target row count per task and output file for narrow rows (a few numeric columns).
NARROW_ROWS_PER_TASK = 250_000

_RUN_NAME = f"agelens-{uuid.uuid4().hex}"
_run_folders: set[str] = set()
_temporary_folder: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob `pattern`. The pattern and paths are relative to `directory`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(directory)}/{pattern}")
    split_paths = (
        status.getPath().toString().split("/")
        for status in fs.globStatus(hadoop_path) or []
    )
    return sorted("/".join(parts[-1 - pattern.count("/") :]) for parts in split_paths)


def list_committed_subfolders(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain a `_SUCCESS` marker."""
    return sorted(
        marker.partition("/")[0]
        for marker in glob_paths(spark, directory, "*/_SUCCESS")
    )


def describe_files(spark: SparkSession, path: str) -> list[str]:
    """Return a sorted listing of the path, size and modification time of each file at or under `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    descriptions = []
    while files.hasNext():
        status = files.next()
        descriptions.append(
            f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
        )
    return sorted(descriptions)


def remove_run_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory written by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in this run's scratch space."""
    run_dir = f"{_shared_folder(spark)}/{_RUN_NAME}"
    _run_folders.add(run_dir)
    return f"{_temporary_folder.get() or run_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_scratch_space(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's scratch tables to a temporary directory that is deleted on exit."""
    temp_dir = new_scratch_folder(spark, "passing")
    token = _temporary_folder.set(temp_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        remove_run_path(spark, temp_dir)


def resolve_result_folder(spark: SparkSession, result_dir: str | None) -> str:
    """Return a job's output directory: `result_dir` if given, otherwise a new path in scratch space."""
    return str(result_dir) if result_dir else new_scratch_folder(spark, "results")


def remove_scratch_space(spark: SparkSession) -> None:
    """Delete this run's scratch space. DataFrames that still read from it become unusable."""
    while _run_folders:
        remove_run_path(spark, _run_folders.pop())


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete shuffle files when each query ends instead of waiting for garbage collection.

    Peak shuffle disk usage for a chain of materialized steps is then that of the largest step, not their sum.
    """
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


class ScratchTable:
    """A DataFrame materialized in scratch space, which long-running jobs can delete once it is no longer needed."""

    def __init__(self, df: DataFrame, prefix: str, partition_by: Sequence[str] = ()):
        self._spark = df.sparkSession
        self._folder = new_scratch_folder(self._spark, prefix)
        df.write.partitionBy(*partition_by).parquet(self._folder)
        self.rows = self._spark.read.schema(df.schema).parquet(self._folder)

    def remove(self) -> None:
        self.rows.unpersist()
        remove_run_path(self._spark, self._folder)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info) -> None:
        self.remove()


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to scratch space and read it back, to truncate its lineage and give Spark accurate size statistics."""
    return ScratchTable(df, prefix, partition_by).rows


def materialize_narrow(df: DataFrame, prefix: str, max_rows: int) -> DataFrame:
    """Materialize a narrow DataFrame, coalescing it based on `max_rows` to avoid small tasks and files."""
    return materialize(
        df.coalesce(max(math.ceil(max_rows / NARROW_ROWS_PER_TASK), 1)), prefix
    )
