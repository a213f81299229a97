"""Shared storage helpers for job outputs, small JSON documents and intermediate tables."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Entries created by Spark's writers: part files, markers, checksums and partition directories.
_TABLE_ENTRY = re.compile(r"\.?(part-|_|spark-staging-).*|[^=]+=.*")
_MODEL_ENTRY = re.compile(r"data|metadata|treesMetadata")
_ABSOLUTE_PATH = re.compile(r"/|[a-z][a-z0-9+.-]*:/")
_LOCAL_MASTER = re.compile(r"local(\[.*\])?")

_scoped_scratch: ContextVar[list[Folder]] = ContextVar("scoped_scratch")


@dataclass(frozen=True)
class Folder:
    """A folder of named tables and documents on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        """Resolve ``name`` against this folder; absolute paths and URIs are returned unchanged."""
        return (
            name
            if _ABSOLUTE_PATH.match(name)
            else f"{str(self.path).rstrip('/')}/{name}"
        )

    def has(self, name: str) -> bool:
        fs, path = self._locate(name)
        return fs.exists(path)

    def is_folder(self, name: str) -> bool:
        fs, path = self._locate(name)
        return fs.isDirectory(path)

    def has_table(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return self.has(f"{name}/_SUCCESS")

    def entries(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        fs, path = self._locate("")
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def stamp(self, name: str) -> list[int]:
        """Return an input's size, file count and modification time for change detection."""
        fs, path = self._locate(name)
        summary = fs.getContentSummary(path)
        mtime = fs.getFileStatus(path).getModificationTime()
        return [summary.getLength(), summary.getFileCount(), mtime]

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str | bool,
    ) -> None:
        """Write the table ``name`` under this folder, overwriting any previous version."""
        writer = (
            df.write.format(file_format).options(**options).partitionBy(*partition_by)
        )
        writer.mode("overwrite").save(self._own_output(name, _TABLE_ENTRY))

    def write_model(self, name: str, model: MLWritable) -> None:
        """Save a ``pyspark.ml`` model under this folder, overwriting any previous version."""
        model.write().overwrite().save(self._own_output(name, _MODEL_ENTRY))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path_of(name))

    def read_partitions(self, names: Iterable[str]) -> DataFrame:
        """Read the given ``COLUMN=VALUE`` partitions, including the partition column."""
        return self.spark.read.option("basePath", self.path).parquet(
            *map(self.path_of, names)
        )

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back to truncate its lineage."""
        self.write(name, df, partition_by=partition_by)
        return self.read(name, df.schema)

    def write_bytes(self, name: str, content: bytes) -> None:
        fs, path = self._locate(name)
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        self.write_bytes(name, json.dumps(document, indent=1).encode())

    def read_json(self, name: str) -> Any:
        fs, path = self._locate(name)
        if not fs.exists(path):
            raise FileNotFoundError(self.path_of(name))
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def finished_json(self, name: str) -> Any | None:
        """Read a JSON completion marker.

        Returns None if it is missing or truncated, for example after an interrupted run.
        """
        try:
            return self.read_json(name)
        except (FileNotFoundError, json.JSONDecodeError):
            return None

    def _own_output(self, name: str, pattern: re.Pattern) -> str:
        """Return the output path, raising if an overwrite would delete unrelated files."""
        if unexpected := [
            entry for entry in (self / name).entries() if not pattern.fullmatch(entry)
        ]:
            raise FileExistsError(
                f"{self.path_of(name)} holds files of others: {unexpected[:3]}"
            )
        return self.path_of(name)

    def _locate(self, name: str) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path_of(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors, also used to checkpoint long model fits.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not _LOCAL_MASTER.fullmatch(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder at ``output_dir``, defaulting to a new one on shared storage."""
    if output_dir is not None:
        return Folder(spark, str(output_dir))
    return shared_folder(spark) / f"riskloom-output-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created within the block.

    Otherwise a stream would accumulate tables from every micro-batch until the application exits.
    """
    scratch_folders: list[Folder] = []
    token = _scoped_scratch.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in scratch_folders:
            _delete_scratch(folder)


def scratch_folder(spark: SparkSession) -> Folder:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    folder = shared_folder(spark) / f"riskloom-scratch-{uuid.uuid4().hex}"
    fs, path = folder._locate("")
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def _delete_scratch(folder: Folder) -> None:
    fs, path = folder._locate("")
    fs.cancelDeleteOnExit(path)
    fs.delete(path, True)


def _create_table_folder(spark: SparkSession) -> Folder:
    folder = scratch_folder(spark)
    _scoped_scratch.get([]).append(folder)
    return folder


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a scratch table that survives executor loss.

    Unlike a cache, the table also gives downstream steps column pruning, accurate size statistics
    and row counts from Parquet footers. It is written to a new folder that is deleted when the
    enclosing ``scratch_scope`` or the application exits.
    """
    return _create_table_folder(df.sparkSession).store("rows", df, partition_by)


class RollingTable:
    """A scratch table for iterative state; storing a new version deletes the previous one."""

    def __init__(self) -> None:
        self._current: Folder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        folder = _create_table_folder(df.sparkSession)
        stored_df = folder.store("rows", df)
        if self._current is not None:
            _delete_scratch(self._current)
        self._current = folder
        return stored_df


class RollingCheckpoint:
    """A checkpoint-based variant of ``RollingTable`` that preserves partitioning and row order."""

    def __init__(self) -> None:
        self._current: Folder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        shared_folder(df.sparkSession)
        stored_df = df.checkpoint()
        # Spark creates a new folder for each checkpoint and by default never deletes it.
        checkpoint_path = (
            stored_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        folder = Folder(df.sparkSession, checkpoint_path)
        fs, path = folder._locate("")
        fs.deleteOnExit(path)
        if self._current is not None:
            _delete_scratch(self._current)
        self._current = folder
        return stored_df
