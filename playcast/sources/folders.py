"""Utilities for Hadoop-compatible file systems and for scratch space shared by all executors."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM so that the listing takes one Py4J call rather than several per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(entry.rpartition("/")[2] for entry in listing.split("\0") if entry)


def estimate_file_bytes(rows: DataFrame, sample_size: int = 32) -> int:
    """Estimate the total size of a DataFrame's input files from a sample of about ``sample_size`` files."""
    files = sorted(rows.inputFiles())
    sampled_files = [
        _get_filesystem_and_path(rows.sparkSession, unquote(file))
        for file in files[:: len(files) // sample_size + 1]
    ]
    sampled_bytes = sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in sampled_files
    )
    return sampled_bytes * len(files) // max(len(sampled_files), 1)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small text file via a temporary file and a rename, so that readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content.encode()))
    finally:
        stream.close()
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        fs.makeQualified(temp_path), fs.makeQualified(hadoop.Path(path)), rename_options
    )


class OwnedPaths:
    """Tracks the files and directories created by this run, so that it only moves or deletes its own."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> str:
        """Register a path that is about to be written. It must not exist yet."""
        fs, hadoop_path = _get_filesystem_and_path(self.spark, path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        self._paths.add(path)
        return path

    def move(self, path: str, target: str) -> None:
        """Rename a claimed path. The target must be on the same file system and must not exist yet."""
        if path not in self._paths:
            raise PermissionError(f"This run did not make {path}")
        fs, source = _get_filesystem_and_path(self.spark, path)
        _, destination = _get_filesystem_and_path(self.spark, self.claim(target))
        if not (fs.mkdirs(destination.getParent()) and fs.rename(source, destination)):
            raise OSError(f"Could not move {path} to {target}")
        self._paths.remove(path)

    def remove(self, path: str) -> None:
        """Recursively delete the path if it was claimed; otherwise do nothing."""
        if path in self._paths:
            fs, hadoop_path = _get_filesystem_and_path(self.spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


@cache
def _get_local_root() -> str:
    root = tempfile.mkdtemp(prefix="playcast-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return f"file:{Path(root).as_posix()}"


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_root()


def make_unique_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the shared root."""
    return (
        f"{(parent or get_shared_root(spark)).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a unique shared directory path for intermediate tables, and delete the directory on exit."""
    scratch_path = make_unique_path(spark, purpose, parent)
    try:
        yield scratch_path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, scratch_path)
        fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet directory, by default under the shared root, and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or make_unique_path(spark, "table")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Partitions lost by an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
