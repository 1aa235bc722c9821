"""File and directory utilities for the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing
from urllib.parse import urlparse

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from gaugeflow.session import is_local


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on the local file system."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Map the name of each non-hidden file directly inside a directory to its size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    sizes = {
        s.getPath().getName(): s.getLen()
        for s in fs.listStatus(hadoop_path)
        if s.isFile()
    }
    return {name: size for name, size in sizes.items() if name[0] not in "_."}


def make_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and any missing parents, and return its path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Rename a staged file or directory to ``target`` so that it becomes visible atomically."""
    fs, hadoop_path = _resolve_hadoop_path(spark, staged)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {staged} to {target}")


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temp directory shared by all executors. It is deleted when the application exits."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    path = f"{root.rstrip('/')}/gaugeflow-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    path = f"{create_temp_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_path_on_worker(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a path inside a Python worker, where no SparkSession is available."""
    uri = urlparse(path)
    if uri.scheme in ("", "file"):
        return arrow_fs.LocalFileSystem(), uri.path
    return arrow_fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
