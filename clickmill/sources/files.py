"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute, URL-encoded URI in the format of the ``_metadata.file_path`` column."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, qualified_path = _resolve_hadoop_path(
        spark, fs.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString()


def resolve_executor_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``to_uri`` result to a PyArrow filesystem and path, since Python workers can't use the Hadoop API."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_escaped_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the files (not folders) that match a glob, escaping each path so readers don't expand it again."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = (
        status.getPath().toString()
        for status in fs.globStatus(hadoop_path) or ()
        if status.isFile()
    )
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of everything that matches a path or glob, including folder contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or ()
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every new file, even one moved in with an old modification time."""
    return spark.readStream.option("maxFileAge", "36500d")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, raising ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def _create_unique_folder(spark: SparkSession, parent: str) -> str:
    path = f"{parent}/clickmill-{uuid.uuid4().hex}"
    make_folder(spark, path)
    return path


def create_application_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under ``parent`` that is deleted when the Spark application exits."""
    path = _create_unique_folder(spark, parent)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new folder under ``parent`` and delete it when the context exits."""
    path = _create_unique_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new folder whose path starts with ``prefix``. It is deleted on success and retained on failure."""
    path = f"{prefix}{uuid.uuid4().hex}"
    make_folder(spark, path)
    yield path
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, raising ``FileExistsError`` if the target already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 text file, or return ``None`` if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
