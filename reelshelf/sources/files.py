"""Hadoop file system operations that Spark's readers and writers don't provide."""

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

# Write options for output that doesn't need a `_SUCCESS` marker to signal completion.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path for use on executors."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    missing_parts = []
    while not file_system.exists(hadoop_path):
        hadoop_path, missing_parts = hadoop_path.getParent(), [
            hadoop_path.getName(),
            *missing_parts,
        ]
    # Only Hadoop can resolve its mount tables, and `resolvePath` requires an existing path.
    uri = file_system.resolvePath(hadoop_path).toUri().toASCIIString()
    arrow_fs, root = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return arrow_fs, "/".join([root.rstrip("/"), *missing_parts])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly inside `folder`, or return an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def find_empty_files(spark: SparkSession, path: str) -> list[str]:
    """Find zero-byte data files at or under `path`, which Spark's readers silently skip."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    empty_files = []
    for status in file_system.listStatus(hadoop_path):
        if status.getPath().getName().startswith(("_", ".")):
            continue
        if status.isDirectory():
            empty_files += find_empty_files(spark, status.getPath().toString())
        elif status.getLen() == 0:
            empty_files.append(status.getPath().toString())
    return empty_files


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(path)


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path
