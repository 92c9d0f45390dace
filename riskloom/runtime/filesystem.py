"""Helpers to list paths and read or write small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def count(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a path or glob pattern."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return len(filesystem.globStatus(path) or ())


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    return count(spark, pattern) > 0


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories matching a glob pattern."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in filesystem.globStatus(path) or ()
    )


def get_max_file_size(spark: SparkSession, pattern: str) -> int:
    """Return the size in bytes of the largest file matching a glob pattern, or 0 if none match."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return max(
        (status.getLen() for status in filesystem.globStatus(path) or ()), default=0
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document using :func:`create_file`."""
    create_file(spark, path, json.dumps(document).encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it.

    Raises:
        FileExistsError: If the path already exists.
    """
    filesystem, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = filesystem.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if filesystem.exists(target_path) or not filesystem.rename(temp_path, target_path):
        raise FileExistsError(path)
