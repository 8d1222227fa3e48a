"""Directory and small-file utilities for any Hadoop-compatible file system.

Output is never overwritten. It is written to a hidden staging directory and then renamed,
so partial output is never visible. Like Spark's streaming checkpoints, this requires
a file system with atomic directory renames.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path``, which may be a glob, or raise FileNotFoundError with ``description`` if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"{description} not found at {path}")
    return path


def children(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names starting with ``prefix``, or an empty list if ``folder`` does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def count_numbered_paths(spark: SparkSession, prefix: str) -> int:
    """Count the consecutive paths ``<prefix>0``, ``<prefix>1``, ... by exponential search, without listing them."""
    limit = 1
    while exists(spark, f"{prefix}{limit - 1}"):
        limit *= 2
    return bisect_left(
        range(limit - 1),
        True,
        limit // 2,
        key=lambda n: not exists(spark, f"{prefix}{n}"),
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_leading_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes | None:
    """Return the first bytes of one non-empty, non-hidden file at or under ``path``, or None if there is none."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    for match in fs.globStatus(hadoop_path) or ():
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            status = files.next()
            if status.getLen() and not status.getPath().getName().startswith(
                ("_", ".")
            ):
                with closing(fs.open(status.getPath())) as stream:
                    return bytes(stream.readNBytes(num_bytes))
    return None


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging directory and atomically rename it to ``folder`` if the block succeeds."""
    fs, target = _get_fs_and_path(spark, folder)
    if fs.exists(target):
        raise FileExistsError(f"{folder} already exists")
    staging_name = f"_pending-{uuid.uuid4().hex}"
    staging_dir = f"{target.getParent().toString()}/{staging_name}"
    _, source = _get_fs_and_path(spark, staging_dir)
    fs.mkdirs(source)
    yield staging_dir
    # If the target already exists, rename moves the staging directory inside it, where readers skip it as hidden.
    if not fs.rename(source, target) or exists(spark, f"{folder}/{staging_name}"):
        raise FileExistsError(f"{folder} was written by another job in the meantime")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    return json.loads(read_text(spark, path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


class OwnedFolder:
    """A uniquely named directory that this process just created and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class TemporaryFolder(OwnedFolder):
    """A new, uniquely named directory that is deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid.uuid4().hex}")
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
