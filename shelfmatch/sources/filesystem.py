"""File system helpers that work on any storage Spark can read."""

import hashlib

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def get_local_path(spark: SparkSession, location: str) -> str | None:
    """Return a local path usable with ``open``, or None if the location is on remote storage."""
    fs, path = _resolve_hadoop_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent directories. Fails if the file exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.create(path, False).close()


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories created by the current run."""
    fs, path = _resolve_hadoop_path(spark, directory)
    fs.delete(path, True)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or directory tree in bytes."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def get_fingerprint(spark: SparkSession, location: str) -> tuple[str, int, int, int]:
    """Return the path, file count, size and modification time, used to detect rewritten inputs."""
    fs, path = _resolve_hadoop_path(spark, location)
    summary = fs.getContentSummary(path)
    mtimes = [status.getModificationTime() for status in fs.listStatus(path)]
    return location, summary.getFileCount(), summary.getLength(), max(mtimes, default=0)


def fingerprint(*parts: object) -> str:
    """Return a short hash identifying a combination of inputs and settings."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
