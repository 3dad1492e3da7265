"""File utilities built on the Hadoop FileSystem API, so that any cluster URI works."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(path) if fs.exists(path) else []
    return sorted(status.getPath().getName() for status in statuses)


def ensure_dir(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def delete_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on a new one that the caller just created."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.delete(path, True)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a file rather than a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def supports_unicode_paths(spark: SparkSession, location: str) -> bool:
    """Return whether non-ASCII paths work. A local disk rejects them under the C locale."""
    fs, _ = _resolve_hadoop_path(spark, location)
    encoding = spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")
    return fs.getUri().getScheme() != "file" or encoding == "UTF-8"


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.createNewFile(path)


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Write a small text file atomically, unless it already exists."""
    fs, path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if not fs.exists(path):
        _, temp_path = _resolve_hadoop_path(spark, f"{folder}/.{uuid.uuid4().hex}")
        stream = fs.create(temp_path)
        stream.write(text.encode())
        stream.close()
        fs.rename(temp_path, path)
