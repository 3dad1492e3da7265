"""Direct file I/O from Spark tasks, on any file system that Arrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from queuelens.session import resolve_output_dir


def create_output_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Create `folder`, or a new one under the shared folder, and return its fully qualified path.

    Raises `FileExistsError` if it isn't empty, to avoid overwriting or mixing with existing files.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(resolve_output_dir(spark, folder))
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    filesystem.mkdirs(path)
    if len(filesystem.listStatus(path)):
        raise FileExistsError(f"{folder} isn't empty.")
    return filesystem.makeQualified(path).toString()


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it into place once complete. Task retries overwrite it."""
    filesystem, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_stream(location: str) -> pa.NativeFile:
    """Open a file for sequential reading."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_stream(path, compression=None, buffer_size=1 << 20)


def open_memory_mapped(location: str) -> pa.NativeFile:
    """Memory-map a file on a locally mounted file system, otherwise open it for random access."""
    filesystem, path = _resolve_filesystem(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path. Hadoop paths aren't URI-encoded."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("%", "%25").replace(" ", "%20"))
