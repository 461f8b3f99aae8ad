"""Filesystem operations that Spark's readers and writers do not provide.

``Folder`` runs on the driver and uses the Hadoop FileSystem API with Spark's configuration. The functions
run in Python tasks and use Arrow, which takes its credentials from the executor's environment.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_LOCATION_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-zA-Z][\w+.-]*):(?://(?P<authority>[^/]*))?)?(?P<path>.*)",
    re.DOTALL,
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def create(self) -> None:
        self._filesystem.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created."""
        self._filesystem.delete(self._path, True)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder, including hidden files."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def visible_children(self) -> list[str]:
        """List the child names that Spark does not treat as hidden. Empty if the folder does not exist."""
        statuses = self._filesystem.listStatus(self._path) if self.exists() else []
        names = [status.getPath().getName() for status in statuses]
        return [name for name in names if not name.startswith(("_", "."))]

    def publish_as(self, target: "Folder") -> None:
        """Atomically rename the folder to ``target``, which must not exist."""
        if target.exists() or not self._filesystem.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot publish {target.uri}: is another writer at work?"
            )


def resolve_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Split a path or URI into a filesystem and a path. ``%`` and spaces are treated literally."""
    scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups()
    if scheme in (None, "file"):
        return arrow_fs.LocalFileSystem(), path
    filesystem, root = arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + path


@contextmanager
def whole_file(filesystem: arrow_fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a stream for an atomic write: the file is either absent or complete, even across task retries."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def write_file_atomically(
    filesystem: arrow_fs.FileSystem, path: str, content: bytes
) -> None:
    with whole_file(filesystem, path) as stream:
        stream.write(content)
