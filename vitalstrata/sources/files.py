"""File utilities for any Hadoop-compatible file system available to Spark."""

from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_PLAIN_NAME_LENGTH = 100


def sanitize_folder_name(name: str) -> str:
    """Escape ``name`` to a path segment without slashes, dots or wildcards. Truncate long names and append a hash."""
    escaped = quote(name, safe="").replace(".", "%2E")
    if len(escaped) <= _MAX_PLAIN_NAME_LENGTH:
        return escaped
    return (
        f"{escaped[:_MAX_PLAIN_NAME_LENGTH]}-{sha256(name.encode()).hexdigest()[:32]}"
    )


class Folder:
    """Hadoop FileSystem wrapper for a folder, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` (the folder itself by default) exists."""
        return self._fs.exists(self._child(name))

    def has_data(self, name: str = "") -> bool:
        """Return whether ``name`` (the folder itself by default) contains more than Spark's hidden marker files."""
        return self.last_name(f"{name}/[^_.]*") is not None

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = f"{self.path}/{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._new_path(path))
        self._fs.deleteOnExit(self._new_path(path))
        return path

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Like :meth:`create_temporary`, but delete the subfolder on context exit."""
        path = self.create_temporary(prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._new_path(path), True)
            self._fs.cancelDeleteOnExit(self._new_path(path))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted basenames of paths under the folder that match a glob."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return sorted(match.getPath().getName() for match in matches)

    def last_name(self, pattern: str) -> str | None:
        """Return the basename of the last glob match, if any, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of ``name`` (the folder itself by default)."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Raise ``FileExistsError`` instead of overwriting an existing file."""
        temp_path = self._child(f".{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")
