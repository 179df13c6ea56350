"""I/O for small metadata files on any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


class HadoopFolder:
    """File operations under one folder, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark._jvm
        self._folder = folder.rstrip("/")
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_own = False

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified URI, as needed by tasks on other machines."""
        return self._system.makeQualified(self._path("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted non-hidden names in ``subfolder``, or ``[]`` if it does not exist."""
        if not self.exists(subfolder):
            return []
        statuses = self._system.listStatus(self._path(subfolder))
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in entry_names if not name.startswith("."))

    def size(self, subfolder: str) -> int:
        """Return the total size of ``subfolder`` in bytes."""
        return self._system.getContentSummary(self._path(subfolder)).getLength()

    def read(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically by renaming a temporary file; fail if it already exists."""
        target_path = self._path(name)
        temp_path = self._jvm.org.apache.hadoop.fs.Path(
            target_path.getParent(), f".{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def discard(self) -> None:
        """Delete the folder, which this instance must have created with :meth:`make_new`."""
        if not self._is_own:
            raise PermissionError(f"{self.uri()} was not created here")
        self._system.delete(self._path(""), True)

    def make_new(self) -> None:
        """Create the folder, which must not exist."""
        if self.exists():
            raise FileExistsError(self.uri())
        self._system.mkdirs(self._path(""))
        self._is_own = True

    def make_temporary(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        self.make_new()
        self._system.deleteOnExit(self._path(""))


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a mounted, HDFS, S3 or GCS URI with Arrow, since tasks have no Spark session."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
