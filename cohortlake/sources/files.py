"""Hadoop file system operations that Spark's readers and writers don't provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Write a file atomically by renaming a temporary file. Return False if the path already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(path) and self._system.rename(temp_path, self._path(path)):
            return True
        self._system.delete(temp_path, False)
        return False

    def temporary_folder(self, parent: str, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named temporary folder under ``parent``."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))
        return TemporaryFolder(path, self._system, self._path(path))


class TemporaryFolder:
    """A folder created by this process and deleted on application exit, or earlier by calling ``remove``."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._system = fs
        self._handle = hadoop_path

    def keep(self) -> None:
        """Cancel deletion of the folder on application exit."""
        self._system.cancelDeleteOnExit(self._handle)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._handle)
        self._system.delete(self._handle, True)
