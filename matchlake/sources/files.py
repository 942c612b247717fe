"""File operations that Spark's readers and writers do not provide, for any file system configured in Spark."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def any_match(self, pattern: str) -> bool:
        return bool(self._system.globStatus(self._path(pattern)))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern, sorted by path."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names`` without fetching the others, or None if nothing matches."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def parquet_sizes(self, path: str) -> list[int]:
        """Return the size in bytes of a Parquet file, or of each data file in a directory (non-recursive)."""
        statuses = self._system.listStatus(self._path(path))
        return [
            status.getLen()
            for status in statuses
            if not status.getPath().getName().startswith(("_", "."))
        ]

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def create_text(self, path: str, text: str) -> None:
        """Create a text file that must not already exist. The write is atomic on file systems with atomic rename."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
