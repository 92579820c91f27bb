"""Small-file utilities for any file system Spark supports: local disk, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        """Return ``path`` as an absolute path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """List the names of the files and subdirectories in ``directory``."""
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match ``pattern``."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches ``pattern``, or None if none match."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        """Read the entire contents of a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, content: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        final_path = self._path(path)
        temp_path = self._path(final_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(path)

    def move(self, src: str, dst: str) -> None:
        """Move a file or directory to ``dst``, which must not already exist."""
        dst_path = self._path(dst)
        self._system.mkdirs(dst_path.getParent())
        if self.exists(dst) or not self._system.rename(self._path(src), dst_path):
            raise OSError(f"could not move {src} to {dst}")

    def remove(self, directory: str) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._system.delete(self._path(directory), True)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []
