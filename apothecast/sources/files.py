"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Files:
    """Client for the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, so that it resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` exists and is a file."""
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names_in(self, directory: str) -> list[str]:
        """List the entry names directly under ``directory``, or return an empty list if it doesn't exist."""
        path = self._path(directory)
        entries = self._system.listStatus(path) if self._system.exists(path) else []
        return [entry.getPath().getName() for entry in entries]

    def read_text(self, path: str, default: str | None = None) -> str:
        """Read a small text file. On failure (e.g. file missing or being rewritten), return ``default`` if given."""
        try:
            with closing(self._system.open(self._path(path))) as stream:
                return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError:
            if default is None:
                raise
            return default

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file."""
        with closing(self._system.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        with closing(self._system.create(self._path(f"{path}.draft"), False)) as stream:
            stream.write(text.encode())
        self.rename(f"{path}.draft", path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory. ``new_path`` must not already exist."""
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"could not rename {path} to {new_path}")

    def make_scratch(self, directory: str) -> None:
        """Create a scratch directory for this run that is deleted on application exit."""
        self._system.mkdirs(self._path(directory))
        self._system.deleteOnExit(self._path(directory))

    def remove_scratch(self, directory: str) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._system.delete(self._path(directory), True)
