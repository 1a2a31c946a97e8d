"""File system helpers for any storage that Spark supports, using the session's credentials."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class Folder:
    """A directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(str(path))
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a directory exists at this path."""
        return self._fs.isDirectory(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system that Spark resolves it to."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        prefix_len = len(self.absolute_path().rstrip("/")) + 1
        return [
            entry.getPath().toUri().getPath()[prefix_len:]
            for entry in self._glob(pattern)
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match, without fetching the others from the JVM."""
        entries = self._glob(pattern)
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using :meth:`create_bytes`."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. The file must not already exist."""
        temp_path = self._child(f".{uuid.uuid4().hex}.tmp")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def _glob(self, pattern: str):
        glob_path = self._make_path(
            f"{escape_glob_path(self._path.toString())}/{pattern}"
        )
        return self._fs.globStatus(glob_path) or []
