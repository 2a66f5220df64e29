"""Small-file operations using the Hadoop FileSystem API, so they work on any file system that Spark can read."""

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, in the form Spark uses to report input files."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths that match a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.pending"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def create_folder(self, path: str) -> None:
        """Create a directory. Raises ``FileExistsError`` if the path already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def temporary_folder(self, parent: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted when the application exits."""
        temp_dir = f"{parent}/starloom-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(temp_dir))
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir
