"""Minimal directory operations for any file system that Spark is configured to access."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def normalize_file_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to the format that `Folder.address` returns and readers accept."""
    return unquote(uri).replace(":///", ":/", 1)


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._fs.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def create(self) -> None:
        self._fs.mkdirs(self._location)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def subfolders(self) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._location)
            if entry.isDirectory()
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def move_to(self, path: str) -> None:
        if not self._fs.rename(self._location, self._hadoop_path(path)):
            raise OSError(f"could not move {self.path} to {path}")

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)


class TemporaryFolder(Folder):
    """A directory created with a unique random name, which makes it the only kind of `Folder` safe to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/duecard-{uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._location)
