"""Folder operations on any file system that Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def absolute(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._fs.makeQualified(self._location).toString()

    @property
    def depth(self) -> int:
        """The number of path segments below the file system root."""
        return self._fs.makeQualified(self._location).depth()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._location):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._fs.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry without overwriting. Raise ``FileExistsError`` if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(self.path_of(new_name))
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {self.path_of(name)} to {new_name}")

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._fs.mkdirs(self._entry(name))

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))


class ManagedFolder(Folder):
    """A folder with a unique random name. Only managed folders can be deleted, which protects unrelated files."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)
