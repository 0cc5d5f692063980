"""File operations that the DataFrame API doesn't provide, for any file system Spark is configured to access."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class SharedPath:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the path as a percent-encoded URI, for non-Spark readers."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        """List the names of this folder's direct children, or return an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to_new(self, target: "SharedPath") -> bool:
        """Rename this file or folder without overwriting. Returns False if ``target`` already exists."""
        self._fs.mkdirs(target._path.getParent())
        return not target.exists() and self._fs.rename(self._path, target._path)


class ManagedFolder(SharedPath):
    """A new folder created by this process. This is the only kind of path that the library deletes."""

    def __init__(self, parent: SharedPath, name: str):
        super().__init__(parent._spark, f"{parent}/{name}")
        if self.exists() or not self._fs.mkdirs(self._path):
            raise FileExistsError(f"{self} could not be created as a new folder")

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
