"""Basic file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopFiles:
    """Folder listing and small text file I/O through the Hadoop FileSystem API that Spark's own readers use."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root = self._system.makeQualified(self._path(root)).toString()

    def _at(self, name: str):
        return self._path(f"{self.root}/{name}")

    def make_root(self) -> str:
        """Create the root folder if needed, and return its fully qualified URI for use on any node."""
        self._system.mkdirs(self._path(self.root))
        return self.root

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a sub-folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(folder))
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(
                f"{self.root}/{name} was written by another job meanwhile"
            )

    def remove(self, folder: str) -> None:
        """Recursively delete a sub-folder. Callers should only delete folders they created."""
        self._system.delete(self._at(folder), True)
