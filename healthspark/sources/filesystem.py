"""Read and write small metadata files on the Spark session's configured file system."""

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(path)
        self.location: str = self._root.toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def children(self, name: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._path(name))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Write a new JSON file atomically by renaming a temporary file."""
        self.write_note(f"{name}.draft", content)
        self.move(f"{name}.draft", name)

    def write_note(self, name: str, content: dict) -> None:
        """Create or overwrite a JSON file in place. A crash can leave it partially written."""
        stream = self._files.create(self._path(name))
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> dict | None:
        """Read a ``write_note`` file. Return None if it is missing, corrupt or being written."""
        try:
            return self.read_json(name) if self.exists(name) else None
        except (ValueError, Py4JJavaError):
            return None

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._path(name), self._path(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.location}")

    def make(self, name: str) -> str:
        """Create a subfolder and return its location."""
        self._files.mkdirs(self._path(name))
        return f"{self.location}/{name}"

    def make_temporary(self, name: str) -> str:
        """Create a new subfolder that is removed when the Spark application ends."""
        if self.exists(name):
            raise FileExistsError(f"{self.location}/{name}")
        location = self.make(name)
        self._files.deleteOnExit(self._path(name))
        return location

    def _path(self, name: str):
        return self._path_class(self._root, name)
