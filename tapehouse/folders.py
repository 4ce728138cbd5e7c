"""Small-file I/O through the Hadoop FileSystem API, which supports any path that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def make(self, subfolder: str) -> None:
        self._files.mkdirs(self._at(subfolder))

    def names(self, subfolder: str = ".", hidden_too: bool = False) -> list[str]:
        """List sorted entry names, excluding hidden ones by default. Return an empty list for a missing folder."""
        if not self.has(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subfolder))
        )
        return sorted(
            name for name in names if hidden_too or not name.startswith(("_", "."))
        )

    def file_sizes(self) -> Iterator[int]:
        """Yield the size in bytes of each non-hidden file at or under this path."""
        files = self._files.listFiles(self._path_class(self.path), True)
        while files.hasNext():
            status = files.next()
            if not status.getPath().getName().startswith(("_", ".")):
                yield status.getLen()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        parent, separator, _ = name.rpartition("/")
        temp_name = f"{parent}{separator}_draft-{uuid.uuid4().hex}"
        self.write_bytes(temp_name, text.encode())
        self.reveal(temp_name, name)

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def reveal(self, temp_name: str, name: str) -> None:
        """Rename a fully written temporary path to its final name, which must not already exist."""
        if self.has(name) or not self._files.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(
                f"Could not create {self.path}/{name}; another job may have written it first."
            )
