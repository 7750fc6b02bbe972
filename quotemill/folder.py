"""Folder metadata on any file system that Spark is configured for."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path resolved through the Hadoop FileSystem API, as in Spark's own readers and writers."""

    def __init__(self, spark: SparkSession, location: str):
        if not location:
            raise ValueError("A path must not be empty.")
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._make_path(str(location))
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def split_root(self) -> tuple[str, str]:
        """Return the file system's root URI and the path relative to it."""
        relative_path = self._path.toUri().getPath().removeprefix("/")
        return self.uri.removesuffix(relative_path), relative_path

    def has(self, name: str) -> bool:
        return self._files.exists(self._make_path(self._path, name))

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of the named file or subfolder."""
        return self._files.getContentSummary(
            self._make_path(self._path, name)
        ).getLength()

    def read_note(self, name: str) -> str:
        """Read a small text file from the folder."""
        with closing(self._files.open(self._make_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_note(self, name: str, text: str) -> None:
        """Write a small text file atomically via rename. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._make_path(self._path, f"_draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.has(name) or not self._files.rename(
            temp_path, self._make_path(self._path, name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")


class ScratchFolder(Folder):
    """A uniquely named temporary folder under ``parent``. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(spark, f"{parent}/quotemill-{purpose}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def release(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
