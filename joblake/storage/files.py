"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system (HDFS, object store or local disk) that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def listing(self, path: str) -> list[tuple[str, int, int]]:
        """Return (name, size, modification time) for a file, or for each direct child of a directory."""
        statuses = (
            self._system.listStatus(self._path(path)) if self.exists(path) else []
        )
        return sorted(
            (entry.getPath().getName(), entry.getLen(), entry.getModificationTime())
            for entry in statuses
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError rather than overwrite an existing file."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a randomly named directory under `parent`. Only that directory is deleted on JVM exit."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        path = self._path(folder)
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)
        return folder


class TempFolder(HadoopFileSystem):
    """A new temporary directory. This is the only place where the library deletes files before JVM exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.root = self.create_temporary_folder(parent, prefix)

    def remove(self, name: str) -> None:
        """Recursively delete an entry in this directory. Do nothing if it does not exist."""
        if name in self.names(self.root) and not self._system.delete(
            self._path(f"{self.root}/{name}"), True
        ):
            raise OSError(f"Could not delete {self.root}/{name}")
