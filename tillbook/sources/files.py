"""Helpers for small files and directories on any file system configured for the session."""

import uuid

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around the Hadoop FileSystem API for paths relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def partitions_in(self, directory: str, column: str) -> list[str]:
        """List the partition values of ``column`` found under ``directory``."""
        prefix = f"{column}="
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last file name, in sort order, that matches a glob pattern, or ``None``."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def folders(self, pattern: str) -> list[tuple[str, int]]:
        """List ``parent/name`` and modification time for each directory matching a glob pattern."""
        return [
            (
                f"{path.getParent().getName()}/{path.getName()}",
                status.getModificationTime(),
            )
            for status in self._system.globStatus(self._path(pattern)) or ()
            if status.isDirectory()
            for path in [status.getPath()]
        ]

    def modified_at(self, path: str) -> int:
        """Return the modification time of a file or directory, in epoch milliseconds."""
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def make_folder(self, directory: str) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_path, path)

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a fully written file or directory to its final path, which must not exist."""
        if self.exists(path):
            raise FileExistsError(f"{self.root}/{path}")
        if not self._system.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"could not publish {self.root}/{path}")

    def _path(self, path: str):
        return self._hadoop_path(f"{self.root}/{path}")
