"""Hadoop file system operations that Spark's readers and writers don't provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._files.exists(self._new_path(self._path, name))

    def absolute_path(self) -> str:
        """Return the absolute path, resolving a relative path against the working directory."""
        return self._path.toString() if self._path.isAbsolute() else self.uri()

    def uri(self) -> str:
        """Return the directory's normalized, fully qualified URI."""
        return self._files.makeQualified(self._path).toString()

    def read_text(self, name: str) -> str:
        """Return the contents of a small file."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(target_path.toString())

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in the directory."""
        if not self._files.rename(
            self._new_path(self._path, name), self._new_path(self._path, new_name)
        ):
            raise OSError(
                f"could not rename {name} to {new_name} in {self._path.toString()}"
            )

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current job."""
        self._files.delete(self._path, True)
