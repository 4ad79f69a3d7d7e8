"""Basic file operations for any Hadoop-compatible file system."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def literal_pattern(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to the path format of ``FileSystem.absolute``."""
    return unquote(uri).replace(":///", ":/", 1)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return ``path`` fully qualified with its scheme, independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """List sorted entry names, excluding those Spark hides. Empty if the directory is missing."""
        if not self._system.exists(self._path(directory)):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last entry name that matches a glob pattern, or None."""
        matches = self._system.globStatus(
            self._path(f"{literal_pattern(directory)}/{pattern}")
        )
        return matches[-1].getPath().getName() if matches else None

    def partitions(self, directory: str, column: str) -> dict[str, str]:
        """Map each partition value to the subdirectory written by ``partitionBy(column)``.

        Spark writes nulls and empty strings to the same partition, so both use the key ``""``.
        """
        prefix = f"{column}="
        return {
            unquote(name.removeprefix(prefix)).replace(
                _HIVE_DEFAULT_PARTITION, ""
            ): f"{directory}/{name}"
            for name in self.names(directory)
            if name.startswith(prefix)
        }

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Create a small file via a temporary file and rename, so no partial write is visible."""
        temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        if self._system.exists(self._path(target)):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")
