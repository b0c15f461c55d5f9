"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by its path or URI. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._root = self._to_hadoop(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._fs.mkdirs(self._root)

    def is_empty(self) -> bool:
        """Return whether the directory is missing or empty."""
        return not (
            self._fs.exists(self._root)
            and self._fs.listStatusIterator(self._root).hasNext()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under the directory that match ``pattern``."""
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        matches = (
            self._fs.globStatus(self._to_hadoop(f"{escaped_root}/{pattern}")) or []
        )
        return sorted(match.getPath().toString() for match in matches)

    def touch(self, name: str) -> None:
        """Create an empty file in the directory."""
        self._fs.createNewFile(self._to_hadoop(f"{self.path}/{name}"))

    def move_in(self, path: str) -> None:
        """Move a file or directory into this directory with a rename, so it isn't seen partially written."""
        if not self._fs.rename(
            self._to_hadoop(path),
            self._to_hadoop(f"{self.path}/{path.rpartition('/')[2]}"),
        ):
            raise OSError(f"Could not move {path} into {self.path}.")

    def copy_in(self, path: str, name: str) -> None:
        """Copy a file from any file system into this directory."""
        source = self._to_hadoop(path)
        target = self._to_hadoop(f"{self.path}/{name}")
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            source.getFileSystem(self._fs.getConf()),
            source,
            self._fs,
            target,
            False,
            self._fs.getConf(),
        )

    def write_note(self, name: str, text: str, *, replace: bool = False) -> None:
        """Write a small metadata file. Overwrites aren't atomic, so concurrent readers may see it empty."""
        with closing(
            self._fs.create(self._to_hadoop(f"{self.path}/{name}"), replace)
        ) as stream:
            stream.write(text.encode())

    def read_note(self, name: str) -> str | None:
        """Read a metadata file written by :meth:`write_note`, or return ``None`` if it doesn't exist."""
        path = self._to_hadoop(f"{self.path}/{name}")
        if not (self._fs.isDirectory(self._root) and self._fs.exists(path)):
            return None
        with closing(self._fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def uri(self) -> str:
        """Return the directory's fully qualified URI."""
        return self._fs.makeQualified(self._root).toString()


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``, deleted on application exit unless removed earlier.

    This is the only kind of directory that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/farelake-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
