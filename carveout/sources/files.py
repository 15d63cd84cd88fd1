"""File and folder operations on the Hadoop file system that Spark uses for a path."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from carveout.errors import StorageError


class FileSystem:
    """A wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = hadoop.Path
        self._util = hadoop.FileUtil
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(path).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes, or 0 if it doesn't exist."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def visible_names(self, folder: str) -> list[str]:
        """Return a folder's entry names, excluding hidden entries that Spark readers ignore."""
        return [name for name in self.names(folder) if not name.startswith(("_", "."))]

    def read_json(self, path: str) -> Any:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        self.write_bytes(path, json.dumps(value, indent=1, ensure_ascii=False).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def copy(self, source: str, target: str) -> None:
        """Copy the data files of a small folder. Existing files are never overwritten."""
        for name in self.visible_names(source):
            src_path = self._path(f"{source}/{name}")
            dst_path = self._path(f"{target}/{name}")
            self._util.copy(
                self._fs, src_path, self._fs, dst_path, False, False, self._settings
            )

    def move(self, source: str, target: str) -> None:
        """Rename a folder, failing if ``target`` already exists.

        Hadoop moves a folder *into* an existing target, so a race with another writer can only be
        detected after the rename.
        """
        self._fs.mkdirs(self._path(target).getParent())
        nested_path = f"{target}/{source.rsplit('/', 1)[-1]}"
        moved = not self.exists(target) and self._fs.rename(
            self._path(source), self._path(target)
        )
        if not moved or self.exists(nested_path):
            raise StorageError(
                f"could not claim {target}; is another job writing there?"
            )

    def work_folder(
        self, parent: str, prefix: str, create: bool = True
    ) -> "WorkFolder":
        """Return a uniquely named folder, created now or, if not ``create``, on first write."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        if create and not self._fs.mkdirs(self._path(path)):
            raise StorageError(f"could not create {path}")
        return WorkFolder(path, self._fs, self._path(path))


class WorkFolder:
    """A temporary folder created by this process. The library never deletes any other folder."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._fs, self._handle = fs, hadoop_path

    def discard(self) -> None:
        self._fs.delete(self._handle, True)

    def discard_at_exit(self) -> None:
        self._fs.deleteOnExit(self._handle)
