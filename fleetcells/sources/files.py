"""Small-file I/O on any file system supported by Spark."""

import os
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystemClient:
    """File system operations that DataFrame readers and writers don't provide. Never overwrites existing files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._system.makeQualified(self._path(root)).toString()
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def entries(self, folder: str) -> dict[str, str]:
        """Map the name of each entry in `folder` to its full path."""
        paths = (
            entry.getPath().toString()
            for entry in self._system.listStatus(self._path(folder))
        )
        return {path.rpartition("/")[2]: path for path in paths}

    def names(self, folder: str) -> list[str]:
        """Return the entry names in `folder`, or an empty list if it doesn't exist."""
        return list(self.entries(folder)) if self.exists(folder) else []

    def read(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def create(self, path: str, text: str) -> bool:
        """Atomically create a file containing `text`. Return False if it exists, even if created concurrently."""
        temp_path = self._path(f"{path}.draft-{uuid.uuid4().hex}")
        target_path = self._path(path)
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        try:
            if not self.root.startswith("file:"):
                return self._system.rename(temp_path, target_path)
            # On a local file system, a rename would overwrite a concurrent writer's file. A hard link fails instead.
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            self._system.delete(temp_path, False)

    def new_folder(self, prefix: str) -> str:
        """Allocate a unique folder path under the root. The folder can later be deleted with `discard`."""
        folder = f"{self.root}/{prefix}{uuid.uuid4().hex[:16]}"
        self._made.add(folder)
        return folder

    def is_own(self, folder: str) -> bool:
        """Return whether this client allocated `folder` or its immediate parent with `new_folder`."""
        return not self._made.isdisjoint(
            (folder, folder.rpartition("/")[0])
        ) and not folder.endswith("/..")

    def discard(self, folder: str) -> None:
        """Recursively delete `folder`. Only folders owned by this client (see `is_own`) can be deleted."""
        if not self.is_own(folder):
            raise PermissionError(f"{folder} was not made by this run")
        self._system.delete(self._path(folder), True)
        self._made.discard(folder)
