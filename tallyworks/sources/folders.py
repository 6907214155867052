"""Directory operations on any file system Spark is configured for."""

import copy
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MAX_CONCURRENT_RENAMES = 16


class Folder:
    """A path on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child._path, child.uri = self._path.suffix(f"/{name}"), f"{self.uri}/{name}"
        return child

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def create(self) -> "Folder":
        self._files.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return sorted child names, excluding those Spark treats as hidden. Empty if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def pending_child(self) -> "Folder":
        """Return a unique staging path inside this folder that is hidden from readers."""
        return self / f"_pending-{uuid.uuid4().hex}"

    def publish(self, name: str, write: Callable[[str], None]) -> bool:
        """Publish the child folder ``name`` atomically and at most once.

        ``write`` populates a hidden staging folder, which is then renamed. Returns False, without calling ``write``,
        if the target already exists.
        """
        target = self / name
        if target.exists():
            return False
        staging = self.pending_child()
        try:
            write(staging.uri)
            staging.rename(target)
        finally:
            staging.remove()
        return True

    def rename(self, target: "Folder") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri} to {target.uri}")

    def move_files_to(self, target: "Folder") -> None:
        """Move a completed write's part files to ``target``: individually if it exists, else by renaming the folder."""
        if not target.exists():
            self.rename(target)
            return
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(lambda name: (self / name).rename(target / name), self.names())
            )

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the current job named and created."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits. The restriction on :meth:`remove` also applies."""
        self._files.deleteOnExit(self._path)
