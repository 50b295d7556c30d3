"""Path utilities for any file system that Spark can write to."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from tillhouse.session import is_scratch_path

# Temporary directories created by this process. Only these and its scratch paths can be discarded.
_DELETABLE_PATHS: set[str] = set()


@dataclass(frozen=True)
class Folder:
    """A path accessed through the Hadoop FileSystem API.

    Like Spark checkpoints, tables built on this class require atomic renames.
    """

    spark: SparkSession
    uri: str

    def __truediv__(self, name: object) -> "Folder":
        return Folder(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def is_local(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._files.getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted directory entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one "{a,b}" string; a Py4J call per entry is too slow.
        paths = self._java("hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = self._java("commons.lang3.ArrayUtils").toString(paths)[1:-1]
        entries = (
            f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:]
            if listing
            else []
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> "Folder":
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)
        return self

    def add_text(self, text: str) -> None:
        """Atomically write ``text`` to a new file in the directory."""
        staging_file = self._draft()
        output = self._files.create(staging_file._path)
        try:
            output.write(text.encode())
        finally:
            output.close()
        staging_file._move_to(self / f"{uuid.uuid4().hex}.txt")

    def add_folder(
        self,
        name: object,
        write: Callable[[str], bool | None],
        disposable: bool = False,
    ) -> None:
        """Atomically create the subdirectory ``name``, unless it already exists.

        ``write`` receives a hidden staging path. If it writes no files or returns False, nothing is committed.
        """
        target, staging_dir = self / name, self._draft()
        if target.exists():
            return
        try:
            if write(staging_dir.uri) is not False and staging_dir.names():
                staging_dir._move_to(target)
                if disposable:
                    _DELETABLE_PATHS.add(target.uri)
        finally:
            self._files.delete(staging_dir._path, True)

    def discard(self) -> None:
        """Delete the path only if this process created it as disposable or scratch data."""
        if self.uri in _DELETABLE_PATHS or is_scratch_path(self.uri):
            self._files.delete(self._path, True)
            _DELETABLE_PATHS.discard(self.uri)

    def merge_into(self, target: "Folder") -> None:
        """Move the directory's files to the same relative paths under ``target``. Idempotent."""
        for name in self.names():
            if (target / name).exists():
                (self / name).merge_into(target / name)
            else:
                (self / name)._move_to(target / name)

    def _draft(self) -> "Folder":
        return self / f"_draft-{uuid.uuid4().hex}"

    def _move_to(self, target: "Folder") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri} to {target.uri}")

    def _java(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.{name}")

    @cached_property
    def _path(self):
        return self._java("hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def cleanup_paths(paths: list[Folder]) -> list[str]:
    """Delete the paths that this process may discard, and return the URIs of those that remain."""
    for path in paths:
        path.discard()
    return [path.uri for path in paths if path.exists()]
