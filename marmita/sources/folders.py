"""Folder operations and atomic writes on the session's Hadoop file system.

Output is written under ``_staging`` next to its destination and then renamed into place, so readers
never see partial output. Replaced folders are archived under ``_history``; output from earlier runs
is never deleted. Spark skips these underscore-prefixed folders when it lists their parent.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession

_OUTGOING = "_outgoing"
_STAGING = "_staging"
_VERSION_PREFIX = "snapshot_version="


def generate_version_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


class Folder:
    """A path on a local disk, HDFS or an object store."""

    def __init__(
        self, spark: SparkSession, path: str, related_folder: Folder | None = None
    ):
        """Wrap ``path``. Pass a ``related_folder`` on the same file system to avoid another file system lookup."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._relative = related_folder

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self)

    def sibling(self, name: str) -> Folder:
        return Folder(self.spark, self.path.removesuffix(self.name) + name, self)

    def qualified(self) -> str:
        """Return the fully qualified URI. A catalog would resolve a relative path against its own directory."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._location).isFile()

    def child_names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of direct children starting with ``prefix``, or ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"{re.escape(prefix)}*"
        )
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location, glob_filter)
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted partition values of ``column``, including partitions whose replacement was interrupted."""
        names = {
            *self.child_names(f"{column}="),
            *self.child(_OUTGOING).child_names(f"{column}="),
        }
        return sorted(name.partition("=")[2] for name in names)

    def set_aside(self) -> list[Folder]:
        """Return the children that exist only under ``_outgoing`` because their replacement was interrupted."""
        outgoing = self.child(_OUTGOING)
        return [
            outgoing.child(name)
            for name in outgoing.child_names()
            if not self.child(name).exists()
        ]

    def read_text(self) -> str:
        with closing(self._file_system.open(self._location)) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not already exist."""
        with closing(self._file_system.create(self._location, False)) as file:
            file.write(text.encode())

    def empty_file_names(self) -> list[str]:
        """Return the names of zero-byte files directly in this folder, which Spark's readers skip."""
        entries = self._file_system.listStatus(self._location)
        return [
            entry.getPath().getName()
            for entry in entries
            if entry.getLen() == 0 and entry.isFile()
        ]

    def create(self) -> None:
        """Create this folder, which must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)

    def move_to(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a unique staging path next to this folder and delete anything left in it on exit."""
        staging_dir = self.sibling(f"{_STAGING}/{generate_version_name()}")
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._location, True)

    def replace_with(self, staging_dir: Folder) -> None:
        """Replace this folder with ``staging_dir`` and archive the previous contents under ``_history``."""
        outgoing = self._outgoing
        if self.exists():
            self._archive(outgoing)
            self.move_to(outgoing)
        staging_dir.move_to(self)
        self._archive(outgoing)

    def retire(self) -> None:
        """Archive this folder under ``_history``."""
        self._archive(self)

    def current(self) -> Folder | None:
        """Return this folder if it exists, else the copy left by an interrupted replacement, else ``None``."""
        return next(
            (folder for folder in (self, self._outgoing) if folder.exists()), None
        )

    def add_version(self, staging_dir: Folder) -> None:
        """Publish ``staging_dir`` as the latest version. Version paths are stable, so a catalog can reference them."""
        latest = self.latest_version()
        next_version = (
            int(latest.name.removeprefix(_VERSION_PREFIX)) + 1 if latest else 1
        )
        staging_dir.move_to(self.child(f"{_VERSION_PREFIX}{next_version:010d}"))

    def latest_version(self) -> Folder | None:
        versions = self.child_names(_VERSION_PREFIX)
        return self.child(versions[-1]) if versions else None

    def earlier_copies(self) -> list[Folder]:
        """Return outdated versions, replaced contents and any staging folders next to this folder."""
        latest = self.latest_version()
        staging_root = self.sibling(_STAGING)
        outdated = (
            [self.child(name) for name in self.child_names() if name != latest.name]
            if latest
            else []
        )
        replaced = [self._history, self._outgoing] if self.exists() else [self._history]
        return [
            *outdated,
            *filter(Folder.exists, replaced),
            *map(staging_root.child, staging_root.child_names()),
        ]

    def _archive(self, folder: Folder) -> None:
        if folder.exists():
            folder.move_to(self._history.child(generate_version_name()))

    @property
    def _history(self) -> Folder:
        return self.sibling(f"_history/{self.name}")

    @property
    def _outgoing(self) -> Folder:
        return self.sibling(f"{_OUTGOING}/{self.name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._relative:
            return self._relative._file_system
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Folder):
    """A uniquely named folder that is deleted by :meth:`remove` or when the application exits."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")
        self.create()
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path``, or becomes its latest version, only if the block succeeds."""
    target = Folder(spark, path)
    with target.staging() as staging_dir:
        yield staging_dir.path
        if target.latest_version():
            target.add_version(staging_dir)
        else:
            target.replace_with(staging_dir)
