"""Folder operations and append-only JSON logs on any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from functools import cached_property, lru_cache
from urllib.parse import quote

from pyspark.sql import SparkSession

# Ownership token, included in the name of every folder that this process is allowed to delete.
PROCESS_TOKEN = uuid.uuid4().hex[:12]


def unique_folder_name() -> str:
    """Generate a unique folder name that marks the folder as owned by this process."""
    return f"{PROCESS_TOKEN}-{uuid.uuid4().hex[:12]}"


class Folder:
    """A path resolved using a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._parent:
            return self._parent._file_system
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._file_system.makeQualified(self._location).toString()

    def arrow_uri(self) -> str:
        """Return the URI in the format PyArrow needs to open the file system inside a task."""
        scheme, _, rest = self.uri().partition(":")
        return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._location)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        statuses = self._file_system.globStatus((self / pattern)._location) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder."""
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_file = self / f"_draft-{unique_folder_name()}"
        stream = self._file_system.create(temp_file._location, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def discard(self) -> bool:
        """Delete the folder if this process created it, and return whether it was deleted.

        The library only deletes data it created in the same run; anything else is reported instead.
        """
        return PROCESS_TOKEN in self.name and self._file_system.delete(
            self._location, True
        )


class RecordLog:
    """A single-writer, append-only log of small, immutable JSON records numbered from 1."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._known = 0
        self._file = lru_cache(maxsize=8)(lambda number: folder / _file_name(number))
        self._text = lru_cache(maxsize=8)(
            lambda number: folder.read_text(_file_name(number))
        )

    def __len__(self) -> int:
        # Numbers are contiguous, so exponential search finds the last without listing the folder.
        stride = 1
        while self._has(self._known + stride):
            self._known += stride
            stride *= 2
        search_range = range(self._known + 1, self._known + stride)
        self._known += bisect_left(
            search_range, True, key=lambda number: not self._has(number)
        )
        return self._known

    def _has(self, number: int) -> bool:
        return self._file(number).exists()

    def get(self, number: int) -> dict:
        """Return the record with the given sequence number."""
        return json.loads(self._text(number))

    def last(self) -> dict:
        """Return the latest record, or an empty dict if the log is empty."""
        count = len(self)
        return self.get(count) if count else {}

    def append(self, record: dict, number: int | None = None) -> None:
        """Append a record. Raise ``FileExistsError`` if ``number`` is given and already in use."""
        self.folder.publish_text(
            _file_name(number or len(self) + 1), json.dumps(record)
        )


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
