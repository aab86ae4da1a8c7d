"""Versioned outputs that are replaced atomically, without deleting any data.

Each write goes to a new numbered subfolder and becomes visible only once its commit marker exists::

    labels/v000001/part-...csv
    labels/v000002/part-...csv      partial write: no commit marker, so readers never see it
    labels/_finished/v000001

Readers use the latest committed version. After an interrupted write they see the old or the new output, never a mix,
even on object stores without atomic rename. The folder's owner is responsible for removing superseded versions.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tomekin.errors import MissingInputError
from tomekin.sources import storage

_COMMIT_MARKER_FOLDER = "_finished"
_VERSION_NAME_RE = re.compile(r"v(\d+)(?:-(.+))?")


@dataclass(frozen=True, order=True)
class Version:
    """A single write to a versioned folder. ``tag`` is an arbitrary label the writer uses to identify it."""

    number: int
    tag: str
    location: str


@dataclass
class VersionedFolder:
    """A folder that holds the versions of one output.

    Concurrent writers are not supported, so an instance lists the folder only on its first write.
    """

    spark: SparkSession
    location: str
    published: Version | None = field(default=None, init=False)

    def exists(self) -> bool:
        """Return whether a write to this folder was ever started."""
        return storage.exists(self.spark, self._markers)

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return self._named_in(self._markers)

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return max(self.versions(), default=None)

    def publish(self, write_fn: Callable[[str], None], tag: str = "") -> str:
        """Write a new version with ``write_fn``, commit it, and return its location."""
        storage.make_folder(self.spark, self._markers)
        known_versions = (
            [self.published]
            if self.published
            else self._named_in(self.location) + self.versions()
        )
        number, self.published = (
            1 + max((version.number for version in known_versions), default=0),
            None,
        )
        name = f"v{number:06d}-{tag}" if tag else f"v{number:06d}"
        location = storage.join(self.location, name)
        write_fn(location)
        storage.create_file(self.spark, storage.join(self._markers, name))
        self.published = Version(number, tag, location)
        return location

    @property
    def _markers(self) -> str:
        return storage.join(self.location, _COMMIT_MARKER_FOLDER)

    def _named_in(self, folder: str) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME_RE.fullmatch, storage.children(self.spark, folder))
        )
        return sorted(
            Version(int(m[1]), m[2] or "", storage.join(self.location, m[0]))
            for m in matches
        )


def current(spark: SparkSession, location: str) -> str:
    """Resolve ``location`` to its latest committed version, or return it unchanged if it is not versioned."""
    first_match = next(storage.iter_matching_uris(spark, location), None)
    if first_match is None:
        raise MissingInputError(f"There is nothing at {location}.")
    if not VersionedFolder(spark, first_match).exists():
        return location
    if not storage.exists(spark, location):
        raise ValueError(
            f"{first_match} holds versions of an output; name it without a pattern."
        )
    latest = VersionedFolder(spark, location).latest()
    if latest is None:
        raise MissingInputError(f"No write to {location} has finished yet.")
    return latest.location
