"""Marker-based commit protocol for all stored tables and exports: write a new directory, then create its marker.

A directory is visible only once a marker file in ``_commits`` references it. A job that fails before that leaves
an orphaned directory that is never read. Markers are named by version number only and are never overwritten, so
only one concurrent writer can commit a given version. Nothing is renamed or deleted, so the protocol also works
on object stores, and running queries keep a consistent snapshot.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from trailmart.storage.files import Files

NO_POSITION = -1


@dataclass(frozen=True)
class Version:
    """Metadata for a committed data directory.

    A ``full`` version is a complete snapshot; any other is a delta on top of earlier versions. A version supersedes
    all earlier versions numbered ``replaces_from`` or higher. For a plain delta, that is its own number.
    ``position`` is the input offset processed so far, such as a micro-batch ID or a load number.
    """

    number: int
    full: bool
    replaces_from: int
    position: int
    path: str


class Versions:
    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.files = Files(spark, root)
        self._markers = f"{root}/_commits"
        self._folders: dict[str, str] = {}

    def committed(self) -> list[Version]:
        """Return committed versions, oldest first. An empty marker from an interrupted job only reserves its number."""
        markers = self.files.names(self._markers)
        for marker in markers:
            if not self._folders.get(marker):
                # Backward compatibility: legacy markers have the same name as their data directory.
                self._folders[marker] = (
                    marker
                    if "_" in marker
                    else self.files.read(f"{self._markers}/{marker}")
                )
        return [
            self._version(self._folders[marker])
            for marker in markers
            if self._folders[marker]
        ]

    @contextmanager
    def commit(
        self,
        *,
        full: bool,
        position: int = NO_POSITION,
        replaces_from: int | None = None,
    ) -> Iterator[Version]:
        """Yield the next version to write to, and commit it if the block exits without an exception."""
        number = (
            max(map(_parse_version_number, self.files.names(self._markers)), default=-1)
            + 1
        )
        kind = (
            "full"
            if full
            else "changes" if replaces_from is None else f"since{replaces_from}"
        )
        name = f"{number:09d}_{kind}_{position}_{uuid.uuid4().hex[:12]}"
        marker_path = f"{self._markers}/{number:09d}"
        yield self._version(name)
        try:
            self.files.create(marker_path, name)
        except Py4JJavaError as error:
            if self.files.exists(marker_path):
                raise RuntimeError(
                    f"another job has written to {self.root} in the meantime"
                ) from error
            raise

    def superseded(self) -> list[str]:
        """Return the paths of superseded markers and directories, which a retention job may delete."""
        active_numbers = {
            version.number for version in get_active_versions(self.committed())
        }
        return [
            f"{folder}/{name}"
            for folder in (self._markers, self.root)
            for name in self.files.names(folder)
            if _parse_version_number(name) < max(active_numbers, default=0)
            and _parse_version_number(name) not in active_numbers
        ]

    def _version(self, name: str) -> Version:
        number, kind, position, _ = name.split("_")
        replaces_from = {"full": 0, "changes": number}.get(
            kind, kind.removeprefix("since")
        )
        return Version(
            int(number),
            kind == "full",
            int(replaces_from),
            int(position),
            f"{self.root}/{name}",
        )


def get_active_versions(versions: list[Version]) -> list[Version]:
    """Return the versions that have not been superseded, which together form the current snapshot."""
    active_versions: list[Version] = []
    for version in versions:
        while active_versions and active_versions[-1].number >= version.replaces_from:
            active_versions.pop()
        active_versions.append(version)
    return active_versions


def _parse_version_number(name: str) -> int:
    return int(name.partition("_")[0])
