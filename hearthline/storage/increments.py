"""Commit log for an incrementally updated table, stored as one versioned directory per commit.

Each commit lists the commits that make up the table and is marked as published in its final step. Readers use the
latest published commit, so changes appear atomically and an interrupted write is never visible.
"""

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from hearthline.errors import MissingInputError
from hearthline.sources import filesystem
from hearthline.storage.releases import Release, current_release

_RELEASE_DIR_PATTERN = re.compile(r"release-(\d+)")


class CommitLog:
    """The versioned commits at ``location``. Assumes a single writer."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark, self._location = spark, location
        self._own_folders: dict[int, filesystem.OwnedFolder] = {}

    def path(self, version: int) -> str:
        """Return the directory of the commit with this ``version``."""
        return f"{self._location}/release-{version:06d}"

    def newest(self) -> Release | None:
        """Return the latest published commit, or None if there is none."""
        releases = (
            current_release(self._spark, self.path(version))
            for version in sorted(self._numbers(), reverse=True)
        )
        return next(filter(None, releases), None)

    def require_newest(self) -> Release:
        """Return the :meth:`newest` commit, raising ``MissingInputError`` if there is none."""
        if (release := self.newest()) is None:
            raise MissingInputError(f"Nothing has been published at {self._location}")
        return release

    @contextmanager
    def add(self) -> Iterator[tuple[int, Release]]:
        """Yield the next version and its release. Publish the release on success, or delete it on error."""
        version = max(self._numbers(), default=0) + 1
        folder = filesystem.OwnedFolder(self._spark, self.path(version))
        release = Release(self._spark, folder.path)
        try:
            yield version, release
        except BaseException:
            folder.discard()
            raise
        release.mark_published()
        self._own_folders[version] = folder

    def discard_own_except(self, retained_versions: Collection[int]) -> None:
        """Delete the commits added by this instance, except ``retained_versions``. Those of earlier runs are kept."""
        for version in set(self._own_folders) - set(retained_versions):
            self._own_folders.pop(version).discard()

    def _numbers(self) -> list[int]:
        matches = map(
            _RELEASE_DIR_PATTERN.fullmatch,
            filesystem.list_names(self._spark, self._location),
        )
        return [int(match[1]) for match in matches if match]
