"""Versioned publishing that never moves or overwrites published data, so it also works on object stores.

    <folder>/v1-<id>/               a version's data, written to a unique path not yet visible to readers
    <folder>/v2-<id>/
    <folder>/_editions/000001.json  the commit file that publishes a version by pointing to its folder
    <folder>/_editions/000001.expired
    <folder>/_editions/000002.json  the highest number is the current version

Readers rely only on the metadata files, so an interrupted job never exposes a partial version.
"""

import json
import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from twinledger.sources.files import OwnFolder, StoragePath

logger = logging.getLogger(__name__)

METADATA_DIR = "_editions"

_VERSION_DIR_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{32}")
# Version folders written by this run, keyed by resolved path. Only these are ever deleted.
_OWNED_FOLDERS: dict[str, OwnFolder] = {}


@dataclass(frozen=True)
class DatasetVersion:
    """A committed version of a dataset, with the writer's metadata in `details`."""

    number: int
    folder: StoragePath
    details: dict


class ExpiredFolder(NamedTuple):
    """An expired or orphaned folder. `edition` is its version number, or None if it was never a committed version."""

    folder: str
    edition: int | None
    deleted: bool


class VersionStore:
    """The published versions of one dataset, numbered from 1."""

    def __init__(self, root: StoragePath):
        self._root = root

    def current(self) -> DatasetVersion | None:
        return next(map(self._edition, self._numbers("json")[-1:]), None)

    def require_current(self) -> DatasetVersion:
        if (current_version := self.current()) is None:
            raise FileNotFoundError(
                f"nothing has been published in {self._root.location}"
            )
        return current_version

    def stored(self) -> list[DatasetVersion]:
        """Return the unexpired versions, oldest first."""
        expired_versions = set(self._numbers("expired"))
        return [
            self._edition(version)
            for version in self._numbers("json")
            if version not in expired_versions
        ]

    @contextmanager
    def publishing(self, **details: object) -> Iterator[StoragePath]:
        """Yield a new output folder and commit it as the current version if the block succeeds.

        If two writers publish concurrently, the second to commit fails with `FileExistsError`.
        """
        version = max(self._numbers("json"), default=0) + 1
        folder = self._root.new_folder(f"v{version}")
        try:
            yield folder
        except Exception:
            folder.remove()
            raise
        folder.seal()
        _OWNED_FOLDERS[folder.resolved()] = folder
        self._record(version, "json").create_text(
            json.dumps({"folder": folder.name, "details": details})
        )
        logger.info("published edition %d of %s", version, self._root.location)

    def expire(self, keep: int) -> list[ExpiredFolder]:
        """Expire all but the latest `keep` versions. The current version is always retained.

        A version is marked expired before its files are deleted, so an interruption never exposes partial data and
        a rerun resumes the cleanup. Orphaned folders from interrupted writes are included once a later commit has
        reused their version number. Only folders written by this run are deleted; others are reported while they exist.
        """
        committed_versions = self._numbers("json")
        for version in sorted(
            set(committed_versions[: -max(keep, 1)]) - set(self._numbers("expired"))
        ):
            self._record(version, "expired").touch()
        expired_versions = set(self._numbers("expired"))
        expired_folders = []
        for match in filter(
            None, map(_VERSION_DIR_PATTERN.fullmatch, self._root.children())
        ):
            version = int(match[1])
            folder = self._root / match[0]
            if version in committed_versions:
                was_published = (
                    self._edition(version).folder.location == folder.location
                )
                if version in expired_versions or not was_published:
                    expired_folders.append(
                        ExpiredFolder(
                            folder.location,
                            version if was_published else None,
                            _delete_if_owned(folder),
                        )
                    )
        return sorted(expired_folders, key=lambda entry: entry.edition or 0)

    def _edition(self, version: int) -> DatasetVersion:
        metadata = json.loads(self._record(version, "json").read_text())
        return DatasetVersion(
            version, self._root / metadata["folder"], metadata["details"]
        )

    def _numbers(self, extension: str) -> list[int]:
        matches = (
            re.fullmatch(rf"(\d{{6,}})\.{extension}", name)
            for name in (self._root / METADATA_DIR).children()
        )
        return sorted(int(match[1]) for match in matches if match)

    def _record(self, version: int, extension: str) -> StoragePath:
        return self._root / f"{METADATA_DIR}/{version:06}.{extension}"


def _delete_if_owned(folder: StoragePath) -> bool:
    path = folder.resolved()
    if path not in _OWNED_FOLDERS:
        return False
    _OWNED_FOLDERS[path].remove()
    del _OWNED_FOLDERS[path]
    return True
