"""Expire old dataset versions left by reruns."""

import logging
from itertools import groupby
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from twinledger.session import run_concurrently
from twinledger.sources.editions import METADATA_DIR, VersionStore, ExpiredFolder
from twinledger.sources.files import StoragePath
from twinledger.sources.published import SUPERSEDED_DIR

logger = logging.getLogger(__name__)

# In an output folder, report versions are one level deep and segment partition versions are two levels deep.
_DEPTH_GLOBS = ("", "*/", "*/*/")


def expire(spark: SparkSession, folder: str, keep: int = 2) -> list[ExpiredFolder]:
    """Expire all but the latest `keep` versions of each dataset in a folder, and return the expired folders.

    `folder` is a job's output folder or a path within it: the segments table, one of its partitions, the report, the
    name index or the CRM feed. `keep` applies per date or delivery and includes the current version, which is always
    retained. Keep at least two if a reader may still be using the version that was just replaced.

    Expired versions are immediately hidden from all readers. Only files written by the running application are
    deleted. Folders from other runs are returned with `deleted=False` and can safely be removed with the storage
    system's own tools. The same applies to the backups of replaced datasets in `_superseded`.
    """
    root = StoragePath(spark, folder)
    store_dirs = [
        PurePosixPath(metadata_dir).parent
        for prefix in _DEPTH_GLOBS
        for metadata_dir in root.glob(prefix + METADATA_DIR)
    ]
    stores = [
        VersionStore(root / str(store_dir) if store_dir.parts else root)
        for store_dir in store_dirs
    ]
    expired = [
        entry
        for entries in run_concurrently(spark, lambda store: store.expire(keep), stores)
        for entry in entries
    ]

    backups = (
        PurePosixPath(path)
        for prefix in _DEPTH_GLOBS
        for path in root.glob(f"{prefix}{SUPERSEDED_DIR}/*/{'[0-9]' * 6}")
    )
    for _, dataset_backups in groupby(backups, lambda path: path.parent):
        newest_first = [*dataset_backups][::-1]
        expired += [
            ExpiredFolder((root / str(path)).location, None, False)
            for path in newest_first[max(keep, 1) - 1 :]
        ]
    logger.info(
        "%d folders in %s have expired, %d deleted",
        len(expired),
        folder,
        sum(entry.deleted for entry in expired),
    )
    return expired
