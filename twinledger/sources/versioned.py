"""A versioned Parquet table with atomic commits, used as the sink for merges and streams."""

import json
import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    expr,
    lit,
    regexp_extract,
    row_number,
)

from twinledger.sources.files import OwnFolder, StoragePath
from twinledger.sources.published import create_empty_df
from twinledger.sources.schemas import Schema, to_ddl

logger = logging.getLogger(__name__)

# Partition for rows with a null partition value. It sorts after every date.
OPEN = "open"
_REMOVED_COLUMN = "is_removed"
# Maximum words in the Bloom filter of changed keys. As it fills, more false positives reach deduplication.
_SIEVE_WORDS = 2**20


def hash_bucket_expr(num_buckets: int, *keys: str) -> str:
    """Return a SQL partition expression that hashes the keys evenly into buckets."""
    return f"pmod(xxhash64({', '.join(keys)}), {num_buckets})"


class VersionedTable:
    """A partitioned, single-writer table that never modifies files a reader may be using.

    Each commit writes its rows to a new folder, then a small commit record listing the table's
    active folders. A commit is invisible until its record is written. The record also holds
    metadata (`stamp`) that jobs use to track their progress. `partition_by` is a SQL
    expression that evaluates to a date or an integer.

    If `keys` are set, they must determine the partition, and reads return one row per key: the greatest
    by `newest_by` (nulls lowest), with ties going to the latest commit. Upserts are merge-on-read, so a
    commit writes only its delta rows. Until `compact` merges them, reads shuffle only the delta rows
    and the base rows that may share their keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        partition_by: str,
        keys: Sequence[str] = (),
        newest_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._root = StoragePath(spark, location)
        self._schema = schema
        self._keys = list(keys)
        self._newest_by = list(newest_by)
        self._definition = dict(
            schema=schema,
            partition_by=partition_by,
            keys=self._keys,
            newest_by=self._newest_by,
        )
        self._partition = expr(f"coalesce(string({partition_by}), '{OPEN}') AS part")
        self._written: list[OwnFolder] = []

        record = _read_latest_commit_record(self._root)
        if record and record["definition"] != self._definition:
            raise ValueError(
                f"{location} is defined as {record['definition']}, not as {self._definition}"
            )
        self.version: int = record.get("version", 0)
        self.stamp: dict = record.get("stamp", {})
        self._folders: dict[str, list[str]] = record.get("folders", {})

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "VersionedTable":
        """Open the existing table at `location` using its stored definition."""
        record = _read_latest_commit_record(StoragePath(spark, location))
        if not record:
            raise FileNotFoundError(f"no table has been stored at {location}")
        return cls(spark, location, **record["definition"])

    @property
    def partitions(self) -> list[str]:
        return sorted(self._folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df`: at most one per date or bucket."""
        return [row.part for row in df.select(self._partition).distinct().collect()]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        selected_partitions = [
            part for part in self.partitions if partitions is None or part in partitions
        ]
        base_df = self._scan(
            [(self._folders[part][0], part) for part in selected_partitions]
        )
        delta_folders = [
            (folder, part)
            for part in selected_partitions
            for folder in self._folders[part][1:]
        ]
        if not delta_folders:
            return self._visible(base_df)
        delta_df = self._scan(delta_folders)
        if not self._keys:
            return self._visible(base_df.union(delta_df))
        word_index, bit_mask = _bloom_filter_position(self._keys)
        bloom_filter_df = delta_df.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(bit_mask).alias("sieve_bits")
        )
        probed_df = base_df.join(
            broadcast(bloom_filter_df), word_index == col("sieve_word"), "left"
        )
        is_candidate = col("sieve_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
        candidates_df = probed_df.filter(is_candidate).select(
            *base_df.columns, lit(False).alias("is_change")
        )

        key_window = Window.partitionBy(*self._keys)
        rank = row_number().over(
            key_window.orderBy(*map(desc, [*self._newest_by, "version"]))
        )
        combined_df = candidates_df.union(delta_df.withColumn("is_change", lit(True)))
        merged_df = combined_df.withColumn(
            "wins", (rank == 1) | ~F.max("is_change").over(key_window)
        ).filter("wins")
        return self._visible(probed_df.filter(~is_candidate)).union(
            self._visible(merged_df)
        )

    def last_added(self) -> DataFrame:
        """Return the rows inserted or updated by the latest commit."""
        latest_folders = [
            (folders[-1], part) for part, folders in self._folders.items()
        ]
        return self._visible(
            self._scan(
                [
                    entry
                    for entry in latest_folders
                    if entry[0].startswith(f"v{self.version}-")
                ]
            )
        )

    def commit(
        self,
        df: DataFrame,
        replacing: Collection[str] = (),
        rebalance: bool = True,
        **metadata,
    ) -> None:
        """Atomically drop the partitions in `replacing`, write `df` and merge `metadata` into `stamp`.

        `df` must have at most one row per key. Input already ordered by partition produces
        well-sized files without `rebalance`.
        """
        version = self.version + 1
        folder = self._root.new_folder(f"v{version}")
        projected_df = df.select(
            *self._schema, *{_REMOVED_COLUMN} & {*df.columns}, self._partition
        )
        output_df = (
            projected_df.hint("rebalance", "part") if rebalance else projected_df
        )
        output_df.write.parquet(folder.location, partitionBy="part")

        folders = {
            part: names
            for part, names in self._folders.items()
            if part not in replacing
        }
        for child in folder.children():
            if child.startswith("part="):
                part = child.removeprefix("part=")
                folders[part] = [*folders.get(part, ()), folder.name]
        record = {
            "version": version,
            "definition": self._definition,
            "stamp": self.stamp | metadata,
            "folders": folders,
        }
        _write_commit_record(self._root, record)
        logger.info("committed version %d of %s", version, self._root.location)

        self._remove_superseded()
        self._written.append(folder)
        self.version, self.stamp, self._folders = version, record["stamp"], folders

    def revise(self, df: DataFrame, withdrawn: DataFrame) -> None:
        """Atomically upsert `df` and delete the keys in `withdrawn`. The two must not share any keys."""
        tombstones_df = withdrawn.withColumn(_REMOVED_COLUMN, lit(True))
        self.commit(
            df.select(*self._schema).unionByName(
                tombstones_df, allowMissingColumns=True
            )
        )

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite each partition with more than `max_folders` folders into a single folder."""
        if fragmented_partitions := [
            part
            for part, folders in self._folders.items()
            if len(folders) > max_folders
        ]:
            self.commit(self.read(fragmented_partitions), fragmented_partitions)

    def superseded_folders(self) -> list[str]:
        """List the folders the table no longer references, for cleanup by a retention policy."""
        return [
            name
            for name in self._root.children()
            if name not in self._in_use() | {"_versions"}
        ]

    def _scan(self, partition_folders: Sequence[tuple[str, str]]) -> DataFrame:
        """Read the raw rows in the given (folder, partition) pairs, with the `version` that wrote them."""
        storage_schema = {**self._schema, _REMOVED_COLUMN: "boolean"}
        if not partition_folders:
            return create_empty_df(self._spark, storage_schema | {"version": "bigint"})
        paths = (
            f"{self._root.location}/{folder}/part={part}"
            for folder, part in partition_folders
        )
        version = regexp_extract(
            "_metadata.file_path", r"/v(\d+)-\w+/part=[^/]+/[^/]+$", 1
        ).cast("bigint")
        return (
            self._spark.read.schema(to_ddl(storage_schema))
            .parquet(*paths)
            .select(*storage_schema, version.alias("version"))
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(f"{_REMOVED_COLUMN} IS NULL").select(*self._schema)

    def _in_use(self) -> set[str]:
        return {name for names in self._folders.values() for name in names}

    def _remove_superseded(self) -> None:
        """Delete this run's superseded folders, keeping those of the outgoing version, which may still have readers."""
        active_folders = self._in_use()
        for folder in self._written:
            if folder.name not in active_folders:
                folder.remove()
        self._written = [
            folder for folder in self._written if folder.name in active_folders
        ]


def _bloom_filter_position(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return the Bloom filter word index for a row's key and the mask of its three bits in that word."""
    key_hash = f"xxhash64({', '.join(keys)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return expr(f"pmod({key_hash}, {_SIEVE_WORDS})"), expr(" | ".join(bit_exprs))


def _write_commit_record(root: StoragePath, record: dict) -> None:
    """Atomically write a commit record under its `version`. Fails if another writer has committed that version."""
    (root / f"_versions/{record['version']:012}.json").create_text(json.dumps(record))


def _read_latest_commit_record(root: StoragePath) -> dict:
    """Return the commit record with the highest version, or an empty dict if there is none."""
    record_files = [
        name for name in (root / "_versions").children() if name.endswith(".json")
    ]
    return (
        json.loads((root / f"_versions/{record_files[-1]}").read_text())
        if record_files
        else {}
    )
