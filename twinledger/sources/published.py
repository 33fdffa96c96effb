"""Published outputs: plain Parquet datasets with fixed names, and tables with versioned date partitions."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from twinledger.functions.dates import Dates, date_literal
from twinledger.session import run_concurrently
from twinledger.sources.editions import DatasetVersion, VersionStore
from twinledger.sources.files import StoragePath, literal
from twinledger.sources.schemas import Schema, to_ddl

logger = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SUPERSEDED_DIR = "_superseded"


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
        )
        .limit(0)
    )


def publish_dataset(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a dataset to `folder`, replacing any previous version, and return a DataFrame over the written files.

    A replacement is staged and then swapped in, so a failed rerun leaves the previous dataset intact and `df` may
    be derived from it. The previous dataset is archived in `_superseded` rather than deleted.
    """
    parent = StoragePath(df.sparkSession, folder)
    target = parent / name
    _mark_as_owned(parent, name)
    writer = (df.hint("rebalance", partition_by) if partition_by else df).write
    if target.exists():
        staging_dir = parent.new_folder("_incoming")
        try:
            writer.parquet(staging_dir.location, partitionBy=partition_by)
            _replace_folder(staging_dir, target, parent / SUPERSEDED_DIR / name)
        finally:
            staging_dir.remove()
    else:
        writer.parquet(target.location, partitionBy=partition_by)
    logger.info("published %s", target.location)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(target.location)
        .selectExpr(*df.columns)
    )


def _mark_as_owned(folder: StoragePath, name: str) -> None:
    """Write an ownership marker for a dataset, so an unrelated folder with the same name is never replaced."""
    marker = folder / f"_{name}.published"
    if not marker.exists():
        if (folder / name).exists():
            raise FileExistsError(
                f"{folder.location}/{name} exists and was not published by twinledger"
            )
        marker.touch()


def _replace_folder(
    staging_dir: StoragePath, target: StoragePath, archive_dir: StoragePath
) -> None:
    backup_dir = (
        archive_dir
        / f"{max(map(int, filter(str.isdecimal, archive_dir.children())), default=0) + 1:06}"
    )
    target.move_to(backup_dir)
    try:
        staging_dir.move_to(target)
    except Exception:
        backup_dir.move_to(target)
        raise


def publish_datasets(
    spark: SparkSession, folder: str, datasets: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish independent datasets concurrently."""
    published_dfs = run_concurrently(
        spark, lambda name: publish_dataset(datasets[name], folder, name), datasets
    )
    return dict(zip(datasets, published_dfs, strict=True))


class DatePartitionedTable:
    """A table partitioned by `as_of_date`, where a write replaces only the specified partitions.

    Each partition is a `VersionStore` whose versions are plain Parquet with all columns. Published files are never
    moved or modified, so a reader can finish reading one version while the next is published.
    """

    def __init__(self, spark: SparkSession, location: str, schema: Schema):
        self._spark = spark
        self._root = StoragePath(spark, location)
        self._schema = schema

    def editions(self, day: date | None) -> VersionStore:
        return VersionStore(self._root / f"as_of_date={day or NULL_PARTITION}")

    def is_complete(self, day: date | None) -> bool:
        return self.editions(day).current() is not None

    def current(self, dates: Dates | None = None) -> dict[date | None, DatasetVersion]:
        """Return the current version for each of `dates` (all dates by default), omitting dates without one."""
        versions = {
            day: self.editions(day).current()
            for day in (self._days() if dates is None else dates)
        }
        return {day: version for day, version in versions.items() if version}

    def write(self, df: DataFrame, dates: Dates) -> None:
        """Publish a new version for each of `dates` from `df`, which may be derived from the table itself.

        Multiple dates are staged in a single partitioned write. Each partition is moved to its version folder before
        the version is committed, so readers do not depend on atomic renames.
        """
        df, staging_dir = df.selectExpr(*self._schema), self._root.new_folder(
            "_incoming"
        )
        unique_dates = list(dict.fromkeys(dates))

        def publish_partition(day: date | None) -> None:
            staged_partition = staging_dir / f"edition_of={day or NULL_PARTITION}"
            with self.editions(day).publishing() as folder:
                if len(unique_dates) == 1:
                    df.filter(
                        col("as_of_date").eqNullSafe(date_literal(day))
                    ).write.parquet(folder.location)
                elif staged_partition.exists():
                    (staged_partition / "_SUCCESS").touch()
                    staged_partition.move_to(folder)
                else:
                    create_empty_df(self._spark, self._schema).write.parquet(
                        folder.location
                    )

        try:
            if len(unique_dates) > 1:
                staging_df = df.withColumn("edition_of", col("as_of_date"))
                staging_df.write.parquet(staging_dir.location, partitionBy="edition_of")
            run_concurrently(self._spark, publish_partition, unique_dates)
        finally:
            staging_dir.remove()

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the current version of each of `dates` (all dates by default)."""
        return self._rows([*self.current(dates).values()])

    def read_editions(self, dates: Dates | None = None) -> DataFrame:
        """Read all unexpired versions, adding `edition` (the version number) and `is_current` columns."""
        version_groups: dict[tuple[int, bool], list[DatasetVersion]] = {}
        for day in self._days() if dates is None else dict.fromkeys(dates):
            stored_versions = self.editions(day).stored()
            for version in stored_versions:
                version_groups.setdefault(
                    (version.number, version is stored_versions[-1]), []
                ).append(version)
        version_dfs = (
            self._rows(versions).withColumns(
                {"edition": lit(number), "is_current": lit(is_current)}
            )
            for (number, is_current), versions in (
                version_groups or {(0, False): []}
            ).items()
        )
        return reduce(DataFrame.union, version_dfs)

    def register(self, name: str) -> None:
        """Point a catalog table's partitions at the current versions, so SQL users can query it by name.

        Creates an external table if it is not in the session's catalog. Each partition is updated atomically.
        """

        def execute_with_location(statement: str, folder: StoragePath) -> None:
            escaped = folder.resolved().replace("\\", "\\\\").replace("'", "\\'")
            self._spark.sql(f"{statement} LOCATION '{escaped}'")

        definition = (
            f"({to_ddl(self._schema)}) USING parquet PARTITIONED BY (as_of_date)"
        )
        execute_with_location(
            f"CREATE TABLE IF NOT EXISTS {name} {definition}", self._root
        )
        if dict(self._spark.table(name).dtypes) != self._schema:
            raise ValueError(
                f"the catalog's table {name} has other columns than {self._root.location}"
            )
        for day, version in self.current(list(filter(None, self._days()))).items():
            execute_with_location(
                f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (as_of_date = '{day}')",
                version.folder,
            )
            execute_with_location(
                f"ALTER TABLE {name} PARTITION (as_of_date = '{day}') SET",
                version.folder,
            )

    def _days(self) -> list[date | None]:
        folders = self._root.glob(
            f"as_of_date={{[0-9][0-9][0-9][0-9]-[01][0-9]-[0-3][0-9],{NULL_PARTITION}}}"
        )
        partition_values = (folder.removeprefix("as_of_date=") for folder in folders)
        return [
            None if value == NULL_PARTITION else date.fromisoformat(value)
            for value in partition_values
        ]

    def _rows(self, versions: Sequence[DatasetVersion]) -> DataFrame:
        if not versions:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(to_ddl(self._schema)).parquet(
            *(literal(v.folder.location) for v in versions)
        )
