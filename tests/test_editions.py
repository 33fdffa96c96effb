"""Tests for publishing and expiring versions (editions), including crashes between files, as on an object store."""

import shutil
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tests.support import SimulatedCrash, data_files, to_remote_path, rows, stopping_at
from twinledger.sources.files import OwnFolder, StoragePath
from twinledger.sources.published import DatePartitionedTable, publish_dataset
from twinledger.sources.retention import expire

MAY = date(2025, 5, 31)
JUNE = date(2025, 6, 30)
JULY = date(2025, 7, 31)


def make_dated_df(spark, as_of_date: date | None, num_rows: int) -> DataFrame:
    return spark.range(num_rows, numPartitions=3).select(
        lit(as_of_date).cast("date").alias("as_of_date"), "id"
    )


def make_dated_table(spark, table_path: Path | str) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, str(table_path), {"as_of_date": "date", "id": "bigint"}
    )


def sizes(table: DatePartitionedTable) -> list[tuple]:
    return rows(table.read().groupBy("as_of_date").count())


def editions(table: DatePartitionedTable) -> list[tuple]:
    return rows(
        table.read_editions().groupBy("as_of_date", "edition", "is_current").count()
    )


def read_all_files(directory: Path) -> dict[Path, bytes]:
    return {
        path.relative_to(directory): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def home(tmp_path) -> Path:
    return tmp_path / "marts" / "segments"


@pytest.fixture
def by_date(spark, home) -> DatePartitionedTable:
    table = make_dated_table(spark, home)
    table.write(
        make_dated_df(spark, MAY, 1).union(make_dated_df(spark, JUNE, 3)), [MAY, JUNE]
    )
    return table


@pytest.fixture
def rerun(spark, by_date) -> DatePartitionedTable:
    """Return a table with June versions 1 to 4 (3 to 6 rows) and a single May version (1 row)."""
    for num_rows in (4, 5, 6):
        by_date.write(make_dated_df(spark, JUNE, num_rows), [JUNE])
    return by_date


@pytest.mark.parametrize("size", [0, 2])
def test_write_overwrites_only_target_partition(spark, by_date, home, size):
    may_files = data_files(home / f"as_of_date={MAY}")
    by_date.write(make_dated_df(spark, JUNE, size), [JUNE])
    assert rows(by_date.read()) == [
        (MAY, 0),
        *((JUNE, row_id) for row_id in range(size)),
    ]
    assert data_files(home / f"as_of_date={MAY}") == may_files
    assert (
        spark.read.parquet(
            *(version.folder.location for version in by_date.current().values())
        ).count()
        == 1 + size
    )


def test_failed_write_leaves_all_partitions_unchanged(spark, by_date, home):
    files_before = data_files(home)
    failing_df = (
        make_dated_df(spark, JUNE, 50)
        .coalesce(1)
        .withColumn("id", expr("if(id < 49, id, raise_error('lost'))"))
    )
    with pytest.raises(Exception, match="lost"):
        by_date.write(failing_df, [JUNE])
    assert (sizes(by_date), data_files(home)) == ([(MAY, 1), (JUNE, 3)], files_before)


def test_partition_is_not_visible_until_committed(spark, by_date):
    with stopping_at(StoragePath, "create_text", 1):
        by_date.write(make_dated_df(spark, JULY, 2), [JULY])
    assert not by_date.is_complete(JULY)
    assert by_date.read().count() == 4


@pytest.mark.parametrize(
    ("owner", "step", "size"),
    [
        (OwnFolder, "seal", 3),
        (StoragePath, "create_text", 3),
        (StoragePath, "move_to", 3),
        (OwnFolder, "remove", 5),
    ],
)
def test_overwrite_interrupted_at_any_step_leaves_complete_version(
    spark, by_date, owner, step, size
):
    with stopping_at(owner, step, 1):
        by_date.write(make_dated_df(spark, JUNE, 5), [JUNE])
    assert rows(by_date.read()) == [
        (MAY, 0),
        *((JUNE, row_id) for row_id in range(size)),
    ]
    by_date.write(by_date.read([JUNE]).filter("id < 2"), [JUNE])
    assert rows(by_date.read()) == [(MAY, 0), (JUNE, 0), (JUNE, 1)]


def test_publish_is_atomic_when_files_appear_one_at_a_time(
    spark, by_date, home, tmp_path
):
    replica_dir = tmp_path / "store"
    files_before = read_all_files(home)
    moves = []
    original_move = StoragePath.move_to
    shutil.copytree(home, replica_dir)

    def spy_move(source: StoragePath, target: StoragePath) -> None:
        moves.append(
            (
                source.is_file(),
                Path(target.location).relative_to(home),
                read_all_files(home),
            )
        )
        original_move(source, target)

    with mock.patch.object(StoragePath, "move_to", spy_move):
        by_date.write(make_dated_df(spark, JUNE, 5), [JUNE])
    ((is_file_move, commit_file, files_before_commit),), files_after = (
        moves,
        read_all_files(home),
    )
    assert is_file_move and files_after.items() >= files_before.items()

    # Sorting copies Spark's _SUCCESS marker before the data files.
    for path in [*sorted(files_before_commit.keys() - files_before), commit_file]:
        if path.suffix != ".crc":
            assert sizes(make_dated_table(spark, replica_dir)) == [(MAY, 1), (JUNE, 3)]
            (replica_dir / path).parent.mkdir(exist_ok=True)
            (replica_dir / path).write_bytes((files_before_commit | files_after)[path])
    assert sizes(make_dated_table(spark, replica_dir)) == [(MAY, 1), (JUNE, 5)]


def test_reader_keeps_its_snapshot_when_new_version_is_published(spark, by_date):
    snapshot_df = by_date.read([JUNE])
    by_date.write(make_dated_df(spark, JUNE, 5), [JUNE])
    assert (snapshot_df.count(), by_date.read([JUNE]).count()) == (3, 5)


def test_concurrent_publish_rejects_later_commit(spark, by_date, home):
    with pytest.raises(FileExistsError), by_date.editions(
        JUNE
    ).publishing() as uncommitted_dir:
        make_dated_df(spark, JUNE, 9).write.parquet(uncommitted_dir.location)
        assert expire(spark, home, keep=1) == []
        by_date.write(make_dated_df(spark, JUNE, 5), [JUNE])
    assert sizes(by_date) == [(MAY, 1), (JUNE, 5)]
    assert expire(spark, home) == [(uncommitted_dir.location, None, True)]


def test_register_updates_catalog_table_to_current_versions(spark, by_date):
    by_date.register("dated_ids")
    by_date.write(
        make_dated_df(spark, JUNE, 5).union(make_dated_df(spark, JULY, 2)), [JUNE, JULY]
    )
    count_sql = "SELECT as_of_date, count(*) FROM dated_ids GROUP BY 1"
    assert rows(spark.sql(count_sql)) == [(MAY, 1), (JUNE, 3)]
    by_date.register("dated_ids")
    assert rows(spark.sql(count_sql)) == [(MAY, 1), (JUNE, 5), (JULY, 2)]


def test_versioning_supports_remote_file_systems_and_null_dates(spark, home):
    table = make_dated_table(spark, to_remote_path(home))
    for num_rows in (1, 2):
        table.write(make_dated_df(spark, None, num_rows), [None])
    assert [entry[1:] for entry in expire(spark, home, keep=1)] == [(1, True)]
    assert editions(table) == [(None, 2, True, 2)]


def test_expire_retains_latest_versions_without_renumbering_and_is_idempotent(
    spark, rerun, home
):
    assert expire(spark, home, keep=9) == []
    expired = expire(spark, home.parent, keep=2)
    assert [entry[1:] for entry in expired] == [(1, True), (2, True)]
    assert not any(Path(entry.folder).exists() for entry in expired)
    assert editions(rerun) == [
        (MAY, 1, True, 1),
        (JUNE, 3, False, 5),
        (JUNE, 4, True, 6),
    ]

    remaining_files = read_all_files(home)
    assert (expire(spark, home, keep=2), read_all_files(home)) == ([], remaining_files)
    rerun.write(make_dated_df(spark, JUNE, 7), [JUNE])
    assert editions(rerun)[-1] == (JUNE, 5, True, 7)


@pytest.mark.parametrize("keep", [1, 0, -3])
def test_expire_always_retains_current_version(spark, rerun, home, keep):
    assert [
        entry.edition for entry in expire(spark, home / f"as_of_date={JUNE}", keep)
    ] == [1, 2, 3]
    assert editions(rerun) == [(MAY, 1, True, 1), (JUNE, 4, True, 6)]


def test_expire_preserves_unmanaged_files(spark, rerun, home):
    june_dir = home / f"as_of_date={JUNE}"
    first_version_dir = Path(rerun.editions(JUNE).stored()[0].folder.location)
    unmanaged_files = [
        home / "notes.txt",
        home / "as_of_date=old/x",
        june_dir / "v1-backup/x",
        june_dir / "_editions/notes.json",
    ]
    unmanaged_files += [
        june_dir / f"v1-{'0' * 32}/x",
        first_version_dir / "signed-off.txt",
        first_version_dir / "audit/x",
    ]
    for file in unmanaged_files:
        file.parent.mkdir(exist_ok=True)
        file.write_text("theirs")
    expire(spark, home, keep=1)
    assert all(file.read_text() == "theirs" for file in unmanaged_files)
    assert sorted(map(str, read_all_files(first_version_dir))) == [
        "audit/x",
        "signed-off.txt",
    ]
    assert editions(rerun) == [(MAY, 1, True, 1), (JUNE, 4, True, 6)]


@pytest.mark.parametrize("stop", ["first mark", "second mark", "between two files"])
def test_interrupted_expire_exposes_only_complete_versions_and_can_be_retried(
    spark, rerun, home, stop
):
    def delete_one_file_and_crash(folder: OwnFolder) -> None:
        next(Path(folder.location).glob("*.parquet")).unlink()
        raise SimulatedCrash("stopped by the test")

    versions_before = editions(rerun)
    if stop == "between two files":
        with mock.patch.object(
            OwnFolder, "remove", delete_one_file_and_crash
        ), pytest.raises(SimulatedCrash):
            expire(spark, home)
    else:
        with stopping_at(StoragePath, "touch", 1 if stop == "first mark" else 2):
            expire(spark, home)
    assert (
        {versions_before[0], *versions_before[-2:]}
        <= set(editions(rerun))
        <= set(versions_before)
    )
    assert [entry[1:] for entry in expire(spark, home)] == [(1, True), (2, True)]
    assert editions(rerun) == [versions_before[0], *versions_before[-2:]]
    assert len(data_files(home)) == len(rerun.read_editions().inputFiles())


def test_versions_from_another_run_are_expired_and_reported_but_not_deleted(
    spark, rerun, home, tmp_path
):
    other_run_dir = Path(shutil.copytree(home, tmp_path / "of another run"))
    files_before = data_files(tmp_path)
    expired = expire(spark, other_run_dir)
    assert [entry[1:] for entry in expired] == [(1, False), (2, False)]
    assert [
        version for _, version, *_ in editions(make_dated_table(spark, other_run_dir))
    ] == [1, 3, 4]
    assert data_files(tmp_path) == files_before

    shutil.rmtree(expired[0].folder)
    assert expire(spark, other_run_dir) == expired[1:]


def test_expire_reports_superseded_dataset_copies(spark, tmp_path):
    for num_rows in (1, 2, 3):
        publish_dataset(spark.range(num_rows), str(tmp_path / "risk"), "cases")
    assert expire(spark, tmp_path) == [
        (f"{tmp_path}/risk/_superseded/cases/000001", None, False)
    ]
    assert expire(spark, tmp_path / "nothing here") == []
