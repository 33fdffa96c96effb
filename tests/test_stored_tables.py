"""Tests for the write semantics and failure atomicity of published datasets and versioned tables."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support import data_files, rows, stopping_at, stored_rows
from twinledger.sources.files import StoragePath
from twinledger.sources.published import publish_dataset
from twinledger.sources.versioned import VersionedTable


def test_publish_overwrites_only_its_own_datasets(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        publish_dataset(spark.range(1), str(tmp_path), "theirs")
    assert [
        publish_dataset(spark.range(size), str(tmp_path), "ours").count()
        for size in (3, 2)
    ] == [3, 2]
    assert (tmp_path / "theirs" / "notes.txt").exists()


@pytest.mark.parametrize("stop", ["write", 1, 2])
def test_failed_overwrite_leaves_previous_dataset_readable(spark, tmp_path, stop):
    publish_dataset(spark.range(3), str(tmp_path), "ours")
    failing_df = spark.range(50).selectExpr(
        "if(id < 49, id, raise_error('lost')) AS id"
    )
    with (
        pytest.raises(Exception, match="lost")
        if stop == "write"
        else stopping_at(StoragePath, "move_to", stop)
    ):
        publish_dataset(
            failing_df if stop == "write" else spark.range(5), str(tmp_path), "ours"
        )
    assert (
        spark.read.parquet(str(tmp_path / "ours")).count()
        == stored_rows(data_files(tmp_path))
        == 3
    )


def test_dataset_can_be_overwritten_with_rows_derived_from_itself(spark, tmp_path):
    published_df = publish_dataset(spark.range(3), str(tmp_path), "ours")
    assert rows(
        publish_dataset(published_df.filter("id > 0"), str(tmp_path), "ours")
    ) == [(1,), (2,)]
    assert spark.read.parquet(str(tmp_path / "_superseded/ours/000001")).count() == 3


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: VersionedTable(
        spark, str(tmp_path), {"id": "bigint", "text": "string"}, "id % 2", keys=["id"]
    )


def texts(spark, text: str, *ids: int):
    return spark.range(10).filter(col("id").isin(*ids)).withColumn("text", lit(text))


def test_upsert_writes_only_changed_rows(spark, reopen, tmp_path):
    reopen().commit(texts(spark, "old", 1, 2, 3), source="first")
    even_partition_files = reopen().read(["0"]).inputFiles()
    reopen().commit(texts(spark, "new", 3, 5))
    assert rows(reopen().read()) == [(1, "old"), (2, "old"), (3, "new"), (5, "new")]
    assert reopen().read(["0"]).inputFiles() == even_partition_files
    assert reopen().stamp == {"source": "first"}
    assert rows(reopen().last_added()) == [(3, "new"), (5, "new")]
    assert stored_rows(data_files(tmp_path)) == 5


def test_deletes_and_compaction(spark, reopen):
    table = reopen()
    table.commit(texts(spark, "old", 1, 2, 3, 5))
    table.revise(texts(spark, "new", 1), withdrawn=texts(spark, "old", 3, 5))
    table.commit(texts(spark, "back", 5))
    even_partition_files = table.read(["0"]).inputFiles()
    expected = [(1, "new"), (2, "old"), (5, "back")]
    assert rows(table.read()) == expected
    table.compact()
    assert rows(reopen().read()) == expected
    assert stored_rows(table.read().inputFiles()) == 3
    assert table.read(["0"]).inputFiles() == even_partition_files


def test_table_can_be_opened_from_path_alone(spark, reopen, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, str(tmp_path))
    for text in ("old", "new"):
        reopen().commit(texts(spark, text, 1))
    assert rows(VersionedTable.open(spark, str(tmp_path)).read()) == [(1, "new")]


def test_existing_table_rejects_different_partitioning(spark, reopen, tmp_path):
    reopen().commit(texts(spark, "old", 1))
    with pytest.raises(ValueError, match="id % 2"):
        VersionedTable(
            spark, str(tmp_path), {"id": "bigint", "text": "string"}, "id % 4"
        )


def test_interrupted_commit_is_not_visible_and_can_be_retried(spark, reopen):
    reopen().commit(texts(spark, "old", 1), step=1)
    with stopping_at(StoragePath, "create_text", 1):
        reopen().commit(texts(spark, "new", 3), ["1"], step=2)
    assert (rows(reopen().read()), reopen().stamp) == ([(1, "old")], {"step": 1})
    reopen().commit(texts(spark, "new", 3), ["1"], step=2)
    assert rows(reopen().read()) == [(3, "new")]


def test_commit_from_stale_writer_is_rejected(spark, reopen):
    stale_table = reopen()
    reopen().commit(texts(spark, "first", 1))
    with pytest.raises(FileExistsError):
        stale_table.commit(texts(spark, "second", 1))
    assert rows(reopen().read()) == [(1, "first")]


def test_writer_cleans_up_only_its_own_superseded_folders(spark, reopen):
    reopen().commit(texts(spark, "earlier run", 1))
    table = reopen()
    for text in ("second", "third", "fourth"):
        snapshot_df = table.read()
        table.commit(texts(spark, text, 1), replacing=["1"])
    assert rows(snapshot_df) == [(1, "third")]
    assert [name.partition("-")[0] for name in table.superseded_folders()] == [
        "v1",
        "v3",
    ]
