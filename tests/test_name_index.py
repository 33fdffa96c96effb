"""Tests for the persisted name index, using a full scan as the reference. All names are synthetic."""

import random
import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, split

from tests.support import (
    assert_matches_spec,
    bytes_read,
    configured,
    customer,
    data_files,
    to_remote_path,
    rows,
    stopping_at,
    stored_rows,
    write_bank,
)
from twinledger.operators.name_index import NameIndex
from twinledger.operators.profile import matches_term
from twinledger.plans.profile.queries import (
    customer_name_index,
    customer_search,
    search_names,
)
from twinledger.sources.files import StoragePath

# Covers context-sensitive and length-changing lowercasing, both forms of accents, and LIKE/regex metacharacters.
ALPHABET = "aAbİiıΣσςßẩẨé \xa0\n%_.\\(😀𐐀?"


def master(spark, *names: str | None) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(names, -1)), "customer_id bigint, customer_name string"
    )


def build(customers: DataFrame, folder: Path, **options) -> NameIndex:
    return NameIndex.build(
        customers,
        StoragePath(customers.sparkSession, to_remote_path(folder)),
        **options,
    )


def test_search_matches_hand_computed_results(spark, tmp_path):
    index = build(
        master(spark, "Anna", "Hannah & Anna", None, "", "ann nna", "Anna", "No. 1"),
        tmp_path,
    )
    result_df = index.search(
        [
            "ANNA",
            "ANNA",
            "h",
            "& ",
            "1",
            "-1",
            "01",
            "+2",
            "2",
            "",
            "annah & annas",
            "a_n",
        ]
    )
    assert rows(result_df) == [
        ("& ", 0, "Hannah & Anna"),
        ("-1", -1, "Anna"),
        ("1", 1, None),
        ("1", 5, "No. 1"),
        ("2", 2, ""),
        ("ANNA", -1, "Anna"),
        ("ANNA", 0, "Hannah & Anna"),
        ("ANNA", 4, "Anna"),
        ("h", 0, "Hannah & Anna"),
    ]


@pytest.mark.parametrize("count", [30, 3000])
def test_search_matches_full_scan_for_random_terms(spark, tmp_path, count):
    rng = random.Random(count)
    names = [
        "".join(rng.choices(ALPHABET, k=rng.randrange(1, 30))) for _ in range(1500)
    ]
    names.append("".join(rng.choices("xyz", k=300_000)) + "The End")
    terms = {
        "".join(rng.choices(ALPHABET, k=rng.randrange(1, 6))) for _ in range(count)
    } | {*ALPHABET, "THE END"}
    for name in rng.choices(names, k=count):
        start = rng.randrange(len(name))
        terms.add(
            rng.choice([str, str.upper])(name[start : start + rng.randrange(1, 12)])
        )
    customers = master(spark, *names, None, "")
    customer_terms_df = customers.withColumn(
        "term", explode(split(lit("|".join(terms)), r"\|"))
    )
    expected = rows(
        customer_terms_df.filter(matches_term(col("term"))), "term", "customer_id"
    )
    assert (
        rows(build(customers, tmp_path).search(sorted(terms)), "term", "customer_id")
        == expected
    )
    assert ("THE END", len(names) - 2) in expected


def test_search_reads_only_relevant_buckets(spark, tmp_path):
    name_expr = "concat(left(sha1(string(id)), 20), if(id % 20000 = 7, ' Đẩu & Partners', '')) AS customer_name"
    index = build(
        spark.range(40_000).selectExpr("id AS customer_id", name_expr),
        tmp_path,
        rows_per_bucket=30_000,
    )
    index_bytes = sum(Path(file).stat().st_size for file in data_files(tmp_path))
    original_read = NameIndex._read
    assert index.buckets["postings"] > 50
    for term, match_count, max_posting_buckets in [
        ("ẩ", 2, 1),
        ("ĐẨ", 2, 1),
        ("đẩu & partners", 2, 3),
        ("đẩu & sons", 0, 0),
    ]:
        bytes_before = bytes_read(spark)
        with mock.patch.object(
            NameIndex, "_read", autospec=True, side_effect=original_read
        ) as read_spy:
            assert index.search([term]).count() == match_count
        buckets_read = {
            call.args[1]: len(call.args[2]) for call in read_spy.call_args_list
        }
        assert (
            buckets_read.get("postings", 0) <= max_posting_buckets
            and buckets_read.get("names", 0) <= match_count
        )
        assert bytes_read(spark) - bytes_before < index_bytes / 10


def test_skewed_ngram_is_written_by_multiple_tasks(spark, tmp_path):
    customers = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS customer_id", "'a' AS customer_name"
    )
    aqe_conf = {
        "advisoryPartitionSizeInBytes": "10k",
        "coalescePartitions.enabled": "false",
    }
    with configured(
        spark, {f"spark.sql.adaptive.{name}": value for name, value in aqe_conf.items()}
    ):
        index = build(customers, tmp_path)
    posting_files = [file for file in data_files(tmp_path) if "/postings/" in file]
    assert max(stored_rows([file]) for file in posting_files) < 10_000
    assert index.search(["A"]).count() == 30_000


def test_rebuild_replaces_index_atomically(spark, tmp_path):
    old_bank, new_bank = (
        write_bank(tmp_path / name, customers=[customer(1, customer_name=name)])
        for name in ("Old", "Bold")
    )
    output = str(tmp_path / "profile")
    with pytest.raises(FileNotFoundError):
        search_names(spark, output, ["old"])
    customer_name_index(spark, old_bank, output=output, terms=[])
    shutil.rmtree(old_bank)
    for target, method_name, call_number in [
        (NameIndex, "_write", 3),
        (StoragePath, "create_text", 1),
    ]:
        with stopping_at(target, method_name, call_number):
            customer_name_index(spark, new_bank, output=output)
        assert rows(search_names(spark, output, ["old"])) == [("old", 1, "Old")]
    assert rows(customer_name_index(spark, new_bank, output=output, terms=["old"])) == [
        ("old", 1, "Bold")
    ]


def test_indexed_customer_search_matches_spec(spark, awkward_bank, tmp_path):
    customer_name_index(spark, awkward_bank, output=tmp_path, terms=[])
    assert_matches_spec(
        customer_search(spark, awkward_bank, indexed=str(tmp_path)),
        "customer_search",
        awkward_bank,
    )
