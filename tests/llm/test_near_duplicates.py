"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from tests.llm.corpora import (
    RandomTextGenerator,
    documents,
    sorted_rows,
    shingles,
    split_words,
)
from twinledger.llm import near_duplicates
from twinledger.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from twinledger.llm.sketching import fast_sketches


def brute_force_groups(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = [shingles(split_words(text), width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return sorted_rows(
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    )


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    generator = RandomTextGenerator(1)
    base = generator.text(200)
    long_text = generator.text(40_000)
    words = generator.words(400)
    texts = [
        base,
        base.replace(" ", "\t\n").encode().upper().decode(),
        *(generator.edited(base, n) for n in range(1, 12)),
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 120, 8)]
    texts += [" ".join(words[300:end]) for end in (353, 343)] + [
        " ".join(words[240:end]) for end in (293, 282)
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "one two",
        "ONE  two",
        "two one",
        "É",
        "é",
        "a a a a a a",
        "a a a a",
    ]
    texts += [long_text, long_text[900:]]
    return [
        *enumerate(texts),
        (None, base),
        (None, "alone here"),
        (2, "another text under a used id"),
        (0, base),
    ]


def test_duplicates_chains_thresholds_and_edge_cases_match_brute_force(spark, odd_rows):
    result = near_duplicate_groups(
        documents(spark, odd_rows), NearDuplicateConfig(shingle_words=4)
    )
    assert sorted_rows(result.collect()) == brute_force_groups(odd_rows, 4)


def test_splitting_large_buckets_into_cells_preserves_all_matches(spark):
    generator = RandomTextGenerator(2)
    base = generator.text(300)
    boilerplate = generator.text(150)
    texts = [generator.edited(base, 2 + i % 5) for i in range(120)]
    texts += [f"{boilerplate} {generator.text(8 + i % 30)}" for i in range(80)]
    rows = list(enumerate(texts))
    result = near_duplicate_groups(
        documents(spark, rows), NearDuplicateConfig(cell_places=16)
    )
    assert sorted_rows(result.collect()) == brute_force_groups(rows, 5)


def test_large_bucket_sharing_only_boilerplate_skips_per_cell_comparison(spark):
    generator = RandomTextGenerator(4)
    boilerplate = generator.text(140)
    rows = [(doc_id, f"{boilerplate} {generator.text(45)}") for doc_id in range(400)]
    with mock.patch.object(
        near_duplicates, "_links", wraps=near_duplicates._links
    ) as links_spy:
        result = near_duplicate_groups(
            documents(spark, rows), NearDuplicateConfig(cell_places=16)
        )
    assert links_spy.call_count == 1
    assert all(row.kept for row in result.collect())


def test_keeps_exactly_one_row_per_group(spark):
    base = RandomTextGenerator(3).text(100)
    docs = documents(
        spark,
        [
            (2, base),
            (1, base + " more"),
            (1, base + " more"),
            (None, base),
            (3, None),
            (4, ""),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(deduped_df.select("doc_id", "text").collect()) == [
        (1, base + " more"),
        (3, None),
        (4, ""),
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketches_are_dense_and_unbiased_with_minhash_level_variance(size):
    sets = np.random.default_rng(size).integers(0, 2**63, (300, size)).astype(np.uint64)
    full_sketches = fast_sketches(sets.ravel(), np.arange(301) * size, 128)
    subset_sketches = fast_sketches(
        sets[:, : size * 4 // 5].ravel(), np.arange(301) * (size * 4 // 5), 128
    )
    jaccard_estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert full_sketches.max() < 2**56
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * (0.8 * 0.2 / 128) ** 0.5
