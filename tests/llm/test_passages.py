"""Test duplicate passage detection against a brute-force comparison of all windows."""

from collections import defaultdict
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    RandomTextGenerator,
    documents,
    sorted_rows,
    shingles,
    split_words,
)
from twinledger.llm.compact_windows import Windows, compact_windows
from twinledger.llm.frames import StagingContext
from twinledger.llm.passages import (
    _window_content_columns,
    _next_pass,
    _positional_ngram_hashes,
    duplicate_passages,
    remove_duplicate_passages,
)


def duplicated_words(rows: list[tuple], threshold: float) -> set[tuple]:
    """Return (doc_id, position) for each word in a 50-word window that matches a window of an earlier document.

    Two windows match when the Jaccard similarity of their shingles is at least `threshold`.
    """
    shingle_index = defaultdict(set)
    duplicates = set()
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [
            frozenset(map(hash, shingles(words[i : i + 50], 5)))
            for i in range(len(words) - 49)
        ]
        for i, window in enumerate(windows):
            candidates = set().union(
                *(shingle_index[shingle] for shingle in sorted(window)[:10])
            )
            if any(
                len(window & other) >= threshold * len(window | other)
                for other in candidates
            ):
                duplicates.update((doc_id, pos) for pos in range(i, i + 50))
        for window in windows:
            for shingle in window:
                shingle_index[shingle].add(window)
    return duplicates


def removed_words(passages: list) -> set[tuple]:
    return {
        (row.doc_id, pos)
        for row in passages
        if not row.kept
        for pos in range(row.start_word, row.end_word)
    }


def test_finds_exact_and_near_duplicates_without_false_positives(spark):
    gen = RandomTextGenerator(1)
    base, common = gen.text(300), gen.text(60)
    texts = [base, base, *(gen.edited(base, edits) for edits in (2, 5, 8, 30))]
    texts += [
        " ".join(word for i, word in enumerate(base.split()) if i % 55),
        "la " * 80,
        "la " * 400,
        "la di " * 90,
    ]
    texts += [f"{gen.text(i * 7)} {common} {gen.text(30)}" for i in range(12)]
    rows = list(enumerate(texts))
    actual = removed_words(duplicate_passages(documents(spark, rows)).collect())
    exact = duplicated_words(rows, 1)
    near = duplicated_words(rows, 0.8)
    assert exact < near
    assert actual == near


def test_finds_short_passages_at_similarity_threshold(spark):
    gen, texts = RandomTextGenerator(6), []
    for length in (50, 55, 60) * 100:
        passage = gen.words(length)
        texts += [
            " ".join(passage),
            " ".join([*passage[: length // 2], "0", *passage[length // 2 + 1 :]]),
        ]
    actual = (
        duplicate_passages(documents(spark, list(enumerate(texts))))
        .filter("NOT kept")
        .collect()
    )
    expected = [
        (i, 0, len(texts[i].split()), i - 1, 41 / 51, False)
        for i in range(1, len(texts), 2)
    ]
    assert sorted(map(tuple, actual)) == expected


def test_finds_passage_preceded_by_its_own_prefix_in_source(spark):
    gen, texts = RandomTextGenerator(7), []
    for _ in range(30):
        passage = gen.words(60)
        texts += [
            " ".join([*passage[:15], *gen.words(10), *passage]),
            " ".join([*passage[:30], "0", *passage[31:]]),
        ]
    actual = (
        duplicate_passages(documents(spark, list(enumerate(texts))))
        .filter("NOT kept")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (i, 0, 60, i - 1, 41 / 51, False) for i in range(1, 60, 2)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_window_matches_agree_with_brute_force_on_repeated_phrases(seed):
    gen = RandomTextGenerator(seed)
    phrases = [gen.text(gen.draw.randint(4, 20)) for _ in range(8)]
    source = " ".join(gen.draw.choices(phrases, k=25))
    copy = " ".join(
        word for word in gen.edited(source, 5).split() if gen.draw.random() > 0.01
    )
    _, similarity, _ = Windows(pa.array([copy]), 5, 46).compare(
        Windows(pa.array([source]), 5, 46), 0.8
    )
    copy_windows, source_windows = (
        [shingles(w[i : i + 50], 5) for i in range(len(w) - 49)]
        for w in (copy.split(), source.split())
    )
    best = np.array(
        [max(len(a & b) / len(a | b) for b in source_windows) for a in copy_windows]
    )
    assert (similarity <= best).all() and ((similarity >= 0.8) == (best >= 0.8)).all()


def test_finds_exact_duplicate_despite_earlier_partial_match(spark):
    gen, texts = RandomTextGenerator(2), []
    for _ in range(30):
        passage = gen.words(50)
        texts += [
            f"{gen.text(20)} {' '.join(passage[:44])} {gen.text(20)}",
            " ".join(passage),
            " ".join(passage),
        ]
    actual = (
        duplicate_passages(documents(spark, list(enumerate(texts))))
        .filter("NOT kept")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (i, 0, 50, i - 1, 1.0, False) for i in range(2, 90, 3)
    ]


def test_finds_near_duplicate_despite_earlier_partial_matches(spark, monkeypatch):
    monkeypatch.setattr("twinledger.llm.passages._SOURCES_PER_PASS", 2)
    gen = RandomTextGenerator(4)
    partials = []
    pairs = []
    for _ in range(60):
        passage = gen.words(50)
        partials += [
            f"{gen.text(20)} {' '.join(passage[i : i + 43])} {gen.text(20)}"
            for i in (0, 3, 6)
        ]
        pairs += [" ".join(passage), " ".join([*passage[:48], *gen.words(2)])]
    rows = list(enumerate(partials + pairs))
    without_partials = removed_words(
        duplicate_passages(documents(spark, rows[len(partials) :])).collect()
    )
    with_partials = removed_words(duplicate_passages(documents(spark, rows)).collect())
    assert len(without_partials) == 50 * len(pairs) / 2
    assert len(without_partials - with_partials) == 0
    assert with_partials <= duplicated_words(rows, 0.8)


def test_finds_near_duplicates_across_successive_edits(spark):
    gen = RandomTextGenerator(5)
    versions = [gen.text(200)]
    for _ in range(25):
        versions.append(gen.edited(versions[-1], 3))
    rows = list(enumerate(versions))
    actual = removed_words(duplicate_passages(documents(spark, rows)).collect())
    expected = duplicated_words(rows, 0.8)
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_short_boilerplate_does_not_trigger_extra_pass(spark):
    gen = RandomTextGenerator(10)
    lines = [gen.text(14) for _ in range(5)]
    passage = gen.text(60)
    texts = [
        " ".join([gen.text(30), *gen.draw.sample(lines, 2), gen.text(30)])
        for _ in range(300)
    ]
    with mock.patch(
        "twinledger.llm.passages._next_pass", wraps=_next_pass
    ) as next_pass:
        actual = duplicate_passages(
            documents(spark, list(enumerate([*texts, passage, passage])))
        ).collect()
    assert sorted(map(tuple, actual)) == [
        (300, 0, 60, 300, 1.0, True),
        (301, 0, 60, 300, 1.0, False),
    ]
    assert next_pass.call_count == 0


def test_stages_unmatched_windows_as_one_hash_per_word(spark, monkeypatch):
    gen = RandomTextGenerator(13)
    bytes_per_word = []
    original_stage = StagingContext.stage

    def stage_and_measure(staging, df):
        staged_df = original_stage(staging, df)
        if "unmatched" in df.columns and not bytes_per_word:
            unmatched = staged_df.select("unmatched").collect()
            num_words = sum(
                len({pos for first, last in runs for pos in range(first, last + 50)})
                for (runs,) in unmatched
            )
            bytes_per_word.append(
                sum(
                    Path(urlparse(uri).path).stat().st_size
                    for uri in staged_df.inputFiles()
                )
                / num_words
            )
        return staged_df

    monkeypatch.setattr(StagingContext, "stage", stage_and_measure)
    lines = [gen.text(20) for _ in range(20)]
    texts = [" ".join(f"{line} {gen.text(20)}" for line in lines) for _ in range(200)]
    assert duplicate_passages(documents(spark, list(enumerate(texts)))).collect() == []
    assert bytes_per_word[0] < 10


@given(st.sets(st.integers(0, 3 * 151 - 1), max_size=12))
def test_unmatched_windows_and_tokens_round_trip_without_duplicates(indices):
    gen = RandomTextGenerator(14)
    offsets = np.array([0, 700, 3])
    windows = Windows(pa.array([gen.text(200) for _ in offsets]), 5, 46)
    mask = np.isin(
        np.arange(len(windows.start)), [i + step for i in indices for step in (0, 1)]
    )
    batch = pa.record_batch(
        {"doc": [0, 1, 2], "tag": [0, 0, 0]}
        | _window_content_columns(offsets, windows, mask)
    )
    positions = windows.places_in(mask)
    for length, starts, keys in (
        (46, windows.start[mask], windows.hash[mask]),
        (1, positions, windows.tokens[positions]),
    ):
        (actual,) = _positional_ngram_hashes([batch], 46, length)
        row_idx = np.searchsorted(windows.bounds, starts, "right") - 1
        assert actual["key"].to_pylist() == keys.view(np.int64).tolist()
        assert actual["doc"].to_pylist() == row_idx.tolist()
        assert (
            actual["first"].to_pylist()
            == (starts - windows.bounds[row_idx] + offsets[row_idx]).tolist()
        )


def test_large_near_duplicate_cluster_converges_in_few_passes(spark):
    gen = RandomTextGenerator(12)
    base, rng = gen.words(60), gen.draw
    versions = [
        [word if rng.random() > 0.04 else rng.choice("0123456789") for word in base]
        for _ in range(200)
    ]
    rows = list(enumerate(map(" ".join, versions)))
    with mock.patch(
        "twinledger.llm.passages._next_pass", wraps=_next_pass
    ) as next_pass:
        actual = removed_words(duplicate_passages(documents(spark, rows)).collect())
    assert actual == duplicated_words(rows, 0.8)
    assert next_pass.call_count <= 3


def test_finds_near_duplicates_despite_partial_matches_at_large_offsets_and_with_repeated_words(
    spark,
):
    gen = RandomTextGenerator(11)
    partials = []
    pairs = []
    for n in range(20):
        passage, prefix_length = gen.words(50), 960 + 5 * n
        partials += [
            f"{gen.text(20)} {' '.join(passage[i : i + 43])} {gen.text(20)}"
            for i in (0, 3, 6)
        ]
        pairs += [
            " ".join([*gen.words(prefix_length), *words])
            for words in (passage, [*passage[:48], *gen.words(2)])
        ]
        # The copy has twelve new shingles, but only five of them are distinct.
        passage = gen.words(36) + [f"a{n}"] * 14
        partials += [
            f"{gen.text(20)} {' '.join(passage[i : i + 30])} {gen.text(20)}"
            for i in (0, 3, 6)
        ]
        pairs += [" ".join(passage), " ".join(passage[:38] + [f"b{n}"] * 12)]
    rows = list(enumerate(partials + pairs))
    assert removed_words(
        duplicate_passages(documents(spark, rows)).collect()
    ) == duplicated_words(rows, 0.8)


def test_remove_duplicate_passages_handles_edge_cases(spark):
    gen = RandomTextGenerator(3)
    passage = gen.text(60)
    unshared = gen.text(70)
    long_text = gen.text(30_000)
    rows = [
        (1, passage),
        (None, passage),
        (2, None),
        (3, ""),
        (4, f"{unshared} {unshared}"),
        (5, long_text),
        (5, long_text),
    ]
    rows += [(6, f"{passage}\n{gen.text(40)}"), (7, " ".join(passage.split()[:49]))]
    docs_df = documents(spark, rows)
    deduped_df = remove_duplicate_passages(docs_df)
    # A window that extends five words past the shared passage still matches on 41 of its 46 shingles.
    expected = [
        *rows[:1],
        (None, ""),
        *rows[2:7],
        (6, " ".join(rows[7][1].split()[65:])),
        rows[8],
    ]
    assert deduped_df.columns == docs_df.columns
    assert sorted_rows(deduped_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )


def test_distinct_texts_with_same_id_stay_separate_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("twinledger.llm.passages._BROADCAST_ROWS", 0)
    gen = RandomTextGenerator(8)
    passage, other = gen.text(60), gen.text(60)
    deduped_df = remove_duplicate_passages(
        documents(spark, [(-3, passage), (2, passage), (2, other), (4, other)])
    )
    expected = [(-3, passage), (2, ""), (2, other), (4, "")]
    assert sorted_rows(deduped_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )


def test_lacking_in_selects_smallest_tokens_missing_from_source_per_window():
    gen = RandomTextGenerator(9)
    source = gen.text(400)
    copy_windows, source_windows = (
        Windows(pa.array([text]), 5, 46) for text in (gen.edited(source, 12), source)
    )
    mask = np.arange(len(copy_windows.start)) % 90 < 20
    source_tokens = set(source_windows.tokens)
    expected = set()
    for start in copy_windows.start[mask]:
        missing = sorted(
            (copy_windows.tokens[i], i)
            for i in range(start, start + 46)
            if copy_windows.tokens[i] not in source_tokens
        )
        expected.update(i for _, i in missing[:6])
    assert (
        copy_windows.lacking_in(source_windows, mask, 6).tolist()
        == sorted(expected)
        != []
    )


def test_empty_input(spark):
    assert duplicate_passages(documents(spark, [])).collect() == []


@given(st.lists(st.integers(0, 12), max_size=60), st.integers(1, 8))
def test_each_long_subsequence_maps_to_one_compact_window_with_its_minimum(
    values, width
):
    tree = compact_windows(
        np.array(values, np.uint64) << 32, np.array([0, len(values)]), width
    )
    for start in range(len(values)):
        for end in range(start + width, len(values) + 1):
            (centre,) = (
                i
                for left, i, right in zip(*tree, strict=True)
                if left <= start <= i < end <= right
            )
            assert values[centre] == min(values[start:end])
