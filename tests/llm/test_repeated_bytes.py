"""Test removal of repeated byte strings against a brute-force count of all windows."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import RandomTextGenerator, documents, sorted_rows
from twinledger.llm.repeated_bytes import equal_suffixes, remove_repeated_bytes


def brute_force_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                removed_mask[i : i + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], kept_bytes)
        )
    return sorted_rows(results)


def removed(spark, rows: list[tuple], window: int, **options) -> list[tuple]:
    results = remove_repeated_bytes(documents(spark, rows), window, **options).collect()
    return sorted_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


def test_matches_brute_force_on_duplicates_edits_periodic_text_and_edge_cases(spark):
    gen = RandomTextGenerator(1)
    base, repeated = gen.text(400), gen.text(90)
    full_window, too_short = (
        gen.text(99).replace("é", "")[:size] for size in (400, 399)
    )
    texts = [base, base, gen.edited(base, 3), gen.edited(base, 9)]
    texts += [
        f"1{full_window}2",
        f"3{full_window}4",
        f"5{too_short}6",
        f"7{too_short}8",
        full_window[:200],
        full_window[200:],
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "ab " * 3000,
        "xyz" * 150,
        f"{repeated} {gen.text(50)} {repeated}",
    ]
    texts += [None, "", "é" * 199, gen.text(30_000) + base[500:1200]]
    rows = [
        *enumerate(texts),
        (None, base[:900]),
        (None, gen.text(80)),
        (0, gen.text(80)),
    ]
    rows += [(50, gen.text(70))] * 2
    assert removed(spark, rows, 400) == brute_force_repeats(rows, 400)


def test_splits_skewed_buckets_without_losing_windows(spark):
    gen = RandomTextGenerator(2, letters="abc", vocabulary=40)
    passage = RandomTextGenerator(3).text(25)
    rows = [
        (doc_id, f"{gen.text(12)} {passage} {gen.text(12)}") for doc_id in range(150)
    ]
    rows += rows[:5]
    assert removed(spark, rows, 45, bucket_bytes=300) == brute_force_repeats(rows, 45)


@pytest.mark.parametrize("window", [1, 13])
def test_short_windows_over_small_alphabet(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))) + chr(99 + doc_id))
        for doc_id in range(40)
    ]
    assert removed(spark, rows, window) == brute_force_repeats(rows, window)


def test_spans_come_only_from_suffix_sort(spark, monkeypatch):
    monkeypatch.setattr(
        "twinledger.llm.repeated_bytes.equal_suffixes",
        lambda data, starts, *_: starts[:0],
    )
    text = RandomTextGenerator(4).text(200)
    assert [
        spans for _, _, spans, _ in removed(spark, [(1, text), (2, text)], 400)
    ] == [[], []]


def test_empty_input(spark):
    assert removed(spark, [], 400) == []


@given(st.text("ab\0", max_size=80), st.integers(1, 20))
def test_radix_sort_returns_exactly_the_equal_suffixes(text, depth):
    starts = np.arange(max(len(text) - depth + 1, 0))
    counts = Counter(text[i : i + depth] for i in starts)
    expected = [i for i in starts if counts[text[i : i + depth]] > 1]
    assert (
        sorted(
            equal_suffixes(
                np.frombuffer(text.encode(), np.uint8), starts.copy(), starts * 0, depth
            )
        )
        == expected
    )
