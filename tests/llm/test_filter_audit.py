"""Tests for the filter audit, checked against a brute-force run of every filter ordering."""

import re
from collections import Counter
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql.functions import length

from tests.llm.corpora import (
    WORD,
    RandomTextGenerator,
    documents,
    with_clashing_columns,
)
from tests.support import rows
from twinledger.llm.counting_bloom import BloomConfig, build_repeat_filter
from twinledger.llm.filter_audit import (
    EXACT_DUPLICATE,
    audit_filters,
    failure_masks,
    has_symbols,
    is_short,
)


def labels(spark, label_rows: list[tuple]):
    return with_clashing_columns(
        spark.createDataFrame(label_rows, "doc_id bigint, quality int, toxic int")
    )


def brute_force_audit(docs: list[tuple], label_rows: list[tuple]) -> list[tuple]:
    def sort_key(doc_id: int | None) -> float:
        return float("inf") if doc_id is None else doc_id

    def get_failures(doc_id: int | None, text: str) -> set[str]:
        words = WORD.findall(text)
        failure_flags = (
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(set(text) & set("#$%&*|")),
            any(
                (other_text or "") == text and sort_key(other_id) < sort_key(doc_id)
                for other_id, other_text, _ in docs
            ),
        )
        return {
            filter_id
            for filter_id, failed in zip("ABCDE", failure_flags, strict=True)
            if failed
        }

    good_ids, toxic_ids = (
        {row[0] for row in label_rows if row[column] == 1} - {None} for column in (1, 2)
    )
    evaluated = [(i, lang or "", get_failures(i, text or "")) for i, text, lang in docs]
    results = []
    shapley = Counter()
    for group, order in product(
        {group for _, group, _ in evaluated}, permutations("ABCDE")
    ):
        remaining = group_docs = [
            (i, failures) for i, doc_group, failures in evaluated if doc_group == group
        ]
        for step, filter_id in enumerate(order, 1):
            dropped, remaining = [
                i for i, failures in remaining if filter_id in failures
            ], [doc for doc in remaining if filter_id not in doc[1]]
            failing = [failures for _, failures in group_docs if filter_id in failures]
            counts = (
                len(remaining),
                len(dropped),
                len(failing) - len(dropped),
                failing.count({filter_id}),
            )
            dropped_by_label = (
                sum(i in ids for i in dropped) for ids in (good_ids, toxic_ids)
            )
            results.append((group, "".join(order), step, *counts, *dropped_by_label))
            shapley[group, filter_id] += len(dropped)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in results)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    generator = RandomTextGenerator(1)
    distinct = [f"w{i}" for i in range(100)]
    texts = [
        None,
        "",
        " \t\n",
        "A" + "é" * 9,
        "AB" + "😀" * 17,
        "a\xa0b",
        "x y",
        "x y ",
        "X y",
        generator.text(500_000),
    ]
    texts += [
        " ".join(distinct[:99]),
        *(" ".join(distinct[:n] + ["w0"] * (100 - n)) for n in (100, 80, 79)),
    ]
    for num_words, repeats, case_fn, symbol in product(
        (20, 120), (1, 3), (str, str.upper), ("", " |", "#")
    ):
        texts.append(
            case_fn(" ".join(generator.words(num_words // repeats) * repeats)) + symbol
        )
    texts += generator.draw.choices(texts[10:], k=60) + [texts[9]] + [texts[11]] * 50
    generator.draw.shuffle(texts)
    doc_rows = [
        (i - 5, text, generator.draw.choice(["en", "de", "", None]))
        for i, text in enumerate(texts)
    ]
    return [
        *doc_rows,
        *[(900, "twice", "en")] * 2,
        (900, "other", "en"),
        (None, "twice", "fr"),
        (None, "alone", "fr"),
    ]


@pytest.mark.parametrize(
    "sizing",
    [BloomConfig(), BloomConfig(counters_per_row=0.1), BloomConfig(max_sieve_bytes=64)],
)
def test_audit_matches_brute_force_for_any_bloom_filter_size(spark, corpus, sizing):
    label_rows = [
        (doc_id, [1, 0, None][doc_id % 3], doc_id % 2) for doc_id in range(0, 400, 2)
    ]
    label_rows += [(3, 1, 1), (3, 1, 0), (None, 1, 1), (900, 1, 1)]
    result = audit_filters(
        documents(spark, corpus), labels(spark, label_rows), sizing=sizing
    )
    assert rows(result) == brute_force_audit(corpus, label_rows)
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        "twinledger.llm.filter_audit._text_hash", lambda: length("text").cast("bigint")
    )
    docs = documents(
        spark, [(1, "ab"), (2, "cd"), (3, "ab"), (4, "ef"), (5, "cd"), (6, "g")]
    )
    assert rows(
        failure_masks(docs, {"E": EXACT_DUPLICATE}).filter("mask = 1"), "doc_id"
    ) == [(3,), (5,)]


def test_custom_filters_match_hand_computed_results(spark):
    docs = documents(spark, [(1, "a"), (2, "#"), (3, "# a"), (4, "a b")])
    filters = {"S": lambda text: is_short(text, words=2), "Y": has_symbols}
    assert rows(
        audit_filters(docs, labels(spark, [(2, 1, 0)]), filters, by="verdict")
    ) == [
        ("other", "SY", 1, 2, 2, 0, 1, 1, 0, 3),
        ("other", "SY", 2, 1, 1, 1, 1, 0, 0, 3),
        ("other", "YS", 1, 2, 2, 0, 1, 1, 0, 3),
        ("other", "YS", 2, 1, 1, 1, 1, 0, 0, 3),
    ]


@pytest.mark.parametrize(("limit", "doubtful"), [(2**20, 0.002), (2**16, 0.02)])
def test_bloom_filter_fits_size_limit_with_no_false_negatives_and_few_false_positives(
    spark, limit, doubtful
):
    numbers = spark.range(150_000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 0, id % 148500) AS n"
    )
    bloom_filter = build_repeat_filter(numbers, "n", BloomConfig(max_sieve_bytes=limit))
    values, counts = np.unique(numbers.toArrow()["n"].to_numpy(), return_counts=True)
    assert bloom_filter.bits.nbytes <= limit
    assert (
        bloom_filter.may_repeat(values[counts > 1]).all() and (counts > 1).sum() == 1001
    )
    assert bloom_filter.may_repeat(values[counts == 1]).mean() < doubtful


def test_empty_tables(spark):
    assert audit_filters(documents(spark, []), labels(spark, [])).collect() == []
    single_doc = [(1, None, None)]
    assert rows(
        audit_filters(documents(spark, single_doc), labels(spark, []))
    ) == brute_force_audit(single_doc, [])
