"""Tests for ranked search, checked against brute-force scoring of every document for every item."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    RandomTextGenerator,
    documents,
    sorted_rows,
    split_terms,
    with_clashing_columns,
)
from twinledger.llm.lexical_search import IndexConfig, rank_documents
from twinledger.llm.posting_blocks import (
    TopK,
    BlockedIndex,
    Query,
    clustered,
    build_companion_terms,
)


def items(spark, item_rows: list[tuple]):
    return with_clashing_columns(
        spark.createDataFrame(item_rows, "item_id bigint, text string")
    )


def brute_force_ranking(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    doc_stats = [
        (doc_id, tf, tf.total())
        for doc_id, text in docs
        if (tf := Counter(split_terms(text)))
    ]
    n = len(doc_stats)
    total_len = sum(doc_len for *_, doc_len in doc_stats)
    doc_freq = Counter(term for _, tf, _ in doc_stats for term in tf)

    def bm25_score(query: Counter, tf: Counter, doc_len: int) -> int:
        norm = 75 + 25 * doc_len * n // total_len
        idf = {
            term: math.floor(1000 * math.log((2 * n + 2) / (2 * doc_freq[term] + 1)))
            for term in query & tf
        }
        return sum(
            query[t] * w * (10**9 * tf[t] // (1000 * tf[t] + 12 * norm))
            for t, w in idf.items()
        )

    results = []
    for item_id, text in set(queries):
        query = Counter(split_terms(text))
        scored = sorted(
            (-bm25_score(query, tf, doc_len), doc_id is None, doc_id or 0, doc_id)
            for doc_id, tf, doc_len in doc_stats
        )
        results += [
            (item_id, rank, row[-1], -row[0])
            for rank, row in enumerate(scored[:k], 1)
            if row[0]
        ]
    return sorted_rows(results)


def build_index(
    vectors: np.ndarray, queries: list[Query], width: int, block_size: int
) -> BlockedIndex:
    rows, terms = np.nonzero(vectors)
    companions = build_companion_terms(queries, vectors.shape[1], width)
    docs = np.arange(len(vectors))
    return BlockedIndex(
        docs,
        (rows, terms, vectors[rows, terms]),
        companions,
        np.ones(len(companions)),
        block_size,
    )


def test_scores_match_hand_computed_values(spark):
    docs = documents(spark, [(1, "Cat, cat_dog"), (2, "dog"), (3, "É"), (4, "...")])
    # Three documents contain five terms in total. IDF: "cat" 980, "dog" 470. Length norm: 120 for doc 1, 90 for doc 2.
    expected = [
        (7, 1, 1, 980 * 581_395 + 2 * 470 * 409_836),
        (7, 2, 2, 2 * 470 * 480_769),
    ]
    result = rank_documents(docs, items(spark, [(7, "CAT dog-dog é")]))
    assert sorted_rows(result.collect()) == expected
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]


@pytest.mark.parametrize(
    ("k", "blocking"),
    [
        (20, IndexConfig()),
        (
            3,
            IndexConfig(
                block_size=3, summary_width=2, shard_cells=9000, group_terms=2000
            ),
        ),
    ],
)
def test_duplicates_ties_and_edge_cases_match_brute_force_for_any_index_config(
    spark, k, blocking
):
    generator = RandomTextGenerator(1, vocabulary=400)
    duplicate = f"all {generator.text(30)}"
    texts = [
        f"all {generator.text(generator.draw.choice([1, 5, 40, 300]))}"
        for _ in range(300)
    ] + [duplicate] * 150
    generator.draw.shuffle(texts)
    texts += [
        None,
        "",
        "?!",
        "all Éa 😀\xa0b ÉA",
        f"all {generator.text(500_000)} needle",
    ]
    docs = [*enumerate(texts, -9), (None, "all needle"), *[(5, "all needle")] * 2]
    queries = [
        *enumerate(generator.text(n) for n in (1, 2, 8, 30, 30, 3000)),
        *[(6, duplicate)] * 2,
        (6, "needle"),
    ]
    queries += [
        (7, None),
        (8, ""),
        (9, "unheard0of"),
        (10, "all"),
        (None, "Éa éa 😀\xa0b"),
    ]
    result = rank_documents(
        documents(spark, docs), items(spark, queries), k, blocking=blocking
    )
    assert sorted_rows(result.collect()) == brute_force_ranking(docs, queries, k)


def test_term_in_every_document_has_zero_weight(spark):
    docs = documents(spark, [(doc_id, "all") for doc_id in range(600)])
    assert rank_documents(docs, items(spark, [(1, "all")])).collect() == []


def test_empty_tables(spark):
    assert (
        rank_documents(documents(spark, []), items(spark, [(1, "a")])).collect() == []
    )
    assert (
        rank_documents(documents(spark, [(1, "a")]), items(spark, [])).collect() == []
    )


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 6), st.integers(1, 6), st.integers(1, 5))
def test_block_pruning_preserves_exact_top_k(seed, width, block_size, k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(1, 4, (40, 12)) * (rng.random((40, 12)) < rng.random(12))
    weights = rng.integers(1, 4, (4, 12)) * (rng.random((4, 12)) < 0.4)
    queries = [Query(np.flatnonzero(row), row[row > 0]) for row in weights]
    index = build_index(vectors, queries, width, block_size)
    for query, scores in zip(queries, weights @ vectors.T, strict=True):
        index.search(query, top_k := TopK(k))
        expected = [
            doc for doc in np.argsort(-scores, kind="stable")[:k] if scores[doc]
        ]
        assert (top_k.docs.tolist(), top_k.scores.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_clustering_groups_similar_documents_within_each_posting_list():
    rng = np.random.default_rng(1)
    topics = np.concatenate(
        [rng.permutation(np.repeat(np.arange(2), 16)) for _ in range(2)]
    )
    order = clustered(
        np.float32(100 * np.eye(2)[topics] + rng.random((64, 2))),
        np.array([32, 0, 32]),
        8,
    )
    assert sorted(order[:32]) == list(range(32))
    assert all(len(set(block)) == 1 for block in topics[order].reshape(-1, 8))


def test_clustering_improves_block_pruning(monkeypatch):
    rng = np.random.default_rng(2)
    query = Query(np.arange(6), np.ones(6, np.int64))
    vectors = rng.integers(50, 100, (4000, 6)) * (rng.random((4000, 6)) < 0.3)
    num_scored = build_index(vectors, [query], 6, 8).search(query, TopK(10))
    monkeypatch.setattr(
        "twinledger.llm.posting_blocks.clustered",
        lambda points, *_: np.arange(len(points)),
    )
    assert num_scored < build_index(vectors, [query], 6, 8).search(query, TopK(10)) / 3
