"""Test the sharded Kneser-Ney model against a reference implementation, and the quality thresholds built on it."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import RandomTextGenerator, documents, split_words
from twinledger.llm import kneser_ney
from twinledger.llm.quality import score_quality, filter_trusted_documents

START, END, UNKNOWN = 0, 1, 2


class ReferenceKneserNey:
    def __init__(self, texts: list[str]):
        self.known = {word for text in texts for word in split_words(text)}
        counts = Counter(trigram for text in texts for trigram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / max(n[1] + 2 * n[2], 1)
            estimate = [
                k - (k + 1) * y * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if n[k] and n[k + 1]
            ]
            self.discounts[order] = (
                [0, *estimate]
                if len(estimate) == 3 and min(estimate) > 0
                else [0, 0.5, 1, 1.5]
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text: str | None) -> list[tuple]:
        words = [
            START,
            START,
            *(word if word in self.known else UNKNOWN for word in split_words(text)),
            END,
        ]
        return (
            list(zip(words, words[1:], words[2:], strict=False))
            if len(words) > 3
            else []
        )

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.known) + 2)
        followers = self.followers.get(ngram[:-1])
        discount = self.discounts[len(ngram)]
        if not followers:
            return self.probability(ngram[1:])
        count, backoff_mass = followers.get(ngram[-1], 0), sum(
            discount[min(count, 3)] for count in followers.values()
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * self.probability(ngram[1:])
        ) / sum(followers.values())

    def perplexity(self, text: str | None) -> float | None:
        probs = [self.probability(ngram) for ngram in self.trigrams(text)]
        return math.exp(-sum(map(math.log, probs)) / len(probs)) if probs else None


def generate_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    words = RandomTextGenerator(0, vocabulary=700).vocabulary
    weights = [1 / rank**1.2 for rank in range(1, len(words) + 1)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(1, 80)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("coded_words", [2**20, 200, 0])
def test_perplexity_matches_reference_model(spark, monkeypatch, coded_words):
    monkeypatch.setattr(kneser_ney, "_CODED_WORDS", coded_words)
    monkeypatch.setattr(kneser_ney, "_TASK_TOKENS", 40)
    trusted = [*generate_texts(1, 150), None, ""]
    reference = ReferenceKneserNey(trusted)
    texts = [
        *trusted[:10],
        *generate_texts(2, 60),
        "never seen words",
        trusted[0].upper(),
        " ".join(generate_texts(3, 60)),
        None,
        " ",
    ]
    model = kneser_ney.train(documents(spark, list(enumerate(trusted))))
    docs_df = documents(spark, list(enumerate(texts)))
    actual = dict(
        score_quality(docs_df, model).select("doc_id", "perplexity").collect()
    )
    assert actual == pytest.approx(dict(enumerate(map(reference.perplexity, texts))))

    context = reference.trigrams(trusted[0])[2][:2]
    assert sum(
        reference.probability((*context, word))
        for word in (*reference.known, END, UNKNOWN)
    ) == pytest.approx(1)


def test_large_vocabulary_retains_singleton_words(spark):
    # Each text is a single synthetic word, so more than 2**21 distinct words follow the start token.
    num_words = 2**21 + 10
    model = kneser_ney.train(
        spark.range(num_words).selectExpr("id AS doc_id", "concat('w', id) AS text")
    )
    docs_df = documents(spark, [(0, "w7"), (1, "unseen")])
    actual = dict(
        score_quality(docs_df, model).select("doc_id", "perplexity").collect()
    )

    p_unseen = (0.5 * num_words + 1.5) / (2 * num_words) / (num_words + 2)
    p_seen = p_unseen + 0.5 / (2 * num_words)
    p_end = p_unseen + (num_words - 1.5) / (2 * num_words)
    likelihoods = (0.75 / num_words + p_seen / 4) * (
        0.75 + p_end / 4
    ), p_unseen / 4 * p_end
    assert actual == pytest.approx(
        {doc_id: likelihood**-0.5 for doc_id, likelihood in enumerate(likelihoods)}
    )


def test_applies_per_language_thresholds_and_handles_null_and_empty_values(spark):
    model = kneser_ney.train(documents(spark, list(enumerate(generate_texts(1, 100)))))
    rows = [(i, text, "en") for i, text in enumerate(generate_texts(2, 20))]
    rows += [
        (100 + i, f"{text} {RandomTextGenerator(i).text(60)}", "xx")
        for i, text in enumerate(generate_texts(3, 10))
    ]
    rows += [(None, "a tie", None)] * 3 + [(200, None, "en"), (201, "", "yy")]
    scored = score_quality(documents(spark, rows), model, quantile=0.8).collect()
    assert len(scored) == len(rows)
    assert Counter(row.lang for row in scored if row.kept) == {
        "en": 16,
        "xx": 8,
        None: 3,
    }
    assert all(
        row.kept == (row.perplexity is not None and row.perplexity < row.threshold)
        for row in scored
    )


def test_threshold_excludes_training_texts_and_long_text_is_fully_scored(spark):
    trusted = generate_texts(1, 100)
    unseen = [
        f"{text} new"
        for text in (*generate_texts(2, 20), " ".join(generate_texts(3, 10_000)))
    ]
    rows = [
        *((0, text, "en") for text in trusted),
        *((1, text, "en") for text in unseen),
        (2, trusted[0], "xx"),
    ]
    model = kneser_ney.train(documents(spark, list(enumerate(trusted))))
    scored = score_quality(documents(spark, rows), model, quantile=0.5).collect()
    median = statistics.median(row.perplexity for row in scored if row.doc_id == 1)
    assert all(
        row.threshold == pytest.approx(median, rel=1e-3)
        for row in scored
        if row.lang == "en"
    )
    assert [row.kept for row in scored if row.lang == "xx"] == [True] and len(
        unseen[-1]
    ) > 2**21


def test_empty_input(spark):
    model = kneser_ney.train(documents(spark, []))
    assert score_quality(documents(spark, []), model).collect() == []
    (row,) = score_quality(documents(spark, [(1, "any text")]), model).collect()
    assert (row.perplexity, row.kept) == (pytest.approx(2), True)


def test_trusted_documents_are_high_quality_and_not_toxic(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, 0),
        (4, 1, None),
        (5, None, 0),
        (None, 1, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    docs_df = documents(spark, [(doc_id, "text") for doc_id in (*range(7), None)])
    assert sorted(
        row.doc_id for row in filter_trusted_documents(docs_df, labels).collect()
    ) == [1, 4]
