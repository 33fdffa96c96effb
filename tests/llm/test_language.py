"""Tests for language identification, using held-out text in synthetic languages."""

import re

import pytest
import zstandard

from tests.llm.corpora import RandomTextGenerator, documents
from twinledger.llm.language import (
    drop_unidentified,
    identify_languages,
    train_dictionaries,
)

TEXT_GENERATORS = {
    name: RandomTextGenerator(seed, vocabulary=400)
    for seed, name in enumerate(["aa", "bb", "cc"])
}


@pytest.fixture(scope="module")
def dictionaries(spark) -> dict[str, bytes]:
    rows = [
        (doc_id, generator.text(80), lang)
        for lang, generator in TEXT_GENERATORS.items()
        for doc_id in range(40)
    ]
    return train_dictionaries(
        documents(
            spark,
            [*rows, (None, None, "dd"), (1, "123", "ee"), (2, "unlabelled", None)],
        )
    )


def test_identifies_held_out_texts_of_any_length(spark, dictionaries):
    texts = [
        (lang, generator.text(n))
        for lang, generator in TEXT_GENERATORS.items()
        for n in (4, 10, 100, 20_000)
    ]
    result = identify_languages(
        documents(spark, [(i, text) for i, (_, text) in enumerate(texts)]), dictionaries
    )
    assert list(dictionaries) == list(TEXT_GENERATORS)
    assert [(row.lang_pred, row.kept) for row in sorted(result.collect())] == [
        (lang, True) for lang, _ in texts
    ]


def test_prediction_and_score_match_brute_force_compression(spark, dictionaries):
    def compressed_size(text: str, dict_bytes: bytes) -> int:
        options = {
            "strategy": zstandard.STRATEGY_LAZY,
            "min_match": 4,
            "search_log": 3,
            "write_content_size": False,
        }
        params = zstandard.ZstdCompressionParameters(
            window_log=18, hash_log=17, chain_log=17, **options
        )
        dictionary = zstandard.ZstdCompressionDict(
            dict_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress
        normalized = f" {' '.join(re.findall('[a-zé]+', text.lower()))} ".encode()
        return sum(
            len(compress(normalized[i : i + 2048] + bytes(64)))
            for i in range(0, len(normalized), 2048)
        )

    texts = [
        f"{TEXT_GENERATORS['aa'].text(n)}, 42 {TEXT_GENERATORS['cc'].text(m).upper()}!"
        for n in (1, 9, 700)
        for m in (0, 8, 900)
    ]
    predictions = sorted(
        identify_languages(
            documents(spark, list(enumerate(texts))), dictionaries
        ).collect()
    )
    for row, text in zip(predictions, texts, strict=True):
        (best_size, best_lang), (second_size, _), _ = sorted(
            (compressed_size(text, dict_bytes), lang)
            for lang, dict_bytes in dictionaries.items()
        )
        assert (row.lang_pred, row.score) == (best_lang, 1 - best_size / second_size)


def test_tie_predicts_first_dictionary_and_is_rejected(spark, dictionaries):
    identical_dicts = dict.fromkeys(["zz", "aa"], dictionaries["aa"])
    assert identify_languages(
        documents(spark, [(1, TEXT_GENERATORS["aa"].text(30))]), identical_dicts
    ).first()[1:] == ("zz", 0, False)


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        train_dictionaries(
            documents(spark, [(1, "text", lang) for lang in TEXT_GENERATORS]),
            max_languages=2,
        )


def test_prediction_uses_the_full_text(spark, dictionaries):
    docs = documents(
        spark,
        [
            (
                1,
                f"{TEXT_GENERATORS['aa'].text(900)} {TEXT_GENERATORS['bb'].text(3000)}",
                "aa",
            )
        ],
    )
    assert identify_languages(docs, dictionaries).first().lang_pred == "bb"


def test_rejects_low_margins_and_texts_without_letters(spark, dictionaries):
    mixed_text = " ".join(
        TEXT_GENERATORS[lang].text(5) for _ in range(2000) for lang in ("aa", "bb")
    )
    valid_doc = (None, TEXT_GENERATORS["cc"].text(30).upper())
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3 = ²"),
            (4, mixed_text),
            (5, "完全不同的文字"),
            valid_doc,
            valid_doc,
        ],
    )
    by_id = {
        row.doc_id: row
        for row in identify_languages(docs, dictionaries, min_margin=0.05).collect()
    }
    assert [tuple(by_id[doc_id])[1:] for doc_id in (1, 2, 3)] == [
        ("und", 0.0, False)
    ] * 3
    assert all(
        by_id[doc_id].lang_pred in TEXT_GENERATORS and not by_id[doc_id].kept
        for doc_id in (4, 5)
    )
    assert (
        drop_unidentified(docs, dictionaries, min_margin=0.05).collect()
        == docs.filter("doc_id IS NULL").collect()
    )


def test_single_language_uses_plain_compression_as_baseline(spark, dictionaries):
    docs = documents(
        spark, [(1, TEXT_GENERATORS["aa"].text(30)), (2, "完全不同的文字")]
    )
    assert [
        row.kept
        for row in sorted(
            identify_languages(docs, {"aa": dictionaries["aa"]}).collect()
        )
    ] == [True, False]


def test_empty_tables(spark, dictionaries):
    assert train_dictionaries(documents(spark, [])) == {}
    assert identify_languages(documents(spark, []), dictionaries).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "text")]), {}).first().lang_pred
        == "und"
    )
