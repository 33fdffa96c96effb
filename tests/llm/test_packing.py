"""Tests for tokenization and packing, checked against the reference tokenizer and naive best-fit decreasing."""

import os
import struct
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import RandomTextGenerator, documents, with_clashing_columns
from twinledger.llm.packing import best_fit_decreasing, pack, assemble_sequences
from twinledger.llm.tokens import DEFAULT_TOKENIZER_FILE, Encoder, tokenize_into_chunks


def tokenizer_path(name: str = DEFAULT_TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def both_encoders() -> tuple[Tokenizer, Encoder]:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return tokenizer, Encoder(tokenizer.to_str(), by_words=True)


def unpack_token_ids(ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def fill_levels(lengths: list[int], capacity: int) -> list[int]:
    levels = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (level for level in levels if level + length <= capacity), default=None
        )
        if best_fit is not None:
            levels.remove(best_fit)
        levels.append((best_fit or 0) + length)
    return sorted(levels)


FRAGMENTS = [
    *" \n\t\r.,'1aZéĳ×\x85\xa0\u2003\u3000\x1c字😀—",
    "  ",
    "'s",
    "the",
    " word",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    tokenizer, encoder = both_encoders()
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(st.lists(st.integers(1, 20), max_size=120))
def test_packing_plan_matches_naive_best_fit_decreasing(lengths):
    levels = Counter()
    for run in best_fit_decreasing(Counter(lengths), 20):
        for i in range(run.pieces):
            sequence_id = run.first_sequence + i // run.each
            assert levels[sequence_id] == run.first_offset + i % run.each * run.length
            levels[sequence_id] += run.length
    assert sorted(levels.values()) == fill_levels(lengths, 20)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    generator = RandomTextGenerator(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = [
        *(generator.text(n) for n in (*range(60), 3000)),
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    packed = pack(
        tokenize_into_chunks(
            documents(spark, list(enumerate(texts))), tokenizer_path(name), 64
        ),
        64,
    )
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    chunks = sorted(packed.collect())
    for row in chunks:
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert list(restored.values()) == expected
    assert sorted(map(len, sequences.values())) == fill_levels(
        [row.length for row in chunks], 64
    )


def test_duplicate_rows_get_distinct_positions_and_invalid_lengths_get_null(spark):
    chunks = spark.createDataFrame(
        [(None, 3)] * 7 + [(1, None), (2, 0), (3, 11)], "doc_id bigint, length int"
    )
    chunks = with_clashing_columns(chunks)
    packed = pack(chunks, 10)
    assert packed.columns == [*chunks.columns, "sequence_id", "offset"]
    position_counts = Counter((row.sequence_id, row.offset) for row in packed.collect())
    assert position_counts == {(None, None): 3} | {
        (i // 3, i % 3 * 3): 1 for i in range(7)
    }


def test_empty_table(spark):
    assert pack(tokenize_into_chunks(documents(spark, []))).collect() == []
