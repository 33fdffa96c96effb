"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from twinledger.llm.arrays import (
    counts_to_offsets,
    to_byte_buffer,
    group_indices,
    concat_ranges,
    split_batches_by_bytes,
)
from twinledger.llm.frames import Batches, to_keyed_text

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_SLICE_BYTES = 2**20
# Approximate size limit of the per-task word cache. Frequent words tend to appear early, so they are cached first.
_MEMORY_BYTES = 12 * 2**20
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
_ID_DTYPE = np.dtype("<u4")
# Byte-level vocabularies map bytes that are not printable in Latin-1 to code points starting at 256.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = [
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
]
# Latin letters with an optional leading space, which byte-level pre-tokenization never splits.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+$"


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and split the ids into chunks of at most `capacity` tokens.

    Only documents longer than `capacity` are split, and every chunk after the first is full. Output columns:
    `doc_id`, `piece` (zero-based chunk index), `start` and `length` in tokens, and `ids` as little-endian
    unsigned 32-bit integers. `tokenizer_file` is a `tokenizers` JSON file and defaults to the byte-level BPE
    in the TOKENIZER_DIR directory.

    Null or empty text produces only the EOS token. Rows with null or duplicate ids are encoded like any other.
    Very long texts are encoded in one pass, using roughly 40 times their size in memory. Empty input returns
    no rows. Other columns are ignored.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    by_words = _can_split_at_words(json.loads(definition.value))

    def encode_batches(batches: Batches) -> Batches:
        encoder = Encoder(definition.value, by_words)
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES, "text"):
            ids, offsets = encoder.encode(batch["text"])
            yield _split_into_chunks(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                capacity,
            )
        # The Python worker outlives the task, so release the tokenizer's memory for the executor to use.
        del encoder
        _release_freed_memory()

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return (
        to_keyed_text(docs).select("doc_id", "text").mapInArrow(encode_batches, schema)
    )


class Encoder:
    """Per-task tokenizer wrapper. Encodes each distinct word only once if tokens never span word boundaries."""

    def __init__(self, definition: str, by_words: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_words = by_words
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        _release_freed_memory()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_words:
            return _unpack_ids(
                pa.array(map(self._encode_text, texts.to_pylist()), pa.large_binary())
            )
        data, offsets = to_byte_buffer(texts)
        word_boundaries = _find_word_boundaries(data, offsets)
        words = pc.dictionary_encode(_binary_column(data, word_boundaries))
        ids, token_offsets = _unpack_ids(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return ids, token_offsets[np.searchsorted(word_boundaries, offsets)]

    def _encode_words(self, unique_words: pa.Array) -> pa.Array:
        hit_indices = pc.index_in(self._known["word"], unique_words)
        cached_ids = self._known["ids"].filter(hit_indices.is_valid())
        is_new = np.ones(len(unique_words), bool)
        hit_indices = hit_indices.drop_null().to_numpy()
        is_new[hit_indices] = False

        new_words = unique_words.filter(is_new)
        is_plain = pc.match_substring_regex(
            new_words.cast(pa.large_string()), _PLAIN_WORD_PATTERN
        ).to_numpy(False)
        pairs = zip(new_words.to_numpy(False), is_plain.tolist(), strict=True)
        encoded = (
            self._encode_plain(word) if plain else self._encode_text(word.decode())
            for word, plain in pairs
        )
        new_entries = pa.table(
            [new_words, pa.array(encoded, pa.large_binary())], schema=_WORD_CACHE_SCHEMA
        )
        if self._known.nbytes < _MEMORY_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        input_order = pc.inverse_permutation(
            pa.array(np.append(hit_indices, np.flatnonzero(is_new)))
        )
        return pa.concat_arrays(
            [*cached_ids.chunks, new_entries["ids"].combine_chunks()]
        ).take(input_order)

    def _encode_plain(self, word: bytes) -> bytes:
        return _pack_ids(
            [
                token.id
                for token in self._model.tokenize(
                    word.decode("latin-1").translate(_BYTE_TO_UNICODE)
                )
            ]
        )

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _release_freed_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _can_split_at_words(definition: dict) -> bool:
    """Return whether the tokenizer independently encodes the segments delimited by `_find_word_boundaries`."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n,.")
            for token in definition["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte positions where byte-level pre-tokenization is guaranteed to split, plus the text offsets.

    A split falls before a space or line feed that does not follow whitespace, and before a comma or period
    that follows a letter from a to z.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    # In UTF-8, all non-ASCII whitespace starts with the byte C2 or E1 to E3.
    may_follow_space = (prev1 <= 32) | (prev2 == 0xC2) | (prev3 - 0xE1 < 3)
    is_boundary = ((data == 32) | (data == 10)) & ~may_follow_space
    is_boundary |= ((data == ord(",")) | (data == ord("."))) & (prev1 - ord("a") < 26)
    is_boundary = np.append(is_boundary, True)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_idx = group_indices(chunk_counts)
    chunk_idx = concat_ranges(0, chunk_counts)
    ends = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
    lengths = np.minimum(ends, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": chunk_idx.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
    }
    return pa.record_batch(
        columns
        | {
            "ids": _binary_column(
                ids, counts_to_offsets(lengths) * _ID_DTYPE.itemsize
            ).cast(pa.binary())
        }
    )


def _binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(encoded)
    return data.view(_ID_DTYPE), offsets // _ID_DTYPE.itemsize
