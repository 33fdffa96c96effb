"""Tokenise texts into terms for search and fingerprinting within a task.

A term is a maximal run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
"""

import numpy as np
import pyarrow as pa

from twinledger.llm import arrays

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 bytes of every term, in order, and the per-text offsets."""
    data, starts, ends, offsets = arrays.find_word_spans(_normalise_texts(texts))
    return (
        _array_from_buffers(
            pa.large_binary(), data[data != 32], arrays.counts_to_offsets(ends - starts)
        ),
        offsets,
    )


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every term, in order, and the per-text offsets."""
    hashes, offsets = arrays.word_hashes(_normalise_texts(texts))
    return hashes.view(np.int64), offsets


def count_term_frequencies(
    rows: np.ndarray, term_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate (row, term ID) occurrences into each text's sorted distinct term IDs, their counts and per-text offsets."""
    pairs = np.sort(rows << 32 | term_ids)
    run_offsets = arrays.run_offsets(pairs)
    distinct = pairs[run_offsets[:-1]]
    return (
        distinct.astype(np.int32),
        np.diff(run_offsets),
        np.searchsorted(distinct, np.arange(num_texts + 1) << 32),
    )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.to_byte_buffer(texts)
    return _array_from_buffers(
        pa.large_string(), data.tobytes().translate(_NORMALISATION_TABLE), offsets
    )


def _array_from_buffers(
    data_type: pa.DataType, data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
