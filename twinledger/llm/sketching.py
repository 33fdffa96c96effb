"""Build shingle sets, sketch them and compute their exact similarity within a task."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinledger.llm import arrays

_EMPTY_BIN = np.iinfo(np.uint64).max
_MATRIX_CELLS = 2**22


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, and the per-text offsets.

    A text with fewer than `width` words produces a single shingle, and a text without words produces none.
    """
    words, offsets = arrays.word_hashes(texts)
    lengths = np.diff(offsets)
    # Zero-pad between texts so that a short text still fills one window.
    starts = offsets[:-1] + width * np.arange(len(lengths))
    padded = np.zeros(len(words) + width * len(lengths), np.uint64)
    padded[arrays.concat_ranges(starts, lengths)] = words
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = arrays.window_hashes(padded, width)[arrays.concat_ranges(starts, counts)]

    offsets = arrays.counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_idx = arrays.run_offsets(shingles, arrays.group_indices(counts))[:-1]
    return shingles[unique_idx], np.searchsorted(unique_idx, offsets)


def fast_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Sketch each set so that two sketches match at a coordinate with probability equal to the Jaccard similarity.

    Implements Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017. In each of `num_bins` rounds,
    every element is hashed to a bin and a value, and a bin keeps the minimum value from the earliest round that
    hit it. A set is done once all its bins are filled, which takes one round for a large set. Each of `num_bins`
    further rounds assigns all elements to one bin, so no bin stays empty. The similarity estimate is at least as
    concentrated as with independent MinHash values.
    """
    sketches = np.full((len(offsets) - 1, num_bins), _EMPTY_BIN)
    set_ids = arrays.group_indices(np.diff(offsets))
    for round_idx, seed in enumerate(arrays.odd_constants(2 * num_bins)):
        if not len(elements):
            break
        hashes = arrays.mix64(elements ^ seed)
        bins = (
            ((hashes & 0xFFFF) * num_bins >> 16).view(np.int64)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        np.minimum.at(
            sketches.reshape(-1),
            set_ids * num_bins + bins,
            hashes >> 16 | round_idx << 48,
        )
        has_empty_bins = (sketches.max(axis=1) == _EMPTY_BIN)[set_ids]
        elements = elements[has_empty_bins]
        set_ids = set_ids[has_empty_bins]
    return sketches


def band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of `rows_per_band` sketch coordinates to a key, using a different hash function per band."""
    weighted = arrays.mix64(sketches) * arrays.odd_constants(sketches.shape[1])
    return weighted.reshape(len(sketches), -1, rows_per_band).sum(axis=2).view(np.int64)


def cluster_by_similarity(
    elements: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Label each set with the lowest set index in its connected component.

    Sets are linked if their Jaccard similarity is at least `threshold_pct` percent. The number of sets must be bounded.
    """
    codes = pc.dictionary_encode(pa.array(elements)).indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    set_ids = arrays.group_indices(sizes)[is_shared[codes]]
    codes = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    intersections = np.zeros((len(sizes), len(sizes)))
    step = _MATRIX_CELLS // len(sizes) + 1
    num_shared = is_shared.sum()
    for start in range(0, num_shared, step):
        membership = np.zeros((len(sizes), min(step, num_shared - start)), np.float32)
        in_chunk = (codes >= start) & (codes < start + step)
        membership[set_ids[in_chunk], codes[in_chunk] - start] = 1
        intersections += membership @ membership.T
    adjacency = 100 * intersections >= threshold_pct * (
        sizes[:, None] + sizes - intersections
    )

    labels = np.arange(len(sizes))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        min_labels = np.minimum(min_labels, labels)
        labels = min_labels[min_labels]
    return labels
