"""Task-local MinHash signatures for all sliding windows of a text, and exact window comparison.

In the Cartesian tree of a text's token hashes, each node is the minimum of its range, so all subsequences
within that range that include the node share the same MinHash. These compact windows (Feng and Deng, "Allign",
2021) represent every window of at least w tokens with only about 2 / w entries per token.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from twinledger.llm import arrays

_LOW_32_MASK = np.uint64(2**32 - 1)
# Break ties between equal hashes by hashed position, which keeps the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_WINDOWS_PER_BATCH = 8192
_CELLS_PER_BATCH = 2**18


class CompactWindows(NamedTuple):
    """Token ranges [`left`, `right`), where `centre` is the position of the minimum hash in each range."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


class SignatureRuns(NamedTuple):
    """Runs of consecutive windows, with start positions `first` through `last`, that share the signature `key`."""

    first: np.ndarray
    last: np.ndarray
    key: np.ndarray


def shingle_tokens(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of `words` words, in order, and each text's offsets into those hashes."""
    hashes, offsets = arrays.word_hashes(texts)
    counts = arrays.window_counts(offsets, words)
    tokens = arrays.window_hashes(hashes, words)[
        arrays.concat_ranges(offsets[:-1], counts)
    ]
    return arrays.mix64(tokens), arrays.counts_to_offsets(counts)


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> CompactWindows:
    """Return the nodes of each text's Cartesian tree that span at least `width` tokens, in text order.

    All trees are built together, top-down, one level at a time. Only the upper 32 bits of each hash are used.
    """
    ranks = np.append(hashes, _LOW_32_MASK).astype("<u8", copy=False)
    ranks.view("<u4")[::2] = np.arange(len(ranks), dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    left = offsets[:-1]
    right = offsets[1:]
    nodes = [np.zeros((3, 0), np.int64)]
    while len(active := np.flatnonzero(right - left >= width)):
        left, right = left[active], right[active]
        min_ranks = np.minimum.reduceat(
            ranks[: right[-1] + 1], _interleave(left, right)
        )[::2]
        centre = (min_ranks * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK).view(np.int64)
        nodes.append((left, centre, right))
        left = _interleave(left, centre + 1)
        right = _interleave(centre, right)
    left, centre, right = map(np.concatenate, zip(*nodes, strict=True))
    order = np.argsort(centre, kind="stable")
    return CompactWindows(left[order], centre[order], right[order])


def signatures(
    tokens: np.ndarray, offsets: np.ndarray, width: int, multipliers: np.ndarray
) -> SignatureRuns:
    """Interval-join the compact windows of several hash functions into runs of windows that share all MinHashes."""
    trees = [
        compact_windows(tokens * multiplier, offsets, width)
        for multiplier in multipliers
    ]
    starts_by_tree = [np.maximum(tree.left, tree.centre - width + 1) for tree in trees]
    first = np.sort(np.concatenate(starts_by_tree), kind="stable")
    last = np.full(len(first), len(tokens))
    key = np.zeros(len(first), np.uint64)
    for tree, starts, multiplier in zip(
        trees, starts_by_tree, multipliers, strict=True
    ):
        node = np.searchsorted(starts, first, "right") - 1
        last = np.minimum(last, np.minimum(tree.centre, tree.right - width)[node])
        key += arrays.mix64(tokens[tree.centre] * multiplier)[node]
    runs = arrays.run_offsets(
        key, arrays.group_indices(np.diff(np.searchsorted(first, offsets)))
    )
    return SignatureRuns(
        first[runs[:-1]], last[runs[1:] - 1], key[runs[:-1]].view(np.int64)
    )


class Windows:
    """All sliding windows of `width` tokens in a text column."""

    def __init__(self, texts: pa.Array, shingle_words: int, width: int):
        tokens, self.bounds = shingle_tokens(texts, shingle_words)
        counts = arrays.window_counts(self.bounds, width)
        self.width, self.tokens = width, tokens
        self.row, self.start = arrays.group_indices(counts), arrays.concat_ranges(
            self.bounds[:-1], counts
        )
        self.hash = arrays.window_hashes(tokens, width)[self.start]
        # Salt values with their row number so that lookups only match within the same row of another column.
        self._own_hash = self.hash + arrays.mix64(self.row)
        self._own_tokens = tokens + np.repeat(
            arrays.mix64(np.arange(len(counts))), np.diff(self.bounds)
        )
        # A token is a first occurrence in every window that starts at most `_lead` positions before it.
        positions = np.arange(len(tokens))
        previous = _previous_occurrence(self._own_tokens)
        earliest_start = np.maximum(
            previous + 1, np.repeat(self.bounds[:-1], np.diff(self.bounds))
        )
        self._lead = np.minimum(positions - earliest_start, width - 1)
        self._sizes = _coverage_counts(positions, self._lead, len(tokens))
        self.is_repeat = (previous >= 0) & (positions - previous < width)

    def places_in(self, mask: np.ndarray) -> np.ndarray:
        """Return the token positions covered by the windows selected by `mask`."""
        return np.flatnonzero(
            _coverage_counts(
                self.start[mask] + self.width - 1, self.width - 1, len(self.tokens)
            )
        )

    def compare(
        self, other: "Windows", threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match each window within the same row of `other`; return the match offset, Jaccard similarity and equality.

        The similarity reaches `threshold` whenever any window in that row does. The match is an identical window if
        one exists, otherwise the window aligned on the first shared token if it meets the threshold, otherwise the most
        similar window. A window that shares too few tokens with the entire row gets a similarity of 0.
        """
        exact_match = arrays.hash_lookup(self._own_hash, other._own_hash)
        is_equal = exact_match >= 0
        match_start = np.append(other.start, 0)[exact_match]
        similarity = is_equal.astype(float)

        other_pos = arrays.hash_lookup(self._own_tokens, other._own_tokens)
        shared_pos = np.flatnonzero(other_pos >= 0)
        min_sizes = np.full(len(self.bounds) - 1, np.iinfo(np.int32).max)
        np.minimum.at(min_sizes, other.row, other._sizes[other.start])
        overlap = _coverage_counts(shared_pos, self._lead[shared_pos], len(other_pos))[
            self.start
        ]
        upper_bound = overlap / (
            self._sizes[self.start] + np.maximum(min_sizes[self.row] - overlap, 0)
        )
        candidates = np.flatnonzero(
            (upper_bound >= threshold) & (overlap > 0) & ~is_equal
        )
        for batch in np.array_split(
            candidates, len(candidates) // _WINDOWS_PER_BATCH + 1
        ):
            start, row = self.start[batch], self.row[batch]
            anchor = shared_pos[np.searchsorted(shared_pos, start)]
            aligned = other_pos[anchor] - anchor + start
            match_start[batch] = np.clip(
                aligned, other.bounds[row], other.bounds[row + 1] - self.width
            )
            union = _count_distinct_per_row(
                np.sort(
                    np.hstack(
                        [
                            self._tokens_from(start),
                            other._tokens_from(match_start[batch]),
                        ]
                    )
                )
            )
            similarity[batch] = (
                self._sizes[start] + other._sizes[match_start[batch]] - union
            ) / union

        unmatched = candidates[similarity[candidates] < threshold]
        cells = np.cumsum(np.diff(other.bounds)[self.row[unmatched]])
        for batch in (
            unmatched[begin:end]
            for begin, end in pairwise(arrays.run_offsets(cells // _CELLS_PER_BATCH))
        ):
            match_start[batch], similarity[batch] = self._best_partners(other, batch)
        return match_start - other.bounds[self.row], similarity, is_equal

    def lacking_in(self, other: "Windows", mask: np.ndarray, count: int) -> np.ndarray:
        """Return the positions of the `count` lowest-hash tokens missing from `other` in each selected window."""
        is_missing = arrays.hash_lookup(self._own_tokens, other._own_tokens) < 0
        ranks = np.where(is_missing, self.tokens >> 32, _LOW_32_MASK).astype(np.uint32)
        # Store each window's rank cutoff at its last token, then propagate it to the other tokens with a sliding max.
        cutoffs = np.full(len(ranks) + self.width - 1, -1)
        for starts in np.array_split(
            self.start[mask], np.count_nonzero(mask) // _WINDOWS_PER_BATCH + 1
        ):
            cutoffs[starts + self.width - 1] = np.sort(
                _take_windows(ranks, starts, self.width)
            )[:, count - 1]
        for step in arrays.doubling_steps(self.width):
            cutoffs = np.maximum(cutoffs[:-step], cutoffs[step:])
        return np.flatnonzero(is_missing & (ranks <= cutoffs))

    def _best_partners(
        self, other: "Windows", windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Slide each window over its entire row of `other` and return the best match's position and similarity."""
        start = self.start[windows]
        row = self.row[windows]
        salt = arrays.mix64(~windows)
        lengths = np.diff(other.bounds)[row]
        window_idx = arrays.group_indices(lengths)
        positions = arrays.concat_ranges(other.bounds[row], lengths)
        query_tokens = (self._tokens_from(start) + salt[:, None]).ravel()
        hits = np.flatnonzero(
            arrays.hash_lookup(
                other._own_tokens[positions] + salt[window_idx], query_tokens
            )
            >= 0
        )
        overlap = _coverage_counts(hits, other._lead[positions[hits]], len(positions))
        scores = overlap / (
            self._sizes[start][window_idx] + other._sizes[positions] - overlap
        )
        scores[positions > other.bounds[row + 1][window_idx] - self.width] = -1
        group_starts = arrays.counts_to_offsets(lengths)[:-1]
        max_indices = np.flatnonzero(
            scores == np.maximum.reduceat(scores, group_starts)[window_idx]
        )
        best = max_indices[np.searchsorted(max_indices, group_starts)]
        return positions[best], scores[best]

    def _tokens_from(self, starts: np.ndarray) -> np.ndarray:
        return _take_windows(self._own_tokens, starts, self.width)


def _take_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return (
        sliding_window_view(values, width)[starts]
        if len(starts)
        else np.zeros((0, width), values.dtype)
    )


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    result = np.empty(2 * len(even), even.dtype)
    result[::2], result[1::2] = even, odd
    return result


def _previous_occurrence(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    first = arrays.hash_lookup(values, values)
    previous = np.full(len(values), -1)
    repeats = np.flatnonzero(first < np.arange(len(values)))
    repeats = repeats[np.argsort(first[repeats], kind="stable")]
    previous[repeats] = np.where(
        np.diff(first[repeats], prepend=-1) == 0, np.roll(repeats, 1), first[repeats]
    )
    return previous


def _coverage_counts(
    ends: np.ndarray, leads: np.ndarray | int, size: int
) -> np.ndarray:
    """Count how many of the closed intervals [end - lead, end] cover each position."""
    return np.cumsum(
        np.bincount(ends - leads, minlength=size + 1)
        - np.bincount(ends + 1, minlength=size + 1)
    )[:-1]


def _count_distinct_per_row(sorted_rows: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1)
