"""Exact top-k inner product search over sparse vectors within one task, using blocked posting lists.

Each term's posting list is clustered independently into blocks of similar documents. Each block stores a summary:
the coordinate-wise maximum over its documents (Bruch et al., "Seismic", 2024). Nothing is pruned or rounded here, so
a query's inner product with the summary is a true upper bound, and a block is skipped only if that bound is below
the k-th score.

Terms are numbered rarest first. A document only has to be found in the list of the rarest term it shares with a query,
so that list's summaries need no rarer coordinates. They store those of the term's *companions*: the term itself and the
next rarest terms that co-occur with it in a query. Any other query term is bounded by its maximum value in the shard.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from twinledger.llm import arrays

_POSTINGS_PER_BATCH = 2**13


class Query(NamedTuple):
    """A sparse query vector: distinct `terms` in ascending order, with positive `weights`."""

    terms: np.ndarray
    weights: np.ndarray


class TopK:
    """Tracks the `k` highest positive scores and their documents, best first. Ties go to the lower document id."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.docs = np.zeros((2, 0), np.int64)

    @property
    def bar(self) -> int:
        """The minimum score that can still enter the top k."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def offer(self, scores: np.ndarray, docs: np.ndarray) -> None:
        if (meets_threshold := scores >= self.bar).any():
            scores = np.append(self.scores, scores[meets_threshold])
            docs = np.append(self.docs, docs[meets_threshold])
            order = np.lexsort((docs, -scores))[: self.k]
            self.scores, self.docs = scores[order], docs[order]


def build_companion_terms(
    queries: Sequence[Query], vocabulary: int, width: int
) -> np.ndarray:
    """Return a row of `width` companion terms for each term, padded with the out-of-range id `vocabulary`."""
    pairs = [
        query.terms[: len(query.terms) - gap] << 32 | query.terms[gap:]
        for query, gap in _query_gap_pairs(queries, width)
    ]
    term, companion = np.divmod(
        np.unique(np.concatenate([np.zeros(0, np.int64), *pairs])), 2**32
    )
    rank = arrays.concat_ranges(0, np.bincount(term, minlength=vocabulary))
    companions = np.full((vocabulary, width), vocabulary)
    companions[term[rank < width], rank[rank < width]] = companion[rank < width]
    return companions


class BlockedIndex:
    """Index of one document shard: vectors for scoring, and each term's posting list split into summarised blocks.

    `entries` holds the vectors in coordinate (COO) format: row indices into `docs`, terms and positive values.
    `importance` weights each term's coordinate during clustering. It affects which blocks are skipped, never the results.
    """

    def __init__(
        self,
        docs: np.ndarray,
        entries: tuple[np.ndarray, np.ndarray, np.ndarray],
        companions: np.ndarray,
        importance: np.ndarray,
        block_size: int,
    ):
        rows, terms, values = entries
        self._docs, self._companions = docs, companions
        self._vectors = np.zeros((len(companions) + 1, len(docs)), np.int32)
        self._vectors[terms, rows] = values
        self._peaks = self._vectors.max(axis=1).astype(np.int64)

        lengths = np.bincount(terms, minlength=len(companions))
        list_offsets = arrays.counts_to_offsets(lengths)
        block_counts = -(-lengths // block_size)
        self._blocks_of = arrays.counts_to_offsets(block_counts)
        self._starts = np.append(
            np.repeat(list_offsets[:-1], block_counts)
            + block_size * arrays.concat_ranges(0, block_counts),
            len(rows),
        )
        self._members = rows[
            np.argsort(terms.astype(np.min_scalar_type(len(companions))), kind="stable")
        ]
        self._summaries = np.empty((block_counts.sum(), companions.shape[1]), np.int32)

        scale = np.append(importance, 0).astype(np.float32)[companions]
        for first, last in pairwise(
            arrays.run_offsets(list_offsets[:-1] // _POSTINGS_PER_BATCH)
        ):
            postings = self._members[list_offsets[first] : list_offsets[last]]
            term = first + arrays.group_indices(lengths[first:last])
            points = self._vectors.take(
                companions[term] * len(docs) + postings[:, None]
            )
            order = clustered(
                points.astype(np.float32) * scale[term], lengths[first:last], block_size
            )
            postings[:] = postings[order]
            batch_blocks = slice(self._blocks_of[first], self._blocks_of[last])
            self._summaries[batch_blocks] = np.maximum.reduceat(
                points[order], self._starts[batch_blocks] - list_offsets[first]
            )

    def search(self, query: Query, top_k: TopK) -> int:
        """Update `top_k` by visiting blocks in descending order of upper bound. Return the number of documents scored."""
        blocks, bounds = self._bounds(query, top_k.bar)
        order = np.argsort(-bounds)
        blocks, bounds = blocks[order], bounds[order]
        is_scored = np.zeros(len(self._docs), bool)
        offset = 0
        step = 8
        while offset < len(blocks) and bounds[offset] >= top_k.bar:
            batch_blocks = blocks[offset : offset + step][
                bounds[offset : offset + step] >= top_k.bar
            ]
            starts = self._starts[batch_blocks]
            ends = self._starts[batch_blocks + 1]
            rows = self._members[arrays.concat_ranges(starts, ends - starts)]
            is_new = np.zeros_like(is_scored)
            is_new[rows] = ~is_scored[rows]
            rows = np.flatnonzero(is_new)
            top_k.offer(
                query.weights
                @ self._vectors.take(query.terms[:, None] * len(is_new) + rows),
                self._docs[rows],
            )
            is_scored |= is_new
            offset, step = offset + step, 4 * step
        return np.count_nonzero(is_scored)

    def _bounds(self, query: Query, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks of the posting lists that can reach `threshold`, and a score upper bound for each.

        The bound holds for documents whose rarest term in common with the query is that list's term.
        """
        suffix_bounds = np.cumsum((query.weights * self._peaks[query.terms])[::-1])[
            ::-1
        ]
        terms = query.terms[suffix_bounds >= threshold]
        companions = self._companions[terms]
        positions = np.minimum(
            np.searchsorted(query.terms, companions), len(query.terms) - 1
        )
        weights = np.where(
            query.terms[positions] == companions, query.weights[positions], 0
        )
        residual_bounds = suffix_bounds[: len(terms)] - (
            weights * self._peaks[companions]
        ).sum(axis=1)

        block_counts = self._blocks_of[terms + 1] - self._blocks_of[terms]
        blocks = arrays.concat_ranges(self._blocks_of[terms], block_counts)
        list_indices = arrays.group_indices(block_counts)
        return (
            blocks,
            np.einsum("ij,ij->i", self._summaries[blocks], weights[list_indices])
            + residual_bounds[list_indices],
        )


def clustered(points: np.ndarray, lengths: np.ndarray, cluster_size: int) -> np.ndarray:
    """Return a permutation that orders each consecutive list of points into runs of `cluster_size` similar points.

    An oversized cluster is bisected by each point's similarity to the point farthest from the centroid.
    All lists are split together, one level at a time.
    """
    order = np.arange(len(points))
    starts = arrays.counts_to_offsets(lengths)[:-1]
    while (is_oversized := lengths > cluster_size).any():
        starts = starts[is_oversized]
        lengths = lengths[is_oversized]
        positions = arrays.concat_ranges(starts, lengths)
        offsets = arrays.counts_to_offsets(lengths)[:-1]
        cluster = arrays.group_indices(lengths)
        centred = points[order[positions]]
        centred -= np.repeat(
            np.add.reduceat(centred, offsets) / np.float32(lengths)[:, None],
            lengths,
            axis=0,
        )
        sq_distance = np.einsum("ij,ij->i", centred, centred)
        farthest = np.flatnonzero(
            sq_distance == np.maximum.reduceat(sq_distance, offsets)[cluster]
        )
        pivot = farthest[np.searchsorted(farthest, offsets)][cluster]
        similarity = np.einsum("ij,ij->i", centred, centred[pivot]) / (
            sq_distance[pivot] + 1
        )
        order[positions] = order[positions[np.argsort(4 * cluster + similarity)]]
        left_lengths = -(-lengths // (2 * cluster_size)) * cluster_size
        starts = np.append(starts, starts + left_lengths)
        lengths = np.append(left_lengths, lengths - left_lengths)
    return order


def _query_gap_pairs(queries: Sequence[Query], width: int) -> list[tuple[Query, int]]:
    return [
        (query, gap) for query in queries for gap in range(min(width, len(query.terms)))
    ]
