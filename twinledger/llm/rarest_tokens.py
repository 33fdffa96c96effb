"""Select the rarest tokens of each window for prefix filtering, estimating rarity from first occurrence.

A token is identified by its first position in the corpus, and a later position is treated as rarer. Tokens unique to
one document are the rarest. Any global token order finds every pair of similar windows. This one ranks a window's
original words and edits ahead of boilerplate and of text shared by many versions of the document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from twinledger.llm import arrays
from twinledger.llm.first_holders import INTERVAL_COLUMNS
from twinledger.llm.frames import KEY_COLUMNS, Batches, StagingContext
from twinledger.operators.joins import lookup_join

# Run kinds, in order: tokens seen earlier at a source, first occurrences of tokens that recur in another document,
# tokens duplicated within a window, start positions of windows to include, and start positions of windows to exclude.
SEEN, FIRST, REPEATED, WANTED, LEFT_OUT = range(5)

_BLOCK_WINDOWS = 1024
_BLOCKS_PER_BATCH = 64
_PRIVATE = np.int32(0)
_ABSENT = np.int32(2**31 - 1)
_RUN_COLUMNS = ("kind", "first", "last", "source_doc", "source_tag", "source_first")
_PREFIX_SCHEMA = "key bigint, doc bigint, tag bigint, first bigint, last bigint, is_spare boolean, has_repeats boolean"


def build_prefix_filter_keys(
    runs: DataFrame, width: int, similarity: float, staging: StagingContext
) -> DataFrame:
    """Return intervals of the included windows with a join `key`. Similar windows of different documents share a key.

    `runs` contains intervals with their `kind` and, for `SEEN` runs, their source. A window needs a few extra prefix
    tokens (`is_spare`) to match one with fewer distinct tokens. These are kept only if such a window has them.
    """
    start_range = greatest(col("first") - width + 1, lit(0)), col("last")
    known_count = F.sum(
        when(col("kind").isin(SEEN, FIRST, REPEATED), col("last") - col("first") + 1)
    )
    blocks = (
        runs.fillna(0)
        .withColumn(
            "block",
            explode(
                sequence(*(floor(bound / _BLOCK_WINDOWS) for bound in start_range))
            ),
        )
        .groupBy(*KEY_COLUMNS, "block")
        .agg(
            collect_set(struct(*_RUN_COLUMNS)).alias("runs"), known_count.alias("known")
        )
        .filter(col("known") >= int(width * similarity))
    )
    prefixes = staging.stage(
        blocks.mapInArrow(
            partial(_emit_prefixes, width=width, similarity=similarity), _PREFIX_SCHEMA
        )
    )
    small_window_keys = (
        prefixes.filter("has_repeats AND NOT is_spare").select("key").distinct()
    )
    extra_prefixes = lookup_join(
        prefixes.filter("is_spare"), small_window_keys, ["key"], "left_semi"
    )
    return (
        prefixes.filter("NOT is_spare")
        .unionByName(extra_prefixes)
        .select("key", *INTERVAL_COLUMNS)
    )


class _TokenBlocks:
    """A batch of document blocks in a flat array layout, with one index per token in their windows."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.size = _BLOCK_WINDOWS + width
        self.doc, self.tag, self._block = (
            batch[name].to_numpy() for name in (*KEY_COLUMNS, "block")
        )
        self._runs = {
            name: batch["runs"].flatten().field(name).to_numpy()
            for name in _RUN_COLUMNS
        }
        row = pc.list_parent_indices(batch["runs"]).to_numpy()
        self._begin, self._end = (
            row * self.size
            + np.clip(position - self._block[row] * _BLOCK_WINDOWS, 0, self.size)
            for position in (self._runs["first"], self._runs["last"] + 1)
        )

    def places(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, offset = np.divmod(indices, self.size)
        return self.doc[row], self.tag[row], self._block[row] * _BLOCK_WINDOWS + offset

    def marked(self, kind: int) -> np.ndarray:
        is_kind = self._runs["kind"] == kind
        total_size = len(self.doc) * self.size
        opened, closed = (
            np.bincount(bound[is_kind], minlength=total_size + 1)
            for bound in (self._begin, self._end)
        )
        return np.cumsum(opened - closed)[:-1] > 0

    def ranked(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the rarity rank at each index and the keys of the shared tokens, whose ranks start at 1."""
        runs = self._runs
        first_idx = np.flatnonzero(self.marked(FIRST))
        lengths = np.where(runs["kind"] == SEEN, self._end - self._begin, 0)
        run_idx = arrays.group_indices(lengths)
        seen_idx = arrays.concat_ranges(self._begin, lengths)
        shift = runs["source_first"] - runs["first"]
        sources = (
            runs["source_doc"][run_idx],
            runs["source_tag"][run_idx],
            self.places(seen_idx)[2] + shift[run_idx],
        )
        doc, tag, position = map(
            np.concatenate, zip(sources, self.places(first_idx), strict=True)
        )
        hashes = arrays.mix64(
            arrays.mix64(arrays.mix64(doc) + tag.view(np.uint64))
            + position.view(np.uint64)
        ).view(np.int64)
        keys, unique_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        order = np.argsort(~doc[unique_idx], kind="stable")
        ranks = np.where(self.marked(REPEATED), _ABSENT, _PRIVATE)
        ranks[np.concatenate([seen_idx, first_idx])] = np.argsort(order)[inverse] + 1
        return ranks, keys[order]


def _emit_prefixes(batches: Batches, width: int, similarity: float) -> Batches:
    for batch in arrays.rebatch_by_rows(batches, _BLOCKS_PER_BATCH):
        blocks = _TokenBlocks(batch, width)
        ranks, keys = blocks.ranked()
        starts = np.flatnonzero(blocks.marked(WANTED) & ~blocks.marked(LEFT_OUT))
        starts = starts[starts % blocks.size < _BLOCK_WINDOWS]
        private_cumsum = arrays.counts_to_offsets(ranks == _PRIVATE)
        starts = starts[
            private_cumsum[starts + width] - private_cumsum[starts]
            < _prefix_length(width, similarity)
        ]

        tokens = np.sort(sliding_window_view(ranks, width)[starts])
        is_shared = (np.diff(tokens, prepend=_PRIVATE) > 0) & (tokens != _ABSENT)
        ordinals = np.cumsum(is_shared | (tokens == _PRIVATE), 1, np.int32)
        num_distinct = ordinals[:, -1]
        window, column = np.nonzero(
            is_shared & (ordinals <= _prefix_length(num_distinct, similarity)[:, None])
        )
        order = np.argsort(tokens[window, column], kind="stable")
        window, column = window[order], column[order]

        rank = tokens[window, column]
        start = starts[window]
        has_repeats = num_distinct[window] < width
        is_spare = (
            ordinals[window, column]
            > _prefix_length(num_distinct, 2 * similarity / (1 + similarity))[window]
        )
        offsets = arrays.run_offsets(
            rank, start - np.arange(len(start)), is_spare, has_repeats
        )
        run_starts = offsets[:-1]
        doc, tag, first = blocks.places(start[run_starts])
        yield pa.record_batch(
            {"key": keys[rank[run_starts] - 1], "doc": doc, "tag": tag, "first": first}
            | {
                "last": first + np.diff(offsets) - 1,
                "is_spare": is_spare[run_starts],
                "has_repeats": has_repeats[run_starts],
            }
        )


def _prefix_length(num_distinct: np.ndarray | int, share: float) -> np.ndarray:
    """Return the prefix length that guarantees overlap with any window containing at least `share` of the tokens."""
    return np.int32(num_distinct - np.ceil(num_distinct * share - 1e-9) + 1)
