"""Find and remove passages that are near duplicates of a passage in an earlier document.

Every window of every document gets MinHash signatures computed from its compact windows. Windows with the same
signature are paired with the first occurrence rather than with each other, so a passage shared by a third of the
corpus costs one comparison per copy. Each candidate pair of intervals is then verified against the text.

The first occurrence of a signature may contain only part of a passage that later documents share in full. Windows
without an exact match in it are therefore also joined with each other on a hash of all their words.

Near duplicates among those windows are found by prefix filtering: two similar windows share one of their rarest
shingles. These *probes* (`leads` in the schemas) act as new signatures, and each occurrence is compared with the
earliest few. That resolves every low-frequency probe. Occurrences of the other probes are partitioned further: two
windows that are similar to each other, but not to their common source, share one of the lowest-ordered shingles
missing from the source, and those become the next probes. This repeats while an unresolved probe covers words not
yet known to be duplicated. Each pass reads only the remaining documents.
"""

import math
import re
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from twinledger.llm import arrays
from twinledger.llm.compact_windows import Windows, shingle_tokens, signatures
from twinledger.llm.first_holders import (
    INTERVAL_COLUMNS,
    SOURCE_COLUMNS,
    Merger,
    Pairs,
    join_first_occurrences,
)
from twinledger.llm.frames import (
    KEY_COLUMNS,
    NULL_ID,
    Batches,
    StagingContext,
    broadcast_if_small,
    to_keyed_text,
    to_keyed_rows,
    stage_result,
    total_bytes,
    replace_text,
)
from twinledger.llm.rarest_tokens import (
    FIRST,
    LEFT_OUT,
    REPEATED,
    SEEN,
    WANTED,
    build_prefix_filter_keys,
)
from twinledger.operators.joins import lookup_join

_SLICE_BYTES = 2**19
_BYTES_PER_WORD = 6
_WORD = re.compile(r"\S+", re.ASCII)
# Intervals of two documents are verified together if they fall in the same block of words and the same shift bucket.
_NEARBY_WORDS, _NEARBY_SHIFT = 1024, 128
# Initial number of sources compared per probe, and the factor by which it grows on each pass.
# This keeps the number of passes logarithmic in a probe's frequency even if its occurrences cannot be partitioned.
_SOURCES_PER_PASS = 16
_SOURCES_GROWTH_FACTOR = 4
# Number of bands shuffled at a time, which bounds disk usage. Does not affect the results.
_BANDS_PER_PASS = 5
# Up to this many probes, their document keys are broadcast to the texts without a size check.
_BROADCAST_ROWS = 100_000
_PAIRS_SCHEMA = ", ".join(
    f"{name} bigint" for name in INTERVAL_COLUMNS + SOURCE_COLUMNS
)
_CANDIDATE_COLUMNS = (*INTERVAL_COLUMNS, *SOURCE_COLUMNS, "first_seed", "last_seed")
_EXCERPTS_SCHEMA = f"{_PAIRS_SCHEMA}, first_seed bigint, last_seed bigint, text string"
_VERIFIED_SCHEMA = """doc bigint, tag bigint, source_doc bigint, source_tag bigint,
    matches array<struct<first: int, last: int, source_first: int, source_last: int, similarity: double>>,
    leads array<struct<key: bigint, first: bigint, last: bigint>>, tokens binary,
    unmatched array<struct<first: bigint, last: bigint>>, repeats array<struct<first: bigint, last: bigint>>"""


@dataclass(frozen=True)
class PassageDedupConfig:
    """Similarity threshold and LSH settings for finding duplicate windows of `words` words.

    Two windows are duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `similarity`. Windows are compared if they agree on all `band_hashes` MinHash values in one of the `bands`, or
    are adjacent to windows that do. Exact duplicates are always found. With the defaults, an isolated window at the
    threshold matches no band about once in 27,000 times, and a longer passage less often.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 10
    band_hashes: int = 2

    @property
    def width(self) -> int:
        return self.words - self.shingle_words + 1

    @property
    def prefix(self) -> int:
        """Prefix length within which two similar windows of distinct shingles must overlap, under any common ordering."""
        return (
            self.width
            - math.ceil(2 * self.width * self.similarity / (1 + self.similarity) - 1e-9)
            + 1
        )


def duplicate_passages(
    docs: DataFrame, resemblance: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return the maximal spans of duplicated windows: `doc_id`, `start_word`, exclusive `end_word`, and their source.

    `source_doc_id` is the lowest id the passage was matched with, and `similarity` is the minimum over its
    windows. Source passages are also listed, under their own id, and are the only rows marked `kept`.

    Words are split on ASCII whitespace, with A to Z lowercased. Documents are ordered by id, nulls last.
    Null, empty and short texts produce no passages, and neither does repetition within a single document.
    Rows with the same id and text count as one document. A very long text is hashed whole, using about 40 times
    its size in memory, and verified in chunks. Empty input returns no rows. Other columns are ignored.
    """
    return _find_passages(docs, _find_duplicate_ids(docs), resemblance).selectExpr(
        f"nullif(doc, {NULL_ID}) AS doc_id",
        "int(start_word) AS start_word",
        "int(end_word) AS end_word",
        f"nullif(source_doc, {NULL_ID}) AS source_doc_id",
        "similarity",
        "kept",
    )


def remove_duplicate_passages(
    docs: DataFrame, resemblance: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages not marked `kept`, with their trailing whitespace. All rows and columns are preserved."""
    repeated_ids = _find_duplicate_ids(docs)
    duplicates_by_doc = (
        _find_passages(docs, repeated_ids, resemblance)
        .filter("NOT kept")
        .groupBy(*KEY_COLUMNS)
    )
    cuts = duplicates_by_doc.agg(
        flatten(sort_array(collect_list(array("start_word", "end_word")))).alias("cuts")
    )
    deduped_text = arrow_udf(_remove_word_ranges, "string")("row.text", "cuts")
    rows = (
        to_keyed_rows(docs)
        .join(repeated_ids, "doc", "left")
        .withColumn("tag", expr("if(is_repeated, tag, 0)"))
    )
    rows = lookup_join(rows, cuts, KEY_COLUMNS, "left").select(
        col("row").withField("text", deduped_text).alias("row")
    )
    return replace_text(rows.select("row.*"), col("text"))


def _find_duplicate_ids(docs: DataFrame) -> DataFrame:
    """Return the ids shared by multiple rows. Only these need a text hash as `tag`; the rest use 0, which compresses well."""
    counts = (
        to_keyed_text(docs).groupBy("doc").agg((count("*") > 1).alias("is_repeated"))
    )
    return broadcast_if_small(stage_result(counts.filter("is_repeated")))


def _distinct_texts(docs: DataFrame, repeated_ids: DataFrame) -> DataFrame:
    rows = to_keyed_text(docs).select(*KEY_COLUMNS, "text")
    untagged_rows = rows.withColumn("tag", lit(0).cast("bigint"))
    if repeated_ids.isEmpty():
        return untagged_rows
    deduped_rows = stage_result(rows.join(repeated_ids, "doc", "left_semi").distinct())
    return untagged_rows.join(repeated_ids, "doc", "left_anti").union(deduped_rows)


def _find_passages(
    docs: DataFrame, repeated_ids: DataFrame, resemblance: PassageDedupConfig
) -> DataFrame:
    """Run search passes until no probes remain.

    The loop terminates because each pass drops its earliest windows. Each pass releases the previous one's staged data.
    """
    spark = docs.sparkSession
    texts = _distinct_texts(docs, repeated_ids)
    with ExitStack() as stack:
        state = _run_first_pass(
            texts, resemblance, stack.enter_context(StagingContext(spark))
        )
        max_sources = _SOURCES_PER_PASS
        while state.lead_count:
            with stack.pop_all():
                state = _next_pass(
                    state,
                    max_sources,
                    resemblance,
                    stack.enter_context(StagingContext(spark)),
                )
            max_sources *= _SOURCES_GROWTH_FACTOR
        return stage_result(state.passages)


class _SearchState(NamedTuple):
    """State between passes: the staged `passages`, the pending probes (`leads`), and `texts` covering their documents.

    Probes are followed only within the windows of the rarest shingles that are still unresolved (`unsettled`).
    """

    passages: DataFrame
    leads: DataFrame
    lead_count: int
    texts: DataFrame
    unsettled: DataFrame


def _run_first_pass(
    texts: DataFrame, resemblance: PassageDedupConfig, results: StagingContext
) -> _SearchState:
    with StagingContext(texts.sparkSession) as staging:
        verified = _verify_neighbours(
            _find_lsh_neighbours(texts, resemblance, staging),
            texts,
            resemblance,
            staging,
            is_first=True,
        )
        exact_matches = staging.stage(
            _join_equal_token_runs(
                verified, resemblance.width, resemblance.width, _runs, _PAIRS_SCHEMA
            )
        )
        matches = _explode_matches(verified).unionByName(
            exact_matches.withColumn("similarity", lit(1.0))
        )
        passages = results.stage(_merged(_matches_to_spans(matches, resemblance.words)))
        rarest_probes = _select_rarest_probes(
            verified, exact_matches, resemblance, staging
        )
        probes, probe_count = results.stage_measured(
            _prune_probes(rarest_probes, passages, resemblance), count("*")
        )
        return _SearchState(passages, probes, probe_count, texts, probes)


def _next_pass(
    found: _SearchState,
    sources: int,
    resemblance: PassageDedupConfig,
    results: StagingContext,
) -> _SearchState:
    """Compare each probe with up to `sources` of its earliest occurrences and return the updated state."""
    doc_keys = found.leads.select(*KEY_COLUMNS).distinct()
    doc_keys = (
        broadcast(doc_keys)
        if found.lead_count <= _BROADCAST_ROWS
        else broadcast_if_small(doc_keys)
    )
    texts = results.stage(found.texts.join(doc_keys, list(KEY_COLUMNS), "left_semi"))
    with StagingContext(texts.sparkSession) as staging:
        neighbours = _seeds_to_neighbours(
            _pair_with_earliest_probes(found.leads, sources)
        )
        verified = _verify_neighbours(
            neighbours, texts, resemblance, staging, is_first=False
        )
        passages = results.stage(
            _merged(
                found.passages.unionByName(
                    _matches_to_spans(_explode_matches(verified), resemblance.words)
                )
            )
        )
        frequent_probes = _prune_probes(
            found.unsettled, passages, resemblance, more_than=_SOURCES_PER_PASS
        )
        unresolved, unresolved_count = results.stage_measured(
            frequent_probes, count("*")
        )
        if not unresolved_count:
            return _SearchState(passages, unresolved, 0, texts, unresolved)
        probes = _prune_probes(
            _probes_in_unresolved_windows(unresolved, verified, resemblance.width),
            passages,
            resemblance,
        )
        return _SearchState(
            passages, *results.stage_measured(probes, count("*")), texts, unresolved
        )


def _find_lsh_neighbours(
    texts: DataFrame, resemblance: PassageDedupConfig, staging: StagingContext
) -> DataFrame:
    """Return the interval pairs that collide in any LSH band. Bands are processed a few at a time."""
    estimated_words = total_bytes(texts, "text") // _BYTES_PER_WORD
    multipliers = arrays.odd_constants(
        resemblance.bands * resemblance.band_hashes
    ).reshape(resemblance.bands, -1)

    def search_bands(bands: np.ndarray) -> DataFrame:
        compute_signatures = partial(
            _compute_band_signatures, resemblance=resemblance, bands=bands
        )
        expected_rows = 2 * estimated_words * bands.size // resemblance.width
        schema = f"{_PAIRS_SCHEMA}, block bigint, shift bigint"
        return staging.stage(
            join_first_occurrences(
                texts,
                KEY_COLUMNS,
                compute_signatures,
                expected_rows,
                _merge_local_pairs,
                schema,
            )
        )

    pairs = reduce(
        DataFrame.union,
        map(
            search_bands,
            np.array_split(multipliers, math.ceil(resemblance.bands / _BANDS_PER_PASS)),
        ),
    )
    return _merge_interval_pairs(
        pairs.withColumns({"first_seed": col("first"), "last_seed": col("last")})
    )


def _verify_neighbours(
    neighbours: DataFrame,
    texts: DataFrame,
    resemblance: PassageDedupConfig,
    staging: StagingContext,
    is_first: bool,
) -> DataFrame:
    """Run `_verify_candidates` on each interval and its source, and stage the result. Each excerpt is shuffled once."""
    with StagingContext(texts.sparkSession) as local_staging:
        candidates = local_staging.stage(
            _build_candidates(neighbours, resemblance.width)
        )
        excerpts = local_staging.stage(
            _extract_excerpts(texts, candidates, resemblance.words)
        )
        sources = (
            excerpts.filter("source_doc IS NULL")
            .select(*INTERVAL_COLUMNS, "text")
            .toDF(*SOURCE_COLUMNS, "source_text")
        )
        pairs = excerpts.join(sources, list(SOURCE_COLUMNS))
        return staging.stage(
            pairs.mapInArrow(
                partial(_verify_candidates, resemblance=resemblance, is_first=is_first),
                _VERIFIED_SCHEMA,
            )
        )


def _explode_matches(verified: DataFrame) -> DataFrame:
    return verified.select(*KEY_COLUMNS, "source_doc", "source_tag", inline("matches"))


def _join_equal_token_runs(
    verified: DataFrame, width: int, length: int, merge: Merger, schema: str
) -> DataFrame:
    """Join each n-gram of `length` tokens in the unmatched windows to its first occurrence, then apply `merge`."""
    rows = verified.select(*KEY_COLUMNS, "unmatched", "tokens").filter(
        "length(tokens) > 0"
    )
    hash_ngrams = partial(_positional_ngram_hashes, width=width, length=length)
    expected_rows = total_bytes(rows, "tokens") // 8
    return join_first_occurrences(
        rows, [*KEY_COLUMNS, "unmatched"], hash_ngrams, expected_rows, merge, schema
    )


def _select_rarest_probes(
    verified: DataFrame,
    exact_matches: DataFrame,
    resemblance: PassageDedupConfig,
    staging: StagingContext,
) -> DataFrame:
    """Select the rarest shingles of the unmatched windows. Identical windows are represented by their first occurrence."""
    shared_runs = staging.stage(
        _join_equal_token_runs(
            verified,
            resemblance.width,
            1,
            _find_shared_runs,
            f"{_PAIRS_SCHEMA}, kind bigint",
        )
    )
    labelled_runs = (
        verified.select(*KEY_COLUMNS, inline("repeats"), lit(REPEATED).alias("kind")),
        verified.select(*KEY_COLUMNS, inline("unmatched"), lit(WANTED).alias("kind")),
        exact_matches.select(*INTERVAL_COLUMNS, lit(LEFT_OUT).alias("kind")),
    )
    runs = shared_runs.unionByName(
        reduce(DataFrame.union, labelled_runs), allowMissingColumns=True
    )
    return build_prefix_filter_keys(
        runs, resemblance.width, resemblance.similarity, staging
    ).withColumn("is_open", lit(True))


def _probes_in_unresolved_windows(
    unresolved: DataFrame, verified: DataFrame, width: int
) -> DataFrame:
    """Return the new probes that share a window with an unresolved probe, setting `is_open` if any of those is open.

    Repetitive text produces the same probe at many positions, so nearby occurrences are merged.
    """
    bounds = col("first") - width + 1, col("last")
    nearby = unresolved.withColumn(
        "block", explode(sequence(*(floor(bound / width) for bound in bounds)))
    )
    nearby = nearby.groupBy(*KEY_COLUMNS, "block").agg(
        expr("collect_set(struct(first, last, is_open)) AS near")
    )
    probes = verified.select(*KEY_COLUMNS, inline("leads")).withColumn(
        "block", floor(col("first") / width)
    )
    is_open = expr(
        "array_max(filter(near, one -> one.first <= last AND one.last >= first).is_open) AS is_open"
    )
    overlapping = (
        probes.join(nearby, [*KEY_COLUMNS, "block"])
        .select("key", *INTERVAL_COLUMNS, is_open)
        .filter("is_open IS NOT NULL")
    )
    merge_aggs = (
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("is_open").alias("is_open"),
    )
    return (
        overlapping.groupBy("key", *KEY_COLUMNS, floor(col("first") / _NEARBY_WORDS))
        .agg(*merge_aggs)
        .select(*overlapping.columns)
    )


def _prune_probes(
    probes: DataFrame,
    passages: DataFrame,
    resemblance: PassageDedupConfig,
    more_than: int = 1,
) -> DataFrame:
    """Keep the open probes not covered by known duplicates, and the earlier probes that could be their sources.

    Only the former retain `is_open`. Keys with `more_than` probes or fewer are dropped.
    """
    blocks = sequence(
        *(floor(col(name) / _NEARBY_WORDS) for name in ("start_word", "end_word"))
    )
    duplicates = passages.filter("NOT kept").select(
        *KEY_COLUMNS, explode(blocks), "start_word", "end_word"
    )
    duplicates = duplicates.toDF(
        "copy_doc", "copy_tag", "block", "start_word", "end_word"
    )
    is_same_block = expr(
        f"doc = copy_doc AND tag = copy_tag AND first div {_NEARBY_WORDS} = block"
    )
    is_covered = expr(f"first >= start_word AND last + {resemblance.words} <= end_word")
    is_open = expr("is_open AND block IS NULL AS is_open")
    probes = probes.join(duplicates, is_same_block & is_covered, "left").select(
        "key", *INTERVAL_COLUMNS, is_open
    )
    last_open_doc = F.max(when(col("is_open"), col("doc")))
    has_source = ((F.min("doc") < last_open_doc) | (F.min("tag") < F.max("tag"))) & (
        count("*") > more_than
    )
    active_keys = (
        probes.groupBy("key")
        .agg(when(has_source, last_open_doc).alias("latest"))
        .filter("latest IS NOT NULL")
    )
    return (
        lookup_join(probes, active_keys, ["key"]).filter("doc <= latest").drop("latest")
    )


def _pair_with_earliest_probes(probes: DataFrame, max_sources: int) -> DataFrame:
    """Pair each open probe with up to `max_sources` of the earliest preceding probes that have the same key.

    The source marked `is_last` is the pivot that partitions the rest, so it is also paired with closed probes.
    """
    ranked = probes.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(*INTERVAL_COLUMNS))
    )
    source = struct(*INTERVAL_COLUMNS).alias("source")
    is_last = (col("rank") == max_sources).alias("is_last")
    sources = ranked.filter(col("rank") <= max_sources).select("key", source, is_last)
    pivot_pairs = lookup_join(
        probes.filter("NOT is_open"), sources.filter("is_last"), ["key"]
    )
    all_pairs = lookup_join(probes.filter("is_open"), sources, ["key"]).union(
        pivot_pairs
    )
    ordered_pairs = all_pairs.filter(
        struct(*KEY_COLUMNS, "first") > col("source").dropFields("last")
    )
    return ordered_pairs.select(*INTERVAL_COLUMNS, "source.*", "is_last").toDF(
        *INTERVAL_COLUMNS, *SOURCE_COLUMNS, "is_last"
    )


def _seeds_to_neighbours(seeds: DataFrame) -> DataFrame:
    """Merge interval pairs across all hashes into one per document pair, `block` and `shift`."""
    shift = floor((col("source_first") - col("first")) / _NEARBY_SHIFT + 0.5)
    seed_columns = {
        f"{name}_seed": when(col("is_last"), col(name)) for name in ("first", "last")
    }
    return _merge_interval_pairs(
        seeds.withColumns(
            {"block": floor(col("first") / _NEARBY_WORDS), "shift": shift}
            | seed_columns
        )
    )


def _merge_interval_pairs(pairs: DataFrame) -> DataFrame:
    lower_bounds = (
        F.min(name).alias(name) for name in ("first", "source_first", "first_seed")
    )
    upper_bounds = (
        F.max(name).alias(name) for name in ("last", "source_last", "last_seed")
    )
    return pairs.groupBy(
        *KEY_COLUMNS, "source_doc", "source_tag", "block", "shift"
    ).agg(*lower_bounds, *upper_bounds)


def _build_candidates(neighbours: DataFrame, width: int) -> DataFrame:
    """Pad the merged interval pairs by one window on each side."""
    lower_bounds = {
        name: greatest(col(name) - width, lit(0)) for name in ("first", "source_first")
    }
    upper_bounds = {name: col(name) + width for name in ("last", "source_last")}
    return (
        neighbours.withColumns(lower_bounds | upper_bounds)
        .select(*_CANDIDATE_COLUMNS)
        .fillna(-1)
    )


def _extract_excerpts(texts: DataFrame, candidates: DataFrame, words: int) -> DataFrame:
    """Extract the `text` of each candidate and each distinct source interval. Source rows have null source columns."""
    sources = candidates.select(*SOURCE_COLUMNS).toDF(*INTERVAL_COLUMNS).distinct()
    intervals = candidates.unionByName(sources, allowMissingColumns=True)
    intervals_by_doc = intervals.groupBy(*KEY_COLUMNS).agg(
        collect_list(struct(*_CANDIDATE_COLUMNS)).alias("wanted")
    )
    texts_with_intervals = texts.join(intervals_by_doc, list(KEY_COLUMNS)).select(
        "text", "wanted"
    )
    return texts_with_intervals.mapInArrow(
        partial(_cut_excerpts, words=words), _EXCERPTS_SCHEMA
    )


def _matches_to_spans(matches: DataFrame, words: int) -> DataFrame:
    """Convert both sides of each match to word spans, marking the source side as `kept`."""
    duplicates = matches.selectExpr(
        *INTERVAL_COLUMNS, "source_doc", "similarity", "false AS kept"
    )
    sources = matches.selectExpr(*SOURCE_COLUMNS, "source_doc", "similarity", "true")
    span_columns = {"start_word": col("first"), "end_word": col("last") + words}
    return duplicates.union(sources).withColumns(span_columns).drop("first", "last")


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans that have the same document and `kept` flag."""
    source_aggs = F.min("source_doc").alias("source_doc"), F.min("similarity").alias(
        "similarity"
    )
    spans = spans.groupBy(*KEY_COLUMNS, "kept", "start_word").agg(
        F.max("end_word").alias("end_word"), *source_aggs
    )

    span_window = Window.partitionBy(*KEY_COLUMNS, "kept").orderBy("start_word")
    prev_max_end = F.max("end_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "passage", count_if(col("start_word") > prev_max_end).over(span_window)
    )
    span_aggs = F.min("start_word").alias("start_word"), F.max("end_word").alias(
        "end_word"
    )
    return (
        spans.groupBy(*KEY_COLUMNS, "kept", "passage")
        .agg(*span_aggs, *source_aggs)
        .drop("passage")
    )


def _compute_band_signatures(
    batches: Batches, resemblance: PassageDedupConfig, bands: np.ndarray
) -> Batches:
    for batch in arrays.split_batches_by_bytes(batches, _SLICE_BYTES, "text"):
        tokens, offsets = shingle_tokens(batch["text"], resemblance.shingle_words)
        for multipliers in bands:
            first, last, key = signatures(
                tokens, offsets, resemblance.width, multipliers
            )
            row = arrays.group_indices(np.diff(np.searchsorted(first, offsets)))
            positions = np.int32(first - offsets[row]), np.int32(last - offsets[row])
            yield pa.record_batch(
                [key, *batch.select(list(KEY_COLUMNS)).take(row).columns, *positions],
                ["key", *INTERVAL_COLUMNS],
            )


def _merge_local_pairs(pairs: Pairs) -> pa.RecordBatch:
    """Merge one task's pairs by `block` and `shift`, as `_seeds_to_neighbours` does for a DataFrame."""
    shift = (
        pairs["source_first"] - pairs["first"] + _NEARBY_SHIFT // 2
    ) // _NEARBY_SHIFT
    return _merge_pair_ranges(
        _sort_pairs(pairs | {"block": pairs["first"] // _NEARBY_WORDS, "shift": shift})
    )


def _runs(pairs: Pairs) -> pa.RecordBatch:
    """Keep the pairs of identical windows from different documents, merging those consecutive on both sides."""
    is_cross_doc = (pairs["doc"] != pairs["source_doc"]) | (
        pairs["tag"] != pairs["source_tag"]
    )
    pairs = {name: column[is_cross_doc] for name, column in pairs.items()}
    return _merge_consecutive_pairs(pairs)


def _find_shared_runs(pairs: Pairs) -> pa.RecordBatch:
    """Return the token runs that also occur at a source, labelled `SEEN`, and each distinct source run, labelled `FIRST`."""
    seen_runs = _merge_consecutive_pairs(pairs)
    sources = np.array([seen_runs[name].to_numpy() for name in SOURCE_COLUMNS])
    order = np.lexsort(sources)
    distinct_sources = seen_runs.select(SOURCE_COLUMNS).take(
        order[arrays.run_offsets(*sources[:, order])[:-1]]
    )
    all_runs = pa.concat_batches(
        [
            seen_runs,
            pa.record_batch(distinct_sources.columns * 2, seen_runs.schema.names),
        ]
    )
    return all_runs.append_column(
        "kind",
        pa.array(np.repeat([SEEN, FIRST], [len(seen_runs), len(distinct_sources)])),
    )


def _merge_consecutive_pairs(pairs: Pairs) -> pa.RecordBatch:
    pairs = _sort_pairs(pairs | {"shift": pairs["source_first"] - pairs["first"]})
    run_ids = np.cumsum(np.abs(np.diff(pairs["first"], prepend=0)) > 1)
    return _merge_pair_ranges(pairs | {"run": run_ids}).select(
        INTERVAL_COLUMNS + SOURCE_COLUMNS
    )


def _sort_pairs(pairs: Pairs) -> Pairs:
    """Sort the pairs so that those with the same grouping columns are adjacent and ordered by start position."""
    group_hash = reduce(
        lambda acc, column: arrays.mix64(acc + column).view(np.int64),
        _grouping_columns(pairs),
        0,
    )
    order = np.argsort((group_hash >> 1) + pairs["first"])
    return {name: column[order] for name, column in pairs.items()}


def _merge_pair_ranges(pairs: Pairs) -> pa.RecordBatch:
    """Collapse each run of pairs with the same grouping columns into a single pair spanning the run."""
    group_starts = arrays.run_offsets(*_grouping_columns(pairs))[:-1]
    reducers = {
        name: np.maximum if name.endswith("last") else np.minimum for name in pairs
    }
    return pa.record_batch(
        {
            name: reducers[name].reduceat(column, group_starts)
            for name, column in pairs.items()
        }
    )


def _grouping_columns(pairs: Pairs) -> list[np.ndarray]:
    return [
        column for name, column in pairs.items() if not name.endswith(("first", "last"))
    ]


def _cut_excerpts(batches: Batches, words: int) -> Batches:
    for batch in arrays.split_batches_by_bytes(batches, _SLICE_BYTES, "text"):
        data, word_starts, word_ends, offsets = arrays.find_word_spans(batch["text"])
        rows = pc.list_parent_indices(batch["wanted"]).to_numpy()
        intervals = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        byte_starts = word_starts[offsets[rows] + intervals["first"].to_numpy()]
        byte_ends = word_ends[
            np.minimum(
                offsets[rows] + intervals["last"].to_numpy() + words, offsets[rows + 1]
            )
            - 1
        ]
        # A heavily duplicated document yields many overlapping excerpts, so emit them in chunks to bound memory.
        for low, high in pairwise(
            arrays.run_offsets(np.cumsum(byte_ends - byte_starts) // _SLICE_BYTES)
        ):
            excerpts = pa.array(
                (
                    data[a:b].tobytes()
                    for a, b in zip(byte_starts[low:high], byte_ends[low:high])
                ),
                pa.string(),
            )
            yield intervals[low:high].append_column("text", excerpts)


def _verify_candidates(
    batches: Batches, resemblance: PassageDedupConfig, is_first: bool
) -> Batches:
    """Yield each candidate's runs of similar windows, plus data on its seed windows that have no exact match.

    That data is their tokens on the first pass (`is_first`) and their probes on later passes.
    """
    for batch in arrays.split_batches_by_bytes(
        batches, _SLICE_BYTES, "text", "source_text"
    ):
        candidates = {name: batch[name].to_numpy() for name in _CANDIDATE_COLUMNS}
        windows = Windows(batch["text"], resemblance.shingle_words, resemblance.width)
        source_windows = Windows(
            batch["source_text"], resemblance.shingle_words, resemblance.width
        )
        source_start, similarity, is_equal = windows.compare(
            source_windows, resemblance.similarity
        )
        row = windows.row
        row_numbers = np.arange(len(batch) + 1)
        start = np.int32(windows.start - windows.bounds[row] + candidates["first"][row])
        source_start = np.int32(source_start + candidates["source_first"][row])
        is_cross_doc = (
            (candidates["doc"] != candidates["source_doc"])
            | (candidates["tag"] != candidates["source_tag"])
        )[row]

        matched = np.flatnonzero(is_cross_doc & (similarity >= resemblance.similarity))
        source_run_ids = np.cumsum(
            np.abs(np.diff(source_start[matched], prepend=0)) > resemblance.width
        )
        run_starts = arrays.run_offsets(
            row[matched], matched - np.arange(len(matched)), source_run_ids
        )[:-1]
        run_bounds = [
            reducer.reduceat(side[matched], run_starts)
            for side in (start, source_start)
            for reducer in (np.minimum, np.maximum)
        ]
        field_names = ["first", "last", "source_first", "source_last", "similarity"]
        matches = pa.StructArray.from_arrays(
            [*run_bounds, np.minimum.reduceat(similarity[matched], run_starts)],
            field_names,
        )

        is_seeded = (start >= candidates["first_seed"][row]) & (
            start <= candidates["last_seed"][row]
        )
        is_unmatched = is_seeded & ~(is_cross_doc & is_equal)
        probe_positions = (
            matched[:0]
            if is_first
            else windows.lacking_in(source_windows, is_unmatched, resemblance.prefix)
        )
        yield pa.record_batch(
            {name: batch[name] for name in (*KEY_COLUMNS, "source_doc", "source_tag")}
            | {
                "matches": arrays.to_list_array(
                    matches, np.searchsorted(row[matched[run_starts]], row_numbers)
                ),
                "leads": _build_seed_tokens(candidates, windows, probe_positions),
            }
            | _window_content_columns(
                candidates["first"], windows, is_unmatched & is_first
            )
        )


def _window_content_columns(
    excerpt_starts: np.ndarray, windows: Windows, is_selected: np.ndarray
) -> dict[str, pa.Array]:
    """Return, per candidate, the selected windows' tokens (once per position) and the runs of windows and repeated tokens."""

    def to_doc_positions(positions: np.ndarray) -> np.ndarray:
        return positions + np.repeat(
            excerpt_starts - windows.bounds[:-1],
            np.diff(np.searchsorted(positions, windows.bounds)),
        )

    def to_runs(positions: np.ndarray) -> pa.Array:
        offsets = arrays.run_offsets(
            positions - np.arange(len(positions)),
            np.searchsorted(windows.bounds, positions, "right"),
        )
        first = positions[offsets[:-1]]
        last = positions[offsets[1:] - 1]
        intervals = pa.StructArray.from_arrays(
            [to_doc_positions(first), to_doc_positions(last)], ["first", "last"]
        )
        return arrays.to_list_array(intervals, np.searchsorted(first, windows.bounds))

    window_starts = windows.start[is_selected]
    token_positions = windows.places_in(is_selected)
    return {
        "tokens": arrays.to_binary_array(
            windows.tokens[token_positions],
            np.searchsorted(token_positions, windows.bounds),
        ),
        "unmatched": to_runs(window_starts),
        "repeats": to_runs(token_positions[windows.is_repeat[token_positions]]),
    }


def _build_seed_tokens(
    candidates: dict[str, np.ndarray], windows: Windows, positions: np.ndarray
) -> pa.Array:
    """Build each candidate's probes: the tokens at `positions`, keyed with the source and spanning their seed windows."""
    row = np.searchsorted(windows.bounds, positions, "right") - 1
    key = (
        windows.tokens[positions]
        + arrays.mix64(candidates["source_doc"] ^ candidates["source_tag"])[row]
    )
    doc_pos = positions - windows.bounds[row] + candidates["first"][row]
    first = np.maximum(doc_pos - windows.width + 1, candidates["first_seed"][row])
    last = np.minimum(doc_pos, candidates["last_seed"][row])
    fields = {"key": key.view(np.int64), "first": first, "last": last}
    return arrays.to_list_array(
        pa.record_batch(fields).to_struct_array(),
        np.searchsorted(positions, windows.bounds),
    )


def _positional_ngram_hashes(batches: Batches, width: int, length: int) -> Batches:
    """Yield the hash and position of each n-gram of `length` tokens in the unmatched windows from `_window_content_columns`."""
    for batch in filter(len, batches):
        row = pc.list_parent_indices(batch["unmatched"]).to_numpy()
        first, last = (
            batch["unmatched"].flatten().field(name).to_numpy()
            for name in ("first", "last")
        )
        # Nearby runs share tokens, which are stored only with the earlier run.
        end = last + width
        prev_end = np.where(np.diff(row, prepend=-1) == 0, np.roll(end, 1), 0)
        buffer_shift = np.cumsum(end - np.maximum(first, prev_end)) - end
        begin = np.maximum(first, prev_end - length + 1)
        counts = end - length + 1 - begin
        run_ids = arrays.group_indices(counts)
        starts = np.int32(arrays.concat_ranges(begin, counts))
        tokens = arrays.to_byte_buffer(batch["tokens"])[0].view(np.uint64)
        hashes = arrays.window_hashes(tokens, length)[starts + buffer_shift[run_ids]]
        doc_keys = batch.select(list(KEY_COLUMNS)).take(row[run_ids])
        yield pa.record_batch(
            [hashes.view(np.int64), *doc_keys.columns, starts, starts],
            ["key", *INTERVAL_COLUMNS],
        )


def _remove_word_ranges(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Remove word ranges from each text. Its `cuts` are a flat list of alternating start and end word indices."""

    def remove_ranges(text: str | None, cuts: list[int] | None) -> str | None:
        if not cuts:
            return text
        word_starts = [*(word.start() for word in _WORD.finditer(text)), len(text)]
        boundaries = [0, *(word_starts[word_index] for word_index in cuts), len(text)]
        return "".join(
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )

    return pa.array(
        map(remove_ranges, texts.to_pylist(), cuts.to_pylist()), pa.string()
    )
