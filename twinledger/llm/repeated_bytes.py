"""Remove every long byte string that occurs more than once, using a depth-limited radix sort of suffixes.

Suffixes are sorted on their first `window` bytes only, most significant digit first. The groups that
are still tied at that depth are exactly the repeated windows.

A corpus has one suffix per byte, far too many to shuffle. The leading digit, which partitions suffixes into
buckets, is therefore the window's minimizer: the minimum hash of its long n-grams. Equal windows share a
minimizer, as do long runs of adjacent suffixes, so each run is shuffled as a single slice of text. A run that
is alone in its bucket needs no sorting. Identical runs are deduplicated and counted before the sort, and the
result applies to every copy. A bucket too large for one task is repartitioned by the minimizer of longer n-grams,
and ultimately by a hash of the whole window.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from twinledger.llm import arrays
from twinledger.llm.frames import (
    KEY_COLUMNS,
    Batches,
    StagingContext,
    to_keyed_text,
    stage_result,
    total_bytes,
)
from twinledger.llm.repeats import find_duplicate_key_records
from twinledger.operators.joins import lookup_join

_SLICE_BYTES = 2**17
_SHARD_BYTES = 2**20
# Periodic text has the same minimizer throughout, so runs are split after this many suffixes.
_MAX_RUN_LENGTH = 1024
_BYTE_HASHES = arrays.mix64(arrays.odd_constants(256))
_VARIANT_COLUMNS = ("key", "digest_low", "digest_high")
_RUN_SCHEMA = dict.fromkeys(
    (*_VARIANT_COLUMNS, *KEY_COLUMNS), "bigint"
) | dict.fromkeys(("start", "length"), "int")
_SPAN_SCHEMA = "doc bigint, tag bigint, start int, end int"
_RESULT_COLUMNS = ["doc_id", "n_bytes", "spans", "kept"]


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, bucket_bytes: int = 2**22
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 size (`n_bytes`), removed `spans` and remaining bytes (`kept`).

    A byte is removed if it lies in a substring of `window` bytes that also occurs at another position in any
    document. Substrings never cross documents, and all occurrences are removed. Spans are the maximal removed
    ranges, with an exclusive end; they may split a multi-byte character. No sort bucket exceeds `bucket_bytes`.

    Null text is treated as empty, and text shorter than the window is unchanged. IDs do not affect matching and may
    be null or duplicated: a duplicate row counts as another copy. Each text is loaded in full and needs about
    25 times its size in memory. Empty input returns no rows. Other columns are ignored.
    """
    texts = to_keyed_text(docs).withColumn("bytes", col("text").cast("binary"))
    with StagingContext(docs.sparkSession) as staging:
        spans = _find_repeated_spans(
            texts.select(*KEY_COLUMNS, "bytes"),
            window,
            max(window * 5 // 8, 1),
            bucket_bytes,
            staging,
        )
        spans = stage_result(
            spans.groupBy(*KEY_COLUMNS).agg(
                sort_array(collect_set(array("start", "end"))).alias("spans")
            )
        )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
    return (
        texts.join(spans, list(KEY_COLUMNS), "left")
        .select("doc_id", "bytes", "spans")
        .mapInArrow(_remove_spans_from_batches, schema)
    )


def equal_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    has_copies: np.ndarray | None = None,
) -> np.ndarray:
    """Return the starts of suffixes whose first `depth` bytes match another suffix in the same group.

    The input must be sorted by group. Each pass reads the next eight bytes as one digit, sorts and splits the
    groups in which it differs, and drops singleton groups. A suffix that starts where `has_copies` is set
    represents several identical suffixes, so it is returned even as a singleton.
    """
    digits = arrays.sliding_uint64(data)
    copied_singletons = []
    has_copies = np.zeros(len(data), bool) if has_copies is None else has_copies
    is_group_start = np.append(True, groups[1:] != groups[:-1])[: len(starts)]
    for offset in range(0, depth, 8):
        digit = digits[offset:][starts].byteswap() >> 8 * max(offset + 8 - depth, 0)
        differs = (digit[1:] != digit[:-1]) & ~is_group_start[1:]
        if offset and not differs.any():
            continue
        groups = np.cumsum(is_group_start)
        to_sort = np.flatnonzero(np.isin(groups, groups[1:][differs], kind="table"))
        order = to_sort[np.lexsort((digit[to_sort], groups[to_sort]))]
        starts[to_sort], digit[to_sort] = starts[order], digit[order]
        is_group_start[1:] |= digit[1:] != digit[:-1]
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        singletons = starts[~is_tied]
        starts = starts[is_tied]
        is_group_start = is_group_start[is_tied]
        copied_singletons.append(singletons[has_copies[singletons]])
    return np.concatenate([starts, *copied_singletons])


def _find_repeated_spans(
    segments: DataFrame,
    window: int,
    grams: int,
    bucket_bytes: int,
    staging: StagingContext,
) -> DataFrame:
    """Return unmerged, possibly overlapping spans that cover every repeated window in `segments`."""
    emit_runs = partial(_runs, window=window, grams=grams)
    expected_runs = 2 * total_bytes(segments, "bytes") // grams
    runs = staging.stage(
        find_duplicate_key_records(
            segments, KEY_COLUMNS, emit_runs, _RUN_SCHEMA, expected_runs
        )
    )
    first_occurrence = F.min(struct(*KEY_COLUMNS, "start", "length")).alias("first")
    variants = runs.groupBy(*_VARIANT_COLUMNS).agg(
        count("*").alias("copies"), first_occurrence
    )
    variants = staging.stage(variants.select(*_VARIANT_COLUMNS, "copies", "first.*"))

    # From here on, each run is treated as a separate segment, keyed by its digest.
    is_oversized = ((F.sum("length") > bucket_bytes) & lit(grams > 1)).alias(
        "is_crowded"
    )
    flagged_variants = lookup_join(
        variants, variants.groupBy("key").agg(is_oversized), ["key"]
    )
    segment_exprs = (
        "digest_low AS doc",
        "digest_high AS tag",
        "substring(bytes, start + 1, length) AS bytes",
    )
    run_segments = segments.join(flagged_variants, list(KEY_COLUMNS)).selectExpr(
        "key", "is_crowded", "copies", *segment_exprs
    )
    run_segments, num_bytes = staging.stage_measured(
        run_segments.distinct(), F.sum(length("bytes"))
    )
    shards = run_segments.filter("NOT is_crowded").groupBy(
        pmod(xxhash64("key"), lit(num_bytes // _SHARD_BYTES + 1))
    )
    spans = shards.applyInArrow(lambda runs: _sort_buckets(runs, window), _SPAN_SCHEMA)
    if not (oversized := run_segments.filter("is_crowded")).isEmpty():
        to_repartition = oversized.union(oversized.filter("copies > 1")).select(
            *KEY_COLUMNS, "bytes"
        )
        spans = spans.union(
            _find_repeated_spans(
                to_repartition, window, max(grams // 12, 1), bucket_bytes, staging
            )
        )

    relative_spans = staging.stage(
        spans.toDF("digest_low", "digest_high", "first", "last")
    )
    runs_with_spans = runs.join(relative_spans, ["digest_low", "digest_high"])
    return runs_with_spans.selectExpr(
        *KEY_COLUMNS, "start + first AS start", "start + last AS end"
    )


def _runs(batches: Batches, window: int, grams: int) -> Batches:
    """Yield runs of adjacent suffixes with the same minimizer (`key`): the minimum hash of a window's `grams` n-grams."""
    for batch in arrays.split_batches_by_bytes(batches, _SLICE_BYTES, "bytes"):
        data, offsets = arrays.to_byte_buffer(batch["bytes"])
        counts = arrays.window_counts(offsets, window)
        if not counts.any():
            continue
        minimizers = hashes = arrays.window_hashes(
            _BYTE_HASHES[data], window - grams + 1
        )
        for step in arrays.doubling_steps(grams):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        # A run can contain duplicate windows only if its minimizer slides out of the window while another occurrence
        # remains. Split the run at the first such position so that it is not dropped as a singleton.
        changes, expiring = arrays.run_offsets(minimizers), np.flatnonzero(
            hashes[: len(minimizers) - 1] == minimizers[:-1]
        )
        recurring = expiring[minimizers[expiring + 1] == minimizers[expiring]]
        group_ids = (
            np.searchsorted(boundaries, recurring, "right")
            for boundaries in (changes, offsets)
        )
        recurring = recurring[arrays.run_offsets(*group_ids)[:-1]]
        ends = offsets[:-1] + counts
        edges = np.unique(np.concatenate([changes, recurring + 1, offsets, ends]))
        row = np.searchsorted(offsets, edges[:-1], "right") - 1
        chunk_counts = np.where(
            edges[:-1] < ends[row], -(-np.diff(edges) // _MAX_RUN_LENGTH), 0
        )
        run_idx = arrays.group_indices(chunk_counts)
        start, row = (
            edges[run_idx] + arrays.concat_ranges(0, chunk_counts) * _MAX_RUN_LENGTH,
            row[run_idx],
        )
        end = np.minimum(edges[run_idx + 1], start + _MAX_RUN_LENGTH) + window - 1

        raw = data.tobytes()
        digests = b"".join(
            xxhash.xxh3_128_digest(raw[a:b])
            for a, b in zip(start.tolist(), end.tolist(), strict=True)
        )
        doc_keys = batch.select(list(KEY_COLUMNS)).take(row)
        relative_start = start - offsets[row]
        variant = (
            minimizers[start].view(np.int64),
            *np.frombuffer(digests, np.int64).reshape(-1, 2).T,
        )
        yield pa.record_batch(
            [
                *variant,
                *doc_keys.columns,
                np.int32(relative_start),
                np.int32(end - start),
            ],
            list(_RUN_SCHEMA),
        )


def _sort_buckets(runs: pa.Table, window: int) -> pa.Table:
    runs = runs.sort_by("key")
    data, offsets = arrays.to_byte_buffer(runs["bytes"].combine_chunks())
    counts = arrays.window_counts(offsets, window)
    buckets = np.repeat(runs["key"].to_numpy(), counts)
    is_repeated = np.zeros(len(data), bool)
    has_copies = np.repeat(runs["copies"].to_numpy() > 1, np.diff(offsets))
    is_repeated[
        equal_suffixes(
            data,
            arrays.concat_ranges(offsets[:-1], counts),
            buckets,
            window,
            has_copies,
        )
    ] = True

    starts = np.flatnonzero(is_repeated)
    row = np.searchsorted(offsets, starts, "right") - 1
    span_offsets = arrays.run_offsets(row, starts - np.arange(len(starts)))
    positions = np.int32(starts - offsets[row])
    spans = (
        runs.select(list(KEY_COLUMNS))
        .take(row[span_offsets[:-1]])
        .append_column("start", [positions[span_offsets[:-1]]])
    )
    return spans.append_column("end", [positions[span_offsets[1:] - 1] + window])


def _remove_spans_from_batches(batches: Batches) -> Batches:
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in arrays.split_batches_by_bytes(batches, _SHARD_BYTES, "bytes"):
        texts = batch["bytes"].to_pylist()
        merged_spans = [_merged(spans or []) for spans in batch["spans"].to_pylist()]
        sizes = pa.array(map(len, texts), pa.int64())
        remaining = pa.array(map(_remove_spans, texts, merged_spans), pa.binary())
        yield pa.record_batch(
            [batch["doc_id"], sizes, pa.array(merged_spans, span_type), remaining],
            _RESULT_COLUMNS,
        )


def _merged(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    return b"".join(
        text[prev_span[1] : next_span[0]]
        for prev_span, next_span in pairwise([(0, 0), *spans, (len(text), len(text))])
    )
