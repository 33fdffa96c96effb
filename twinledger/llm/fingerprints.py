"""I-Match fingerprints: hashes of a document's sorted, distinct mid-frequency terms.

The lexicon contains the terms whose inverse document frequency (IDF) falls within a band, which excludes stop words
and typos (Chowdhury et al., 2002). A single hash of all of a document's lexicon terms is sensitive to any edit, so one
signature is computed for each of several random subsets of the lexicon, and similarity is the fraction that match
(Kolcz, Chowdhury and Alspector, 2004).

No single sampling rate suits both very short and very long documents. Each signature therefore uses a chain of nested
subsets that double in size, and a document uses the smallest one that contains enough of its terms. A document with
few terms in the band, such as a heavily duplicated one, falls back to all its terms.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    length,
    lit,
    ln,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
)

from twinledger.llm import arrays
from twinledger.llm.frames import Batches, stage_result, sanitize_text
from twinledger.llm.terms import count_term_frequencies, hash_terms
from twinledger.operators.joins import lookup_join

SIGNATURE_BYTES = 4
MAX_BROADCAST_TERMS = 4_000_000

_SLICE_BYTES = 2**20
_COUNTS_PER_BATCH = 2**21
_EMPTY_SENTINEL = np.uint32(2**32 - 1)


@dataclass(frozen=True)
class FingerprintConfig:
    """Signature sampling settings. Fingerprints are only comparable when built with the same config and lexicon.

    A fingerprint has `count` signatures of at least `min_terms` terms each; more terms make matching stricter. The IDF
    band is used for a text only if it holds at least `min_terms`, and a `min_share` fraction, of its distinct terms.
    """

    count: int = 32
    min_terms: int = 2
    min_share: float = 1 / 3


def build_idf_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(20_000)
) -> DataFrame:
    """Return the `term` hashes whose IDF, ln(total rows / rows with the term), is in the band. Every row is counted."""
    num_docs = docs.count()
    doc_freqs = docs.select(sanitize_text().alias("text")).mapInArrow(
        _document_frequencies, "term bigint, rows bigint"
    )
    idf = doc_freqs.groupBy("term").agg(ln(num_docs / F.sum("rows")).alias("idf"))
    return stage_result(
        idf.filter(col("idf").between(min_idf - 1e-9, max_idf + 1e-9)).select("term")
    )


def with_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    input_col: str = "text",
    output_col: str = "fingerprint",
    config: FingerprintConfig = FingerprintConfig(),
) -> DataFrame:
    """Add a binary `output_col` with the signatures of the text in `input_col`, preserving all rows and columns.

    A fingerprint depends only on the text and the lexicon, so ids may be null or duplicated, and identical texts get
    identical fingerprints. So do texts that differ only in term order, term repetition, ASCII punctuation or ASCII
    case. Null is treated as an empty string, and a text with no terms is hashed as a single term. Very long texts are
    processed in full, using about 20 times their size in memory. Empty input returns no rows, and an existing
    `output_col` is overwritten.

    A lexicon of up to `MAX_BROADCAST_TERMS` terms is shipped with the tasks, which avoids a shuffle. The upper IDF bound
    keeps it from growing with the corpus. A larger lexicon is joined to the terms instead, with identical results.
    """
    if lexicon.count() <= MAX_BROADCAST_TERMS:
        lexicon_terms = np.sort(lexicon.toArrow()["term"].to_numpy())
        fingerprint_udf = arrow_udf(
            lambda texts: _fingerprint_texts(texts, lexicon_terms, config), "binary"
        )
        return docs.withColumn(output_col, fingerprint_udf(sanitize_text(input_col)))

    keyed_docs = docs.select(
        sha2(sanitize_text(input_col), 256).alias("digest"), struct("*").alias("row")
    )
    terms = arrow_udf(_extract_term_lists, "array<bigint>")(
        sanitize_text(f"row.{input_col}")
    )
    doc_terms = keyed_docs.select("digest", explode(terms).alias("term"))
    flagged_terms = lookup_join(
        doc_terms, lexicon.withColumn("known", lit(True)), ["term"], "left"
    )
    entries = sort_array(
        collect_set(struct("term", col("known").isNotNull().alias("in_band")))
    )
    fingerprint_udf = arrow_udf(
        lambda terms, in_band: _fingerprint_term_lists(terms, in_band, config), "binary"
    )
    fingerprint_col = fingerprint_udf("terms.term", "terms.in_band")
    fingerprints = (
        flagged_terms.groupBy("digest")
        .agg(entries.alias("terms"))
        .select("digest", fingerprint_col.alias("signatures"))
    )
    output_row = col("row").withField(output_col, col("signatures")).alias("row")
    return (
        lookup_join(keyed_docs, fingerprints, ["digest"])
        .select(output_row)
        .select("row.*")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures: 1 for identical texts, about 0.25 when a quarter is rewritten."""

    def matches_at(pos: Column) -> Column:
        return substring(left, pos, SIGNATURE_BYTES) == substring(
            right, pos, SIGNATURE_BYTES
        )

    positions = sequence(lit(1), length(left), lit(SIGNATURE_BYTES))
    return size(F.filter(positions, matches_at)) / size(positions)


def signatures(
    terms: np.ndarray,
    in_band: np.ndarray,
    offsets: np.ndarray,
    config: FingerprintConfig,
) -> pa.Array:
    """Compute fingerprints from each text's sorted, distinct term hashes. Every text must have at least one term."""
    sizes = np.diff(offsets)
    in_band_counts = np.diff(arrays.counts_to_offsets(in_band)[offsets])
    use_all_terms = in_band_counts < np.maximum(
        config.min_terms, config.min_share * sizes
    )
    terms = terms[in_band | np.repeat(use_all_terms, sizes)].view(np.uint64)
    sizes = np.where(use_all_terms, sizes, in_band_counts)
    starts = arrays.counts_to_offsets(sizes)[:-1]
    text_idx = arrays.group_indices(sizes)
    mixed = arrays.mix64(terms).astype(np.uint32)

    result = np.empty((len(sizes), config.count), ">u4")
    for i, seed in enumerate(arrays.odd_constants(config.count)):
        # This seed's nested subsets are the terms whose sampling hash is below 2, below 4, below 8, and so on.
        sample_hashes = mixed * seed.astype(np.uint32)
        kth_smallest = np.minimum.reduceat(sample_hashes, starts)
        for _ in range(config.min_terms - 1):
            kth_smallest = np.minimum.reduceat(
                np.where(
                    sample_hashes > np.repeat(kth_smallest, sizes),
                    sample_hashes,
                    _EMPTY_SENTINEL,
                ),
                starts,
            )
        cutoffs = (np.ldexp(1.0, np.frexp(kth_smallest)[1]) - 1).astype(np.uint32)
        sampled = np.flatnonzero(sample_hashes <= np.repeat(cutoffs, sizes))
        sample_starts = np.searchsorted(sampled, starts)
        positions = (np.arange(len(sampled)) - sample_starts[text_idx[sampled]]).view(
            np.uint64
        )
        result[:, i] = (
            np.add.reduceat(
                arrays.mix64(terms[sampled] + (positions + 1) * seed), sample_starts
            )
            >> 32
        )
    return pa.array([row.tobytes() for row in result], pa.binary())


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary of term hashes, each text's distinct terms as indices into it, and their offsets."""
    hashes, offsets = hash_terms(texts)
    empty_rows = np.flatnonzero(np.diff(offsets) == 0)
    fallback_hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(text.encode())
            for text in texts.take(empty_rows).to_pylist()
        ],
        np.uint64,
    )
    encoded = pc.dictionary_encode(
        pa.array(np.concatenate([hashes, fallback_hashes.view(np.int64)]))
    )
    vocabulary, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    rows = np.concatenate([arrays.group_indices(np.diff(offsets)), empty_rows])
    codes, _, offsets = count_term_frequencies(
        rows, inverse[encoded.indices.to_numpy()], len(texts)
    )
    return vocabulary, codes, offsets


def _document_frequencies(batches: Batches) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary, codes, _ = _distinct_terms(batch["text"])
        return pa.record_batch({"term": vocabulary, "rows": np.bincount(codes)})

    for counts in arrays.rebatch_by_rows(
        map(count_batch, arrays.split_batches_by_bytes(batches, _SLICE_BYTES, "text")),
        _COUNTS_PER_BATCH,
    ):
        totals = (
            pa.table(counts)
            .group_by("term", use_threads=False)
            .aggregate([("rows", "sum")])
        )
        yield from totals.rename_columns(["term", "rows"]).to_batches()


def _split_texts(texts: pa.Array) -> list[pa.Array]:
    return [
        chunk["text"]
        for chunk in arrays.split_batches_by_bytes(
            [pa.record_batch({"text": texts})], _SLICE_BYTES, "text"
        )
    ]


def _fingerprint_texts(
    texts: pa.Array, lexicon: np.ndarray, config: FingerprintConfig
) -> pa.Array:
    def fingerprint_chunk(chunk: pa.Array) -> pa.Array:
        vocabulary, codes, offsets = _distinct_terms(chunk)
        in_band = np.searchsorted(lexicon, vocabulary, "right") > np.searchsorted(
            lexicon, vocabulary
        )
        return signatures(vocabulary[codes], in_band[codes], offsets, config)

    return pa.concat_arrays([*map(fingerprint_chunk, _split_texts(texts))])


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    chunks = map(_distinct_terms, _split_texts(texts))
    return pa.concat_arrays(
        [
            arrays.to_list_array(vocabulary[codes], offsets)
            for vocabulary, codes, offsets in chunks
        ]
    )


def _fingerprint_term_lists(
    terms: pa.Array, in_band: pa.Array, config: FingerprintConfig
) -> pa.Array:
    offsets = arrays.counts_to_offsets(pc.list_value_length(terms).to_numpy())
    return signatures(
        terms.flatten().to_numpy(), in_band.flatten().to_numpy(False), offsets, config
    )
