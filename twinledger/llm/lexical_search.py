"""Exact BM25 ranking of a whole corpus for a set of text queries, using integer arithmetic.

The index is sharded by document, so postings are never shuffled and frequent terms cannot cause skew. The first pass
computes each document's query-term frequencies, from which the corpus statistics are derived. The second builds and
searches the blocked posting lists one shard at a time, with each task keeping a running top-k across its shards.
Only the top-k results are shuffled.

Queries are serialized with the tasks in groups of bounded size. Each group requires its own two passes.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    size,
    translate,
    xxhash64,
)

from twinledger.llm import arrays
from twinledger.llm.frames import (
    NULL_ID,
    Batches,
    StagingContext,
    to_keyed_text,
    stage_result,
    sanitize_text,
)
from twinledger.llm.posting_blocks import (
    TopK,
    BlockedIndex,
    Query,
    build_companion_terms,
)
from twinledger.llm.terms import TERM_PATTERN, count_term_frequencies, extract_terms

_SLICE_BYTES = 2**19
_VECTOR_SCHEMA = "doc bigint, length bigint, terms array<int>, counts array<int>"


@dataclass(frozen=True)
class BM25Config:
    """BM25 parameters: k1 = `saturation_tenths` / 10 and b = `length_percent` / 100. All divisions round down."""

    saturation_tenths: int = 12
    length_percent: int = 25

    def weight(self, doc_freq: int, documents: int) -> int:
        """Return a term's inverse document frequency (IDF), scaled by 1,000."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * doc_freq + 1)))

    def impacts(
        self,
        term_freqs: np.ndarray,
        doc_lengths: np.ndarray,
        documents: int,
        total_length: int,
    ) -> np.ndarray:
        """Return the saturated, length-normalized term frequencies, scaled by 1,000,000."""
        length_norms = (
            100
            - self.length_percent
            + self.length_percent * doc_lengths * documents // total_length
        )
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.saturation_tenths * length_norms)
        )


@dataclass(frozen=True)
class IndexConfig:
    """Index sizing parameters. None of them affects the results.

    A shard holds `shard_cells` (document, query term) pairs of four bytes each. Its posting lists are split into
    blocks of `block_size` documents, with block summaries of `summary_width` dimensions. Each query group has
    about `group_terms` terms.
    """

    block_size: int = 8
    summary_width: int = 32
    shard_cells: int = 2**23
    group_terms: int = 2**14


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    bm25: BM25Config = BM25Config(),
    blocking: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return the top `k` documents for each item (`item_id`, `text`) as `item_id`, 1-based `rank`, `doc_id` and `score`.

    The score is the sum of weight times impact over the item's terms, including repeats, and must be positive. Ties are
    broken by ascending id, nulls last. Texts that are null or have no terms are excluded from matches and statistics.
    Every row of `docs` counts as a document, including duplicates. Items are deduplicated on id and text, and items that
    only share an id are ranked separately. Each text is loaded in full and needs about 20 times its size in memory.
    The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    terms = regexp_extract_all(
        translate(sanitize_text(), ascii_uppercase, ascii_lowercase),
        lit(TERM_PATTERN),
        0,
    )
    distinct_items = items.select(col("item_id").cast("bigint"), "text").distinct()
    with StagingContext(docs.sparkSession) as staging:
        queries, total_terms = staging.stage_measured(
            distinct_items.select("item_id", terms.alias("terms")), F.sum(size("terms"))
        )
        num_groups = total_terms // blocking.group_terms + 1
        group_id = pmod(xxhash64("item_id", "terms"), lit(num_groups))
        results = [
            _rank(docs, queries.filter(group_id == i).collect(), k, bm25, blocking)
            for i in range(num_groups)
        ]
    return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class _SearchContext:
    """Task state for one query group. `number` maps vocabulary indices to term ids ordered by ascending document frequency."""

    item_ids: pa.Array
    queries: Sequence[Query]
    number: np.ndarray
    weights: np.ndarray
    impacts: partial
    k: int
    blocking: IndexConfig

    def __call__(self, vectors: Batches) -> Batches:
        companion_terms = build_companion_terms(
            self.queries, len(self.weights), self.blocking.summary_width
        )
        top_k_by_query = [TopK(self.k) for _ in self.queries]
        for shard in arrays.rebatch_by_rows(
            vectors, self.blocking.shard_cells // (len(self.weights) + 1) + 1
        ):
            self._search_shard(shard, companion_terms, top_k_by_query)
        if len(
            item_indices := arrays.group_indices(
                [len(top_k.docs) for top_k in top_k_by_query]
            )
        ):
            docs, scores = np.concatenate(
                [[top_k.docs, top_k.scores] for top_k in top_k_by_query], axis=1
            )
            yield pa.record_batch(
                {
                    "item": item_indices,
                    "item_id": self.item_ids.take(item_indices),
                    "doc": docs,
                    "score": scores,
                }
            )

    def _search_shard(
        self,
        shard: pa.RecordBatch,
        companion_terms: np.ndarray,
        top_k_by_query: Sequence[TopK],
    ) -> None:
        row_indices = pc.list_parent_indices(shard["terms"]).to_numpy()
        terms, term_freqs = (
            shard[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        postings = (
            row_indices,
            self.number[terms],
            self.impacts(np.int64(term_freqs), shard["length"].to_numpy()[row_indices]),
        )
        index = BlockedIndex(
            shard["doc"].to_numpy(),
            postings,
            companion_terms,
            self.weights,
            self.blocking.block_size,
        )
        for query, top_k in zip(self.queries, top_k_by_query, strict=True):
            index.search(query, top_k)


def _rank(
    docs: DataFrame,
    items: Sequence[Row],
    k: int,
    bm25: BM25Config,
    blocking: IndexConfig,
) -> DataFrame:
    vocabulary = sorted({term for item in items for term in item.terms})
    vectorize = partial(
        _vectorize_texts, vocabulary=pa.array(vocabulary, pa.large_binary())
    )
    with StagingContext(docs.sparkSession) as staging:
        vectors = staging.stage(
            to_keyed_text(docs)
            .select("doc", "text")
            .mapInArrow(vectorize, _VECTOR_SCHEMA)
            .filter("length > 0")
        )
        num_docs, total_length = vectors.agg(count("*"), F.sum("length")).first()
        doc_freqs = np.zeros(len(vocabulary), np.int64)
        for vocab_index, doc_freq in (
            vectors.select(explode("terms").alias("code"))
            .groupBy("code")
            .count()
            .collect()
        ):
            doc_freqs[vocab_index] = doc_freq

        doc_freq_order = np.argsort(doc_freqs, kind="stable")
        weights = np.array(
            [
                bm25.weight(doc_freq, num_docs)
                for doc_freq in doc_freqs[doc_freq_order].tolist()
            ],
            np.int64,
        )
        term_ids = {
            vocabulary[vocab_index]: term_id
            for term_id, vocab_index in enumerate(doc_freq_order)
        }
        search = _SearchContext(
            pa.array([item.item_id for item in items], pa.int64()),
            [
                _build_query(Counter(term_ids[term] for term in item.terms), weights)
                for item in items
            ],
            np.argsort(doc_freq_order),
            weights,
            partial(bm25.impacts, documents=num_docs, total_length=total_length),
            k,
            blocking,
        )
        hits = vectors.filter("size(terms) > 0").mapInArrow(
            search, "item long, item_id long, doc long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("item").orderBy(desc("score"), "doc")
        )
        ranked = hits.withColumn("rank", rank).filter(col("rank") <= k)
        return stage_result(
            ranked.selectExpr(
                "item_id", "rank", f"nullif(doc, {NULL_ID}) AS doc_id", "score"
            )
        )


def _build_query(term_freqs: Counter, weights: np.ndarray) -> Query:
    terms = np.array(sorted(term for term in term_freqs if weights[term]), np.int64)
    return Query(
        terms, weights[terms] * np.array([term_freqs[term] for term in terms], np.int64)
    )


def _vectorize_texts(batches: Batches, vocabulary: pa.Array) -> Batches:
    """Yield each document's length in terms and its sparse term-frequency vector over `vocabulary`."""
    for batch in arrays.split_batches_by_bytes(batches, _SLICE_BYTES, "text"):
        tokens, offsets = extract_terms(batch["text"])
        codes = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
        lengths = np.diff(offsets)
        terms, counts, term_offsets = count_term_frequencies(
            arrays.group_indices(lengths)[codes >= 0], codes[codes >= 0], len(batch)
        )
        columns = (
            batch["doc"],
            lengths,
            arrays.to_list_array(terms, term_offsets),
            arrays.to_list_array(np.int32(counts), term_offsets),
        )
        yield pa.record_batch(list(columns), ["doc", "length", "terms", "counts"])
