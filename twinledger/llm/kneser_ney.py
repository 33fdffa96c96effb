"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) with sharded counts.

Words are identified by their hash, and n-grams by a hash of their words. The most frequent words are
dictionary-encoded as short codes instead, purely to save space. A trigram u v w and the bigram v w are stored in
the shard of v w (Brants et al., "Large language models in machine translation", 2007), and a token is scored by
routing it to that shard. Its probability is

    backoff(u v) * (P(w | v) + (count(u v w) - discount) / discounted mass of u v).

The first factor is stored with the bigram u v and attributed to the previous token, which leaves a document's sum
unchanged. Likewise, P(w | v) is backoff(v) * P(w) times a factor that is 1 for unseen bigrams, so each word can
contribute its own probability and backoff weight. These weights are broadcast for coded words. All other words
are *rare*: their counts are stored in a home shard, which serves lookups for them, and replicated alongside each
of their bigrams. A single join therefore covers every n-gram order.

A context's *profile* is the number of distinct words that follow it once, twice, and three or more times
(N1, N2, N3+). The discounted mass is derived from it.
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod

from twinledger.llm import arrays
from twinledger.llm.frames import (
    KEY_COLUMNS,
    Batches,
    StagingContext,
    broadcast_if_small,
    to_keyed_text,
    stage_result,
    most_frequent,
)
from twinledger.llm.packed import (
    Rows,
    single_row_batch,
    pack_columns,
    stream_groups,
    unpack_columns,
)

_CODE_BITS = 21
_CODE_MASK = 2**_CODE_BITS - 1
# Hashes are negative, and _RARE is their placeholder code. _ALONE before a word marks a unigram weight lookup.
_RARE, _START, _END, _ALONE, _RESERVED = range(5)
# Maximum number of coded words. Codes must fit in _CODE_BITS. This value does not affect results.
_CODED_WORDS = 2**20
_BLOCK_BYTES = 3 * 2**20
_SHARD_TOKENS = 500_000
_MIN_SHARDS = 48
# Target number of tokens to score per task. Each shard is replicated across enough tasks to meet it.
_TASK_TOKENS = 4_000_000
# Fraction of documents sampled to estimate shard loads. The estimates only affect load balancing.
_LOAD_SAMPLE_FRACTION = 0.05
# Log-probabilities are summed as fixed-point integers so that the result is independent of summation order.
_FIXED_POINT_SCALE = 2**24
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_PACKED_SCHEMA = "shard bigint, data binary"
# A word's profile and total as a bigram context, and its continuation count (number of distinct preceding words).
_WORD_STAT_COLUMNS = ("once", "twice", "more", "total", "preceded")
_COUNTS, _RARE_WORDS, _REQUEST = range(3)


class ShardCounts(NamedTuple):
    """The n-gram counts stored in one shard. Trigrams are ordered by their trailing bigram (pair)."""

    pair_steps: np.ndarray
    pair_hashes: np.ndarray
    trigrams_of_pair: np.ndarray
    pair_profile: np.ndarray
    pair_total: np.ndarray
    first_code: np.ndarray
    first_hashes: np.ndarray
    count: np.ndarray
    context_profile: np.ndarray
    profiles: np.ndarray


class Smoothing(NamedTuple):
    """Smoothing parameters: discounts by count, the number of distinct bigrams, and the unseen-word probability."""

    trigram_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pairs: int
    unseen: float

    def weights(self, word_stats: np.ndarray) -> np.ndarray:
        """Return each word's unigram probability, along with its backoff weight and total as a context."""
        profile, (total, continuation_count) = word_stats[:3], word_stats[3:]
        probability = (
            continuation_count - self.word_discounts[np.minimum(continuation_count, 3)]
        ) / max(self.pairs, 1) + self.unseen
        backoff = np.where(
            total > 0, _discount_mass(profile, self.pair_discounts), 1
        ) / np.maximum(total, 1)
        return np.stack([probability, backoff, np.maximum(total, 1)])


@dataclass(frozen=True)
class TrigramModel:
    """A trained trigram model.

    `counts` holds the staged n-gram counts and rare words by shard. `coded` broadcasts the coded words, and
    `weights` broadcasts the `Smoothing` parameters and per-code weights. `texts` holds each training text's `tag`.
    """

    counts: DataFrame
    shards: int
    coded: Broadcast
    weights: Broadcast
    texts: DataFrame


def train(docs: DataFrame, passes: int = 4) -> TrigramModel:
    """Train a model on every trigram in `docs`. Text is split on ASCII whitespace, and only A to Z are lowercased.

    The vocabulary is not pruned, so only words absent from the training data are out of vocabulary.
    Shards are assembled in `passes` sequential passes to reduce peak disk usage.
    """
    sc = docs.sparkSession.sparkContext
    texts = to_keyed_text(docs).select("text")
    with StagingContext(docs.sparkSession) as staging:
        word_counts = texts.mapInArrow(
            _count_words, "word bigint, count bigint"
        ).groupBy("word")
        word_counts, num_tokens = staging.stage_measured(
            word_counts.agg(F.sum("count").alias("count")), F.sum("count")
        )
        frequent_words = most_frequent(word_counts, _CODED_WORDS).toArrow()
        vocab_size = word_counts.count()
    by_frequency = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    coded = sc.broadcast(by_frequency["word"].to_numpy())
    num_codes = len(frequent_words) + _RESERVED

    shards = max(_MIN_SHARDS, num_tokens // _SHARD_TOKENS)
    by_context = texts.mapInArrow(
        partial(_count_trigrams, coded=coded, shards=shards), _PACKED_SCHEMA
    )
    by_bigram = stream_groups(
        by_context,
        ["shard"],
        [],
        partial(_profile_contexts, shards=shards),
        _PACKED_SCHEMA,
    )
    schema = (
        f"{_PACKED_SCHEMA}, trigram_spectrum array<bigint>, pair_spectrum array<bigint>"
    )
    with StagingContext(docs.sparkSession) as staging:
        by_bigram = staging.stage(by_bigram)
        pass_dfs = (
            by_bigram.where(col("shard") % passes == pass_idx)
            for pass_idx in range(passes)
        )
        assembled = (
            stage_result(stream_groups(pass_df, ["shard"], [], _assemble_shard, schema))
            for pass_df in pass_dfs
        )
        counts = reduce(DataFrame.union, assembled)

    schema = ", ".join(
        f"{name} bigint" for name in ("shard", "word", *_WORD_STAT_COLUMNS)
    )
    shard_word_stats = counts.select("shard", "data").mapInArrow(
        _emit_word_stats, schema
    )
    with StagingContext(docs.sparkSession) as staging:
        word_stats = staging.stage(
            shard_word_stats.groupBy("word").agg(
                *(F.sum(name).alias(name) for name in _WORD_STAT_COLUMNS)
            )
        )
        smoothing = _estimate_smoothing(counts, word_stats, vocab_size)
        weights = sc.broadcast(
            (tuple(smoothing), _coded_weights(word_stats, num_codes, smoothing))
        )
        rare_words = stage_result(
            _rare_words_by_shard(word_stats, shard_word_stats, shards)
        )
    counts = counts.select("shard", "data", lit(_COUNTS).alias("kind"))
    training_tags = stage_result(to_keyed_text(docs).select("tag").distinct())
    return TrigramModel(
        counts.union(rare_words.withColumn("kind", lit(_RARE_WORDS))),
        shards,
        coded,
        weights,
        training_tags,
    )


def log_perplexities(
    docs: DataFrame, model: TrigramModel, passes: int = 4
) -> DataFrame:
    """Return the key and `log_perplexity` of each document with at least one word, scoring all words and the end token.

    Shards are queried in `passes` sequential passes to reduce peak disk usage. Each pass reads all texts but
    shuffles only its own shards and the tokens routed to them.
    """
    spark = docs.sparkSession
    texts = to_keyed_text(docs).select(*KEY_COLUMNS, "text")
    loads = texts.sample(_LOAD_SAMPLE_FRACTION, seed=0).mapInArrow(
        partial(_count_shard_loads, **_worker_kwargs(model)), "shard bigint, n bigint"
    )
    copies = np.ones(model.shards, np.int64)
    for shard, num_tokens in loads.groupBy("shard").sum("n").collect():
        copies[shard] += int(num_tokens / _LOAD_SAMPLE_FRACTION) // _TASK_TOKENS
    tasks = spark.createDataFrame(
        pa.table(
            {"shard": arrays.group_indices(copies), "task": np.arange(copies.sum())}
        )
    )
    counts = model.counts.join(broadcast_if_small(tasks), "shard")

    build_requests = partial(
        _build_requests,
        copies=spark.sparkContext.broadcast(copies),
        **_worker_kwargs(model),
    )
    score_requests = partial(_score_requests, weights=model.weights)
    with StagingContext(spark) as staging:

        def score_pass(share: int) -> DataFrame:
            pass_counts = counts.where(col("shard") % passes == share).select(
                "task", "kind", "data"
            )
            requests = texts.mapInArrow(
                partial(build_requests, share=share, passes=passes),
                "task bigint, kind bigint, data binary",
            )
            losses = stream_groups(
                pass_counts.union(requests),
                ["task"],
                ["kind"],
                score_requests,
                "doc long, tag long, loss long, n long",
            )
            return staging.stage(
                losses.groupBy(*KEY_COLUMNS).agg(
                    F.sum("loss").alias("loss"), F.sum("n").alias("n")
                )
            )

        totals = reduce(DataFrame.union, map(score_pass, range(passes))).groupBy(
            *KEY_COLUMNS
        )
        return stage_result(
            totals.agg(
                (F.sum("loss") / F.sum("n") / _FIXED_POINT_SCALE).alias(
                    "log_perplexity"
                )
            )
        )


def discounts(spectrum: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from `spectrum`, the number of n-grams with counts 1 to 4."""
    if spectrum.all():
        counts = np.arange(1, 4)
        estimate = (
            counts
            - (counts + 1)
            * spectrum[0]
            / (spectrum[0] + 2 * spectrum[1])
            * spectrum[1:]
            / spectrum[:-1]
        )
        if (estimate > 0).all():
            return np.append(0, estimate)
    return np.append(0, _DEFAULT_DISCOUNTS)


def _estimate_smoothing(
    counts: DataFrame, words: DataFrame, vocab_size: int
) -> Smoothing:
    spectra = counts.agg(
        *(
            F.sum(col(f"{order}_spectrum")[i])
            for order in ("trigram", "pair")
            for i in range(4)
        )
    )
    trigram_discounts, bigram_discounts = map(
        discounts, np.array(spectra.fillna(0).first()).reshape(2, 4)
    )

    continuation_count = col("preceded")
    totals = words.agg(
        F.sum(continuation_count),
        count_if(continuation_count > 2),
        *(count_if(continuation_count == n) for n in range(1, 5)),
    )
    num_bigrams, n3_plus, *spectrum = (value or 0 for value in totals.first())
    word_discounts = discounts(np.array(spectrum))
    # Distribute the discounted mass uniformly over the vocabulary, the end token and one unseen word.
    discounted_mass = (
        _discount_mass(np.array([*spectrum[:2], n3_plus]), word_discounts) / num_bigrams
        if num_bigrams
        else 1
    )
    return Smoothing(
        trigram_discounts,
        bigram_discounts,
        word_discounts,
        num_bigrams,
        discounted_mass / (vocab_size + 2),
    )


def _coded_weights(words: DataFrame, size: int, smoothing: Smoothing) -> np.ndarray:
    codes, *stat_columns = (
        column.to_numpy() for column in words.where("word >= 0").toArrow().columns
    )
    word_stats = np.zeros((len(_WORD_STAT_COLUMNS), size), np.int64)
    word_stats[:, codes] = stat_columns
    weights = smoothing.weights(word_stats)
    # The start token has probability 1, and a rare word's probability is applied in its home shard.
    weights[0, [_START, _RARE]] = 1
    return weights


def _rare_words_by_shard(
    words: DataFrame, shard_word_stats: DataFrame, shards: int
) -> DataFrame:
    """Pack, for each shard, the statistics of the rare words that are assigned to it or occur in its bigrams."""

    def pack_shard(table: pa.Table) -> pa.Table:
        data = pack_columns(
            *(table[name].to_numpy() for name in ("word", *_WORD_STAT_COLUMNS))
        )
        return pa.table(single_row_batch(shard=table["shard"][0].as_py(), data=data))

    rare_words = words.where("word < 0")
    home_shard = pmod("word", lit(shards))
    replicas = (
        shard_word_stats.where(col("shard") != home_shard)
        .select("shard", "word")
        .join(rare_words, "word")
    )
    return (
        replicas.unionByName(rare_words.withColumn("shard", home_shard))
        .groupBy("shard")
        .applyInArrow(pack_shard, _PACKED_SCHEMA)
    )


def _worker_kwargs(model: TrigramModel) -> dict:
    return {"coded": model.coded, "shards": model.shards}


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = arrays.word_hashes(texts)
    return hashes.view(np.int64) | np.iinfo(np.int64).min, offsets


def _count_words(batches: Batches) -> Batches:
    for batch in arrays.split_batches_by_bytes(batches, _BLOCK_BYTES, "text"):
        hashes, _ = _hash_words(batch["text"])
        yield pa.record_batch(
            pc.value_counts(pa.array(hashes)).flatten(), ["word", "count"]
        )


def _trigrams(texts: pa.Array, coded: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and trigram of each token, from a text's last start token through its end token.

    Texts without words are skipped. Each n-gram is one column of an array of codes and hashes.
    """
    hashes, offsets = _hash_words(texts)
    lengths = np.diff(offsets)
    padded_offsets = arrays.counts_to_offsets(lengths + 4)
    code_idx = coded.get_indexer(hashes)
    words = np.full(padded_offsets[-1], _START)
    words[arrays.concat_ranges(padded_offsets[:-1] + 3, lengths)] = np.where(
        code_idx < 0, hashes, code_idx + _RESERVED
    )
    words[padded_offsets[1:] - 1] = _END
    counts = np.where(lengths > 0, lengths + 2, 0)
    return (
        arrays.group_indices(counts),
        words[
            arrays.concat_ranges(padded_offsets[:-1], counts) + np.arange(3)[:, None]
        ],
    )


def _keys(grams: np.ndarray) -> np.ndarray:
    return reduce(
        lambda acc, words: arrays.mix64(acc + words.view(np.uint64)),
        grams,
        arrays.GOLDEN_RATIO_64,
    )


def _pack_codes(grams: np.ndarray) -> np.ndarray:
    """Bit-pack the codes of each n-gram into a single integer."""
    return reduce(
        lambda acc, codes: acc << _CODE_BITS | codes, np.maximum(grams, _RARE)
    )


def _split_codes_and_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes of all words and the hashes of rare words, which pack more compactly as separate arrays."""
    return np.maximum(words, _RARE), words[words < 0]


def _merge_codes_and_hashes(codes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = np.array(codes)
    words[words == _RARE] = hashes
    return words


def _delta_encode(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode n-grams, already sorted by packed code, as code deltas plus the hashes of their rare words."""
    return np.diff(_pack_codes(grams), prepend=0), grams[grams < 0]


def _delta_decode(deltas: np.ndarray, hashes: np.ndarray, order: int) -> np.ndarray:
    return _merge_codes_and_hashes(
        np.cumsum(deltas) >> _CODE_BITS * np.arange(order)[::-1, None] & _CODE_MASK,
        hashes,
    )


def _unique_ngrams(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns sorted by packed code, and the inverse index of each input column."""
    group_ids, keys = pd.factorize(_keys(columns))
    representative_idx, rank = np.zeros((2, len(keys)), np.int64)
    representative_idx[group_ids] = np.arange(len(group_ids))
    order = np.argsort(_pack_codes(columns)[representative_idx])
    rank[order] = np.arange(len(order))
    return columns.take(representative_idx[order], axis=1), rank[group_ids]


def _sum_by_group(groups: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, groups, counts)
    return sums


def _assign_shards(bigrams: np.ndarray, shards: int) -> np.ndarray:
    return (_keys(bigrams) % shards).view(np.int64)


def _count_trigrams(batches: Batches, coded: Broadcast, shards: int) -> Batches:
    """Count the trigrams in each block and partition the counts by the shard of their context."""
    code_index = pd.Index(coded.value)
    for batch in arrays.split_batches_by_bytes(batches, _BLOCK_BYTES, "text"):
        _, trigrams = _trigrams(batch["text"], code_index)
        trigrams, inverse = _unique_ngrams(
            trigrams.compress(trigrams[2] != _START, axis=1)
        )
        counts = np.bincount(inverse)
        for shard, indices in arrays.group_by_shard(
            _assign_shards(trigrams[:2], shards)
        ):
            yield single_row_batch(
                shard=shard,
                data=pack_columns(
                    *_delta_encode(trigrams.take(indices, axis=1)), counts[indices]
                ),
            )


def _merge_counts(
    grams: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = _unique_ngrams(np.hstack(grams))
    return distinct, _sum_by_group(inverse, np.concatenate(counts), distinct.shape[1])


def _profile_contexts(rows: Rows, shards: int) -> Batches:
    """Aggregate one shard's trigram counts and compute the profile of each context.

    Contexts stay in this shard. Trigrams are routed to the shard of their trailing bigram, along with their
    context's profile. Blocks are merged incrementally, so a frequent context needs memory only for its distinct
    continuations.
    """
    grams, counts, num_pending = [], [], 0
    for row in rows:
        deltas, hashes, count = unpack_columns(row["data"])
        grams, counts, num_pending = (
            [*grams, _delta_decode(deltas, hashes, 3)],
            [*counts, count],
            num_pending + len(count),
        )
        if num_pending > 2 * _SHARD_TOKENS or len(grams) > 1000:
            (grams, counts), num_pending = (
                [column] for column in _merge_counts(grams, counts)
            ), 0
    trigrams, count = _merge_counts(grams, counts)

    contexts, context_idx = _unique_ngrams(trigrams[:2])
    profile = _context_profiles(context_idx, count, contexts.shape[1])
    total = _sum_by_group(context_idx, count, contexts.shape[1])
    empty_columns = np.zeros((6, 0), np.int64)
    yield single_row_batch(
        shard=row["shard"],
        data=pack_columns(*empty_columns, *_delta_encode(contexts), total, *profile),
    )
    for shard, indices in arrays.group_by_shard(_assign_shards(trigrams[1:], shards)):
        columns = (
            *_delta_encode(trigrams.take(indices, axis=1)),
            count[indices],
            *profile.take(context_idx[indices], axis=1),
        )
        yield single_row_batch(shard=shard, data=pack_columns(*columns, *empty_columns))


def _assemble_shard(rows: Rows) -> Batches:
    def decode_counts(
        order: int,
        deltas: np.ndarray,
        hashes: np.ndarray,
        count: np.ndarray,
        *profile: np.ndarray,
    ) -> tuple:
        return _delta_decode(deltas, hashes, order), count, np.stack(profile)

    parts = []
    for row in rows:
        columns = unpack_columns(row["data"])
        parts.append(decode_counts(3, *columns[:6]) + decode_counts(2, *columns[6:]))
    trigrams, count, context_profile, contexts, total, bigram_profile = map(
        np.hstack, zip(*parts, strict=True)
    )
    parts.clear()

    bigrams, inverse = _unique_ngrams(np.hstack([trigrams[1:], contexts]))
    suffix_idx, context_idx = np.split(inverse, [len(count)])
    profiles, inverse = _unique_ngrams(np.hstack([context_profile, bigram_profile]))
    context_profile, bigram_profile = np.split(inverse, [len(count)])
    order = np.argsort(suffix_idx << _CODE_BITS | _pack_codes(trigrams[:1]))
    continuation_counts = np.bincount(suffix_idx, minlength=bigrams.shape[1])
    context_stats = np.zeros_like(bigrams)
    context_stats[:, context_idx] = bigram_profile, total
    (bigram_deltas, bigram_hashes), (first_code, first_hashes) = _delta_encode(
        bigrams
    ), _split_codes_and_hashes(trigrams[0, order])
    shard = ShardCounts(
        pair_steps=bigram_deltas,
        pair_hashes=bigram_hashes,
        trigrams_of_pair=continuation_counts,
        pair_profile=context_stats[0],
        pair_total=context_stats[1],
        first_code=first_code,
        first_hashes=first_hashes,
        count=count[order],
        context_profile=context_profile[order],
        profiles=profiles.ravel(),
    )
    spectra = {
        "trigram_spectrum": _spectrum(count),
        "pair_spectrum": _spectrum(continuation_counts),
    }
    yield single_row_batch(shard=row["shard"], data=pack_columns(*shard), **spectra)


def _emit_word_stats(batches: Batches) -> Batches:
    """Yield each shard's partial statistics for every word in its bigrams."""
    for shard_id, packed in (
        row
        for batch in batches
        for row in zip(batch["shard"], batch["data"], strict=True)
    ):
        shard = ShardCounts(*unpack_columns(packed.as_py()))
        is_observed = shard.trigrams_of_pair > 0
        bigrams = _delta_decode(shard.pair_steps, shard.pair_hashes, 2)[:, is_observed]
        count = shard.trigrams_of_pair[is_observed]
        word_idx, words = pd.factorize(bigrams.ravel())
        (first_idx, second_idx), num_words = np.split(word_idx, 2), len(words)
        word_stats = (
            *_context_profiles(first_idx, count, num_words),
            _sum_by_group(first_idx, count, num_words),
            np.bincount(second_idx, minlength=num_words),
        )
        yield pa.record_batch(
            [np.full(num_words, shard_id.as_py()), words, *word_stats],
            ["shard", "word", *_WORD_STAT_COLUMNS],
        )


def _context_profiles(
    context_idx: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    """Return one profile column for each of `size` contexts, given every n-gram's context index and count."""
    return np.bincount(
        (np.minimum(counts, 3) - 1) * size + context_idx, minlength=3 * size
    ).reshape(3, size)


def _discount_mass(profiles: np.ndarray, discount: np.ndarray) -> np.ndarray:
    return sum(profiles[count - 1] * discount[count] for count in (1, 2, 3))


def _spectrum(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _build_lookups(
    texts: pa.Array, coded: pd.Index, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, trigram and shard of each token lookup and rare-word unigram lookup, in row order."""
    row_idx, trigrams = _trigrams(texts, coded)
    token_idx = arrays.group_indices(1 + (trigrams[2] < 0))
    trigrams = trigrams.take(token_idx, axis=1)
    unigram_idx = np.flatnonzero(np.diff(token_idx) == 0)
    trigrams[:2, unigram_idx] = _ALONE
    shard = _assign_shards(trigrams[1:], shards)
    shard[unigram_idx] = trigrams[2, unigram_idx] % shards
    return row_idx[token_idx], trigrams, shard


def _count_shard_loads(batches: Batches, coded: Broadcast, shards: int) -> Batches:
    code_index = pd.Index(coded.value)
    loads = np.zeros(shards, np.int64)
    for batch in arrays.split_batches_by_bytes(batches, _BLOCK_BYTES, "text"):
        np.add.at(loads, _build_lookups(batch["text"], code_index, shards)[2], 1)
    yield pa.record_batch({"shard": np.flatnonzero(loads), "n": loads[loads > 0]})


def _build_requests(
    batches: Batches,
    coded: Broadcast,
    shards: int,
    copies: Broadcast,
    share: int,
    passes: int,
) -> Batches:
    """Route each block's tokens for pass number `share` to a replica of their shard, grouped into runs by document."""
    code_index = pd.Index(coded.value)
    task_offsets = arrays.counts_to_offsets(copies.value)
    for batch in arrays.split_batches_by_bytes(batches, _BLOCK_BYTES, "text"):
        doc, tag = (batch[name].to_numpy() for name in KEY_COLUMNS)
        row_idx, trigrams, shard = _build_lookups(batch["text"], code_index, shards)
        selected_idx = np.flatnonzero(shard % passes == share)
        row_idx = row_idx[selected_idx]
        trigrams = trigrams.take(selected_idx, axis=1)
        shard = shard[selected_idx]
        replica = (arrays.mix64(doc ^ tag) >> 33).view(np.int64)[
            row_idx
        ] % copies.value[shard]
        for task, indices in arrays.group_by_shard(task_offsets[shard] + replica):
            run_offsets, (codes, hashes) = arrays.run_offsets(
                row_idx[indices]
            ), _split_codes_and_hashes(trigrams.take(indices, axis=1))
            doc_idx = row_idx[indices[run_offsets[:-1]]]
            data = pack_columns(
                doc[doc_idx], tag[doc_idx], np.diff(run_offsets), hashes, *codes
            )
            yield single_row_batch(task=task, kind=_REQUEST, data=data)


def _score_requests(rows: Rows, weights: Broadcast) -> Batches:
    """Yield the loss and token count of each run in each request. Any shard data must precede the requests."""
    (smoothing, coded_weights), empty, scorer = (
        weights.value,
        np.zeros(0, np.int64),
        None,
    )
    shard_data = {
        _COUNTS: [empty] * len(ShardCounts._fields),
        _RARE_WORDS: [empty] * (1 + len(_WORD_STAT_COLUMNS)),
    }
    for row in rows:
        columns = unpack_columns(row["data"])
        if row["kind"] != _REQUEST:
            shard_data[row["kind"]] = columns
            continue
        if scorer is None:
            scorer = _ShardScorer(
                ShardCounts(*shard_data.pop(_COUNTS)),
                shard_data.pop(_RARE_WORDS),
                Smoothing(*smoothing),
                coded_weights,
            )
        doc, tag, lengths, hashes, *codes = columns
        run_starts = arrays.counts_to_offsets(lengths)[:-1]
        trigrams = _merge_codes_and_hashes(codes, hashes)
        loss = (
            np.rint(-scorer.log_factors(trigrams) * _FIXED_POINT_SCALE)
            .astype(np.int64)
            .sum(axis=0)
        )
        is_token = (trigrams[2] != _START) & (trigrams[1] != _ALONE)
        sums = {
            "loss": np.add.reduceat(loss, run_starts),
            "n": np.add.reduceat(is_token, run_starts, dtype=np.int64),
        }
        yield pa.record_batch({"doc": doc, "tag": tag} | sums)


class _ShardScorer:
    """Score trigrams with weights derived from one shard's counts. Each array ends with a default for lookup misses."""

    def __init__(
        self,
        shard: ShardCounts,
        rare_word_stats: list[np.ndarray],
        smoothing: Smoothing,
        coded_weights: np.ndarray,
    ):
        self._rare = pd.Index(rare_word_stats[0])
        self._coded_weights = coded_weights
        self._rare_weights = smoothing.weights(
            np.pad(np.stack(rare_word_stats[1:]), ((0, 0), (0, 1)))
        )
        bigrams = _delta_decode(shard.pair_steps, shard.pair_hashes, 2)
        continuation_counts = shard.trigrams_of_pair
        (_, word_backoff, total), (probability, _, _) = map(self._weights, bigrams)
        discounted_mass = _discount_mass(
            shard.profiles.reshape(3, -1), smoothing.trigram_discounts
        )
        bigram_term = (
            continuation_counts
            - smoothing.pair_discounts[np.minimum(continuation_counts, 3)]
        ) / total
        trigram_term = (
            shard.count - smoothing.trigram_discounts[np.minimum(shard.count, 3)]
        ) / discounted_mass[shard.context_profile]
        backoff = np.where(
            shard.pair_total > 0, discounted_mass[shard.pair_profile], 1
        ) / np.maximum(shard.pair_total, 1)
        unigram_term = word_backoff * probability
        bigram_term = bigram_term / unigram_term
        trigram_term = trigram_term / np.repeat(unigram_term, continuation_counts)
        trigrams = np.vstack(
            [
                _merge_codes_and_hashes(shard.first_code, shard.first_hashes),
                np.repeat(bigrams, continuation_counts, axis=1),
            ]
        )
        self._pairs = pd.Index(_keys(bigrams))
        self._trigrams = pd.Index(_keys(trigrams))
        self._share = np.append(bigram_term, 0)
        self._gain = np.append(trigram_term, 0)
        self._backoff = np.append(backoff, 1)

    def log_factors(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the n-gram and unigram log factors as separate rows.

        Rounding them separately keeps the total the same regardless of which shard applies a word's weights.
        """
        bigram_idx = self._pairs.get_indexer(_keys(trigrams[1:]))
        trigram_idx = self._trigrams.get_indexer(_keys(trigrams))
        _, v, w = trigrams
        probability, backoff, _ = self._weights(
            np.where(v == _ALONE, w, np.maximum(w, _RARE))
        )
        return np.log(
            [
                (1 + self._gain[trigram_idx] + self._share[bigram_idx])
                * self._backoff[bigram_idx],
                probability * backoff,
            ]
        )

    def _weights(self, words: np.ndarray) -> np.ndarray:
        codes, hashes = _split_codes_and_hashes(words)
        weights = self._coded_weights.take(codes, axis=1)
        weights[:, np.flatnonzero(words < 0)] = self._rare_weights[
            :, self._rare.get_indexer(hashes)
        ]
        return weights
