"""Compression-based language identification: text compresses best with a dictionary sampled from its own language."""

from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from twinledger.llm.arrays import split_batches_by_bytes
from twinledger.llm.frames import (
    KEY_COLUMNS,
    Batches,
    to_keyed_text,
    sanitize_text,
    drop_rejected,
)

UNDETERMINED = "und"
MIN_MARGIN = 0.01

# Use a moderately thorough search for short matches, since those are what distinguish languages.
_ZSTD_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 3,
}
_ZSTD_TABLE_SIZES = {"window_log": 18, "hash_log": 17, "chain_log": 17}
# zstd stores poorly compressible chunks raw, giving the same size for every language. This padding prevents that.
_PADDING = bytes(64)
# Compress in chunks of this size, because a long text would otherwise match itself more than the dictionary.
_CHUNK_BYTES = 2048
_EXCERPT_CHARS = 512
# Translation table that maps every ASCII byte other than a lowercase letter to a space.
_LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).islower() else 32 for byte in range(256)
)


def train_dictionaries(
    docs: DataFrame, num_excerpts: int = 256, max_languages: int = 2000
) -> dict[str, bytes]:
    """Build a raw-content zstandard dictionary for each value of `lang`, ordered by descending frequency.

    Each dictionary is a bounded sample: the middle 512 characters of `num_excerpts` documents selected by text
    hash, or longer excerpts if the language has fewer documents. Every task loads all dictionaries, so exceeding
    `max_languages` raises a ValueError. Rows with a null language or no letters are ignored, and identical texts
    are deduplicated. Empty input produces no dictionaries.
    """
    labelled_df = docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
    labelled_df = (
        labelled_df.filter(col("text").rlike(r"\p{L}"))
        .dropna()
        .withColumn("draw", xxhash64("text"))
    )
    counts_df = labelled_df.groupBy("lang").agg(
        count("*").alias("rows"), approx_count_distinct("draw").alias("texts")
    )
    languages = (
        counts_df.orderBy(desc("rows"), "lang").limit(max_languages + 1).toArrow()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values; raise max_languages if they are all languages"
        )

    # Sample only about twice as many texts as needed, so common languages shuffle no more rows than rare ones.
    sampled_df = labelled_df.join(
        broadcast(docs.sparkSession.createDataFrame(languages)), "lang"
    )
    sampled_df = sampled_df.filter(
        shiftrightunsigned("draw", 11) / 2**53 * col("texts") < 2 * num_excerpts + 20
    )
    length = (num_excerpts * _EXCERPT_CHARS / least("texts", lit(num_excerpts))).cast(
        "int"
    )
    start = greatest((F.length("text") - length) / 2, lit(0)).cast("int") + 1
    candidates_df = sampled_df.select(
        "lang", "draw", substring("text", start, length).alias("excerpt")
    ).distinct()
    cumulative_size = F.sum(F.length("excerpt")).over(
        Window.partitionBy("lang").orderBy("draw")
    )
    excerpts_df = candidates_df.withColumn("size", cumulative_size).filter(
        col("size") <= num_excerpts * _EXCERPT_CHARS
    )

    excerpts_by_language = {language: {} for language in languages["lang"].to_pylist()}
    for row in sorted(excerpts_df.collect()):
        excerpts_by_language[row.lang][_normalize_text(row.excerpt)] = None
    return {
        language: b" ".join(excerpts)
        for language, excerpts in excerpts_by_language.items()
        if excerpts
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each document's language and return `doc_id`, `lang_pred`, `score` and a `kept` flag.

    The full text is compressed with each dictionary, and the language with the smallest output is predicted. Ties
    are broken by dictionary order. The score is the relative size reduction over the second-best language, or over
    plain compression if there is only one. A document scoring below `min_margin` still gets a prediction but is
    not kept.

    If the text is null, empty or has no letters, or if there are no dictionaries, the row is labelled `und`, scores
    0 and is not kept. Long texts are compressed in chunks. Each row is classified independently using only its
    text, so ids and other columns do not affect the result. Empty input produces no rows.
    """
    return _predict_languages(docs, dictionaries, min_margin).drop(*KEY_COLUMNS)


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows that `identify_languages` marks as `kept`, preserving all their columns."""
    return drop_rejected(
        docs, _predict_languages(docs, dictionaries, min_margin).filter("NOT kept")
    )


def _predict_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float
) -> DataFrame:
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    def classify_batches(batches: Batches) -> Batches:
        compressors = {
            language: _build_compressor(content)
            for language, content in broadcast_dictionaries.value.items()
        }
        baseline_compressor = _build_compressor(b"")
        for batch in split_batches_by_bytes(batches, 2**20, "text"):
            languages, scores = zip(
                *(
                    _classify_text(text.as_py(), compressors, baseline_compressor)
                    for text in batch["text"]
                ),
                strict=True,
            )
            yield batch.drop_columns("text").append_column(
                "lang_pred", languages
            ).append_column("score", scores)

    predictions_df = to_keyed_text(docs).mapInArrow(
        classify_batches,
        "doc bigint, tag bigint, doc_id bigint, lang_pred string, score double",
    )
    return predictions_df.withColumn(
        "kept", (col("score") > 0) & (col("score") >= min_margin)
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(
        write_content_size=False, **_ZSTD_SEARCH_PARAMS, **_ZSTD_TABLE_SIZES
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and strip ASCII digits and punctuation, which are common to all languages."""
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


def _classify_text(
    text: str,
    compressors: Mapping[str, zstandard.ZstdCompressor],
    baseline_compressor: zstandard.ZstdCompressor,
) -> tuple[str, float]:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    normalized = b" " + _normalize_text(text) + b" "
    chunks = [
        normalized[start : start + _CHUNK_BYTES] + _PADDING
        for start in range(0, len(normalized), _CHUNK_BYTES)
    ]

    def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
        return sum(len(compressor.compress(chunk)) for chunk in chunks)

    sizes = {
        language: compressed_size(compressor)
        for language, compressor in compressors.items()
    }
    best, *others = sorted(sizes, key=sizes.get)
    return best, max(
        0.0,
        1
        - sizes[best]
        / (sizes[others[0]] if others else compressed_size(baseline_compressor)),
    )
