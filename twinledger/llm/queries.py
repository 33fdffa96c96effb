"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from twinledger.llm import kneser_ney, secret_scan
from twinledger.llm.decontamination import find_contamination
from twinledger.llm.filter_audit import audit_filters
from twinledger.llm.language import identify_languages, train_dictionaries
from twinledger.llm.lexical_search import rank_documents
from twinledger.llm.near_duplicates import NearDuplicateConfig, near_duplicate_groups
from twinledger.llm.packing import pack
from twinledger.llm.passages import duplicate_passages
from twinledger.llm.quality import score_quality, filter_trusted_documents
from twinledger.llm.repeated_bytes import remove_repeated_bytes
from twinledger.llm.tokens import tokenize_into_chunks
from twinledger.llm.top_products import quantise_embeddings, top_k_inner_products
from twinledger.llm.urls import ALLOW, BLOCK, filter_urls

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and whether it passes its language's threshold."""
    docs = read_table(spark, location, "documents")
    return score_quality(
        docs,
        kneser_ney.train(
            filter_trusted_documents(docs, read_table(spark, location, "labels"))
        ),
    )


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, by inner product after quantisation."""
    vectors = quantise_embeddings(read_table(spark, location, "embeddings"))
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training to measure accuracy."""
    docs = read_table(spark, location, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        docs, train_dictionaries(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "kept"
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to similarity to URLs that match a rule."""
    return filter_urls(read_table(spark, location, "pages"), URL_RULES).drop("url")


def secret_report(spark: SparkSession, location: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of the full pattern match spans, and all spans as a string."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    pattern_spans = F.filter("spans", lambda span: span["kind"] != secret_scan.RANDOM)
    return secret_scan.find_secrets(
        read_table(spark, location, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM),
    )


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Find documents that contain benchmark items, either verbatim or with different numbers, names or units."""
    return find_contamination(
        read_table(spark, location, "documents"),
        read_table(spark, location, "benchmark"),
    )


def shared_passages(spark: SparkSession, location: str) -> DataFrame:
    """Find passages of at least 50 words that have an exact or near duplicate in another document."""
    return duplicate_passages(read_table(spark, location, "documents"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and an 80% similarity threshold."""
    return near_duplicate_groups(
        read_table(spark, location, "documents"), NearDuplicateConfig(shingle_words=4)
    )


def repeated_byte_report(spark: SparkSession, location: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, their spans, and the remaining `text`."""
    return remove_repeated_bytes(read_table(spark, location, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "size(spans) > 0 AS has_repeats",
        "spans AS removed_spans",
        "make_valid_utf8(string(kept)) AS text",
    )


def packing_plan(spark: SparkSession, location: str) -> DataFrame:
    """Return each document chunk's placement in packed 2048-token sequences, with a checksum of its token ids."""
    chunks = tokenize_into_chunks(read_table(spark, location, "documents"))
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """Report what each of the five standard filters removes, and the resulting loss, by language and filter order."""
    return audit_filters(
        read_table(spark, location, "documents"), read_table(spark, location, "labels")
    )


def ranked_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_table(spark, location, "documents"),
        read_table(spark, location, "benchmark"),
        k=20,
    )
