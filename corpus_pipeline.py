"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Every stage handles very long texts without truncation, accepts null ids, and returns empty output for empty input.
All stages except the last preserve the input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from twinledger import delivery
from twinledger.llm.decontamination import drop_contaminated
from twinledger.llm.frames import StagingContext
from twinledger.llm.language import drop_unidentified, train_dictionaries
from twinledger.llm.near_duplicates import drop_near_duplicates
from twinledger.llm.packing import pack
from twinledger.llm.queries import read_table
from twinledger.llm.secret_scan import redact_secrets
from twinledger.llm.tokens import tokenize_into_chunks
from twinledger.sources.scratch import get_scoped_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language dictionaries on the documents' own labels and drop documents without a confident match.

    Null and empty texts are dropped, as are ties between two languages. Duplicate rows are all kept or all dropped.
    """
    return drop_unidentified(docs, train_dictionaries(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by 80% similarity of five-word shingles.

    Duplicate rows are reduced to one. Ties between different texts with the same id go to the lower hash. Null and
    empty texts never match another document.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, even with its values substituted.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and random-looking strings. All rows are kept, and null or empty texts are unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence.

    A null or empty text yields a single end-of-text token. Duplicate rows are packed once per occurrence.
    """
    return pack(tokenize_into_chunks(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    output_ctx = get_scoped_scratch(spark, StagingContext)
    with StagingContext(spark) as temp_ctx:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            with delivery():
                docs = (temp_ctx if stage_number < len(STAGES) else output_ctx).stage(
                    stage(spark, docs, sf_dir)
                )
    return docs
