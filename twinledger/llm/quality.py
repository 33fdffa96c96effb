"""Score document quality by perplexity under a model of trusted text, with a threshold per language."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, expr, floor, lit, when

from twinledger.llm.frames import (
    KEY_COLUMNS,
    broadcast_if_small,
    to_keyed_text,
    stage_result,
)
from twinledger.llm.kneser_ney import TrigramModel, log_perplexities
from twinledger.operators.joins import lookup_join

# Quantiles are computed from a histogram of log-perplexities with this many bins per nat.
_BINS_PER_NAT = 1000


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that have a label with `quality` 1 that is not flagged `toxic`."""
    trusted_ids = labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")
    return docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")


def score_quality(
    docs: DataFrame, model: TrigramModel, quantile: float = 0.9
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `perplexity`, its language's `threshold`, and whether it is `kept`.

    The threshold is the `quantile` of perplexity over the language's rows whose text is not in the training set,
    rounded up by at most 0.1%. Documents below it are kept, so ties are kept or dropped together. Training texts
    score far too well to be comparable, and count towards the threshold only if the language has no other texts.

    A null language forms its own group. A null text or one with no words has no perplexity and is not kept. A very
    long text is scored whole, using about 40 times its size in memory. Duplicate rows each count and get the same
    result, and ids may be null. Empty input returns no rows. Other columns are ignored.
    """
    rows = to_keyed_text(docs, col("lang").cast("string")).join(
        log_perplexities(docs, model), list(KEY_COLUMNS), "left"
    )
    rows = lookup_join(rows, model.texts.withColumn("seen", lit(True)), ["tag"], "left")
    bin_col = floor(col("log_perplexity") * _BINS_PER_NAT).alias("bin")
    scored = stage_result(
        rows.select(
            "doc_id", "lang", exp("log_perplexity").alias("perplexity"), bin_col, "seen"
        )
    )

    bins = scored.filter("bin IS NOT NULL").groupBy("lang", "bin")
    histogram = bins.agg(
        count("*").alias("rows"), expr("count_if(seen IS NULL) AS unseen")
    )
    lang_window = Window.partitionBy("lang")
    has_unseen = F.max("unseen").over(lang_window) > 0
    histogram = histogram.withColumn(
        "count", when(has_unseen, col("unseen")).otherwise(col("rows"))
    )
    cumulative_share = F.sum("count").over(lang_window.orderBy("bin")) / F.sum(
        "count"
    ).over(lang_window)
    tail_bins = histogram.withColumn("share", cumulative_share).filter(
        col("share") >= quantile
    )
    thresholds = tail_bins.groupBy(col("lang").alias("language")).agg(
        F.min("bin").alias("last_bin")
    )
    return scored.join(
        broadcast_if_small(thresholds), expr("lang <=> language"), "left"
    ).select(
        "doc_id",
        "lang",
        "perplexity",
        exp((col("last_bin") + 1) / _BINS_PER_NAT).alias("threshold"),
        coalesce(col("bin") <= col("last_bin"), lit(False)).alias("kept"),
    )
