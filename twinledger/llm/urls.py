"""Classify URLs with rules, falling back to character language models trained on the rule-labelled URLs.

Allowed and blocked URLs each get a variable-order Markov model of their UTF-8 bytes with Witten-Bell
smoothing. The difference between the two per-byte log-likelihoods is calibrated into a probability.

All n-gram counts are kept in a DataFrame. The distinct n-grams of the URLs being scored are joined to it, so
each is scored once and no part of a model has to fit in memory on a single machine.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    pmod,
    regexp_extract,
    rint,
    sha2,
    shiftright,
    sort_array,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from twinledger.llm.arrays import (
    counts_to_offsets,
    to_byte_buffer,
    to_list_array,
    concat_ranges,
    split_batches_by_bytes,
)
from twinledger.llm.frames import Batches, StagingContext, stage_result, most_frequent
from twinledger.operators.joins import lookup_join
from twinledger.sources.scratch import delivery

ALLOW, BLOCK = "allow", "block"
# Maximum context length in bytes. The context, predicted byte and a length marker fit in a 64-bit integer.
NGRAM_ORDER = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_CALIBRATION_FOLDS = 5
_SLICE_BYTES = 2**20
_VERDICTS = (ALLOW, BLOCK)
# Number of most frequent n-grams to broadcast instead of shuffling. Does not affect the results.
_BROADCAST_GRAMS = 100_000
# Log-ratios are summed as fixed-point integers at this scale, so the result is independent of summation order.
_UNITS_PER_NAT = 2**30


@dataclass(frozen=True)
class UrlModel:
    """Staged n-gram counts per verdict, with a linear calibration from likelihood ratio to the log-odds of blocking."""

    counts: DataFrame
    slope: float = 0.0
    intercept: float = 0.0

    def with_ratios(self, df: DataFrame) -> DataFrame:
        """Add the `likelihood_ratio` of each row's `url`, treating null URLs as empty.

        The value is the log-likelihood ratio of the blocked model to the allowed model, in nats per byte.
        """
        url = coalesce("url", lit(""))
        digest = unhex(sha2(url, 256)).substr(1, 16)
        urls = df.select(url.alias("url")).distinct().withColumn("url_digest", digest)
        with StagingContext(df.sparkSession) as staging:
            grams = staging.stage(
                urls.mapInArrow(
                    _extract_longest_ngrams, "url_digest binary, grams array<bigint>"
                )
            )
            grams = grams.select("url_digest", explode("grams").alias("gram"))
            ratios = _ngram_log_ratios(
                staging.stage(grams.groupBy("gram").count()), self.counts, staging
            )
            mean = (F.sum("ratio") / count("*") / _UNITS_PER_NAT).alias(
                "likelihood_ratio"
            )
            means = stage_result(
                _skew_join_on_ngram(grams, ratios).groupBy("url_digest").agg(mean)
            )
        return lookup_join(
            df.withColumn("url_digest", digest), means, ["url_digest"], "left"
        ).drop("url_digest")


def filter_urls(
    pages: DataFrame, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Run `apply_rules` and fill in missing verdicts with a model trained on the rule-labelled URLs.

    Every row gets a `likelihood_ratio` and a `block_probability`. Rows that match no rule are blocked
    if the probability exceeds `threshold`. Null URLs are treated as empty. If no URL matches a rule, there
    is no training data and the probability is 0.5. Duplicate rows are all counted and returned.
    """
    labelled = apply_rules(pages, rules)
    model = train_url_model(labelled)
    scored = model.with_ratios(labelled)
    probability = 1 / (
        1 + exp(-model.slope * col("likelihood_ratio") - model.intercept)
    )
    verdict = coalesce("verdict", when(probability > threshold, BLOCK).otherwise(ALLOW))
    return scored.withColumns({"block_probability": probability, "verdict": verdict})


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each row's `page_id`, `url`, `host`, `path`, and matching `rule` and `verdict` (null if unmatched).

    A rule such as `example.com/en/` matches URLs with that path prefix on the host and its subdomains.
    The longest rule takes precedence, with ties broken by the longer host. A URL that is null or has
    no `://` gets an empty host and path.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pages.select(
        col("page_id").cast("bigint"),
        url.alias("url"),
        translate(
            regexp_extract(url, _URL_PARTS_PATTERN, 1), _UPPER, _UPPER.lower()
        ).alias("host"),
        regexp_extract(url, _URL_PARTS_PATTERN, 2).alias("path"),
    )

    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(slash + path)
        return when(
            is_match, struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        )

    longest_first = sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    )
    best_match = coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
    return parsed.withColumn("fit", best_match).select(*parsed.columns, "fit.*")


def train_url_model(examples: DataFrame) -> UrlModel:
    """Train on all rows with a `url` and a `verdict`, using 80% for n-gram counts and 20% for calibration.

    Rare n-grams are not pruned. If the holdout set is missing either verdict, all rows are used for calibration.
    """
    examples = examples.select("url", "verdict").dropna()
    is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    partial_counts = examples.filter(~is_holdout).mapInArrow(
        _count_ngrams, "verdict string, gram bigint, count bigint"
    )
    sums = (
        F.sum(when(col("verdict") == verdict, col("count")).otherwise(0)).alias(verdict)
        for verdict in _VERDICTS
    )
    model = UrlModel(stage_result(partial_counts.groupBy("gram").agg(*sums)))

    for sample in (examples.filter(is_holdout), examples):
        with delivery():
            ratios = model.with_ratios(sample).select(
                F.round("likelihood_ratio", 2).alias("ratio"), "verdict"
            )
            histogram = ratios.groupBy("ratio").agg(
                *(count_if(col("verdict") == verdict) for verdict in _VERDICTS)
            )
            ratio, allowed, blocked = (
                np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
            )
        if allowed.any() and blocked.any():
            break
    slope, intercept = _fit_logistic(ratio, allowed, blocked)
    return replace(model, slope=slope, intercept=intercept)


def _ngram_log_ratios(
    query_grams: DataFrame, counts: DataFrame, staging: StagingContext
) -> DataFrame:
    """Return each input `gram` and `count` with the log-`ratio` of its last byte's probabilities under the two models."""
    length_markers = (256 << 8 * order for order in range(NGRAM_ORDER + 1))
    suffixes = array(*(col("gram") % marker + marker for marker in length_markers))
    suffixes = query_grams.select(
        col("gram").alias("longest"), "count", explode(suffixes).alias("gram")
    )
    terms = staging.stage(
        _with_smoothing_counts(
            suffixes.groupBy("gram").agg(F.sum("count").alias("count")), counts
        )
    )
    by_order = sort_array(collect_list(struct("gram", *_VERDICTS))).alias("by_order")
    backoff_chains = (
        _skew_join_on_ngram(suffixes, terms).groupBy("longest", "count").agg(by_order)
    )

    def interpolate(lower_order_prob: Column, term: Column) -> Column:
        return (term["seen"] + term["followers"] * lower_order_prob) / (
            term["total"] + term["followers"]
        )

    allow_log_prob, block_log_prob = (
        log(aggregate(f"by_order.{verdict}", lit(1 / 256), interpolate))
        for verdict in _VERDICTS
    )
    ratio = rint((block_log_prob - allow_log_prob) * _UNITS_PER_NAT).cast("bigint")
    return staging.stage(
        backoff_chains.select(
            col("longest").alias("gram"), "count", ratio.alias("ratio")
        )
    )


def _with_smoothing_counts(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """Add per-verdict statistics: the n-gram count (`seen`) and its context's `total` count and distinct `followers`."""
    context = shiftright("gram", 8)
    contexts = counts.groupBy(context.alias("context")).agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in _VERDICTS),
        *(
            count_if(col(verdict) > 0).alias(f"{verdict}_followers")
            for verdict in _VERDICTS
        ),
    )
    joined = (
        grams.join(counts, "gram", "left")
        .withColumn("context", context)
        .join(contexts, "context", "left")
    )

    def build_term(verdict: str) -> Column:
        # Use at least one follower so that an unseen context leaves the lower-order estimate unchanged.
        followers = greatest(f"{verdict}_followers", lit(1)).alias("followers")
        return struct(
            col(verdict).alias("seen"),
            col(f"{verdict}_total").alias("total"),
            followers,
        )

    return joined.fillna(0).select(
        *grams.columns, *(build_term(verdict).alias(verdict) for verdict in _VERDICTS)
    )


def _skew_join_on_ngram(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join `df` to `lookup` on `gram`, broadcasting the n-grams with the highest `count` and shuffling the rest."""
    frequent = most_frequent(lookup, _BROADCAST_GRAMS).drop("count")
    remaining = df.join(broadcast(frequent.select("gram")), "gram", "left_anti")
    return df.join(broadcast(frequent), "gram").unionByName(
        lookup_join(remaining, lookup.drop("count"), ["gram"])
    )


def _extract_ngrams(urls: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each URL's byte length, including the end marker, and an iterator of packed n-grams by increasing order."""
    padded = pc.binary_join_element_wise(
        "\x02" * NGRAM_ORDER, pc.ascii_lower(urls.cast(pa.string())), "\x03", ""
    )
    data, offsets = to_byte_buffer(padded)
    lengths = np.diff(offsets) - NGRAM_ORDER
    positions = concat_ranges(offsets[:-1] + NGRAM_ORDER, lengths)

    def iter_ngrams_by_order() -> Iterator[np.ndarray]:
        grams = np.zeros(len(positions), np.int64)
        for order in range(NGRAM_ORDER + 1):
            grams |= data[positions - order].astype(np.int64) << 8 * order
            yield grams | 256 << 8 * order

    return lengths, iter_ngrams_by_order()


def _extract_longest_ngrams(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES, "url"):
        lengths, (*_, grams) = _extract_ngrams(batch["url"])
        yield pa.record_batch(
            {
                "url_digest": batch["url_digest"],
                "grams": to_list_array(grams, counts_to_offsets(lengths)),
            }
        )


def _count_ngrams(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES, "url"):
        for verdict in pc.unique(batch["verdict"]).to_pylist():
            _, by_order = _extract_ngrams(
                batch.filter(pc.field("verdict") == verdict)["url"]
            )
            for grams in by_order:
                unique_grams, counts = pc.value_counts(pa.array(grams)).flatten()
                yield pa.record_batch(
                    {
                        "verdict": pa.repeat(verdict, len(counts)),
                        "gram": unique_grams,
                        "count": counts,
                    }
                )


def _fit_logistic(
    ratio: np.ndarray, allowed: np.ndarray, blocked: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to a histogram with Newton's method. Smoothed targets keep the fit finite for separable classes."""
    targets = blocked * (blocked.sum() + 1) / (blocked.sum() + 2) + allowed / (
        allowed.sum() + 2
    )
    inputs, weights, params = (
        np.stack([ratio, np.ones_like(ratio)]),
        allowed + blocked,
        np.zeros(2),
    )

    def loss(params: np.ndarray) -> float:
        return weights @ np.logaddexp(0, params @ inputs) - targets @ (params @ inputs)

    while True:
        probability = np.exp(-np.logaddexp(0, -params @ inputs))
        hessian = (
            inputs * weights * probability * (1 - probability)
        ) @ inputs.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs @ (targets - weights * probability))
        next_params = min(
            (params + step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(next_params) >= loss(params) - 1e-9 * (1 + weights.sum()):
            return float(params[0]), float(params[1])
        params = next_params
