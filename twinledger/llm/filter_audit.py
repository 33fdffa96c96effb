"""Audit how document filters interact: what each removes in every ordering, what only it removes, and at what cost.

Whether a document fails a filter is independent of filter order. Each document therefore gets one bitmask of failed
filters, the masks are counted, and the metrics for every ordering are sums of those counts. Counts are also additive
across runs, provided that no filter compares documents.

Only the exact-duplicate filter does. A counting Bloom filter over the text hashes rules out texts that are definitely
unique, so only the remaining candidates are shuffled and grouped by full text to find the minimum id.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    when,
    xxhash64,
)

from twinledger.llm.counting_bloom import RepeatFilter, BloomConfig, build_repeat_filter
from twinledger.llm.frames import Batches, StagingContext, to_keyed_text, stage_result

# Each predicate takes a non-null text and is true if it fails. `EXACT_DUPLICATE` marks the cross-document filter.
Filters = Mapping[str, Callable[[Column], Column] | str]

EXACT_DUPLICATE = "the same text as a document with a smaller id"
MAX_FILTERS = 7


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


def is_short(text: Column, words: int = 100) -> Column:
    return size(_split_words(text)) < words


def is_repetitive(text: Column, distinct_percent: int = 80) -> Column:
    num_distinct, num_words = (
        size(tokens).cast("bigint")
        for tokens in (array_distinct(_split_words(text)), _split_words(text))
    )
    return 100 * num_distinct < distinct_percent * num_words


def is_shouting(text: Column, capital_percent: int = 10) -> Column:
    num_uppercase = regexp_count(text, lit("[A-Z]")).cast("bigint")
    num_chars = length(text).cast("bigint")
    return 100 * num_uppercase > capital_percent * num_chars


def has_symbols(text: Column) -> Column:
    return text.rlike("[#$%&*|]")


STANDARD_FILTERS: Filters = {
    "A": is_short,
    "B": is_repetitive,
    "C": is_shouting,
    "D": has_symbols,
    "E": EXACT_DUPLICATE,
}


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Filters = STANDARD_FILTERS,
    by: str = "lang",
    sizing: BloomConfig = BloomConfig(),
) -> DataFrame:
    """Return the `order_report` for the filters over all documents, grouped by the `by` column (output as `part`).

    `labels` has `doc_id`, `quality` and `toxic` for any subset of documents; a document is good or toxic if any of its
    corresponding labels is 1. Null texts and group values are treated as empty strings. Duplicates are detected across
    groups, even if another filter removes the original. Null ids sort last. Rows with the same id and text are each
    counted but are not duplicates of each other. Very long texts are evaluated in full, using a few times their size
    in memory. Empty input returns no rows. Other columns are ignored.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"all orders can be listed for 1 to {MAX_FILTERS} filters, not for {len(filters)}"
        )
    return order_report(
        mask_counts(failure_masks(docs, filters, by, sizing), labels), list(filters)
    )


def failure_masks(
    docs: DataFrame,
    filters: Filters,
    by: str = "lang",
    sizing: BloomConfig = BloomConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `part` and `mask`, a bitmask of failed filters whose lowest bit is the first filter."""
    texts = to_keyed_text(
        docs, coalesce(col(by).cast("string"), lit("")).alias("part")
    ).withColumn("hash", _text_hash())
    predicates = {2**i: predicate for i, predicate in enumerate(filters.values())}
    failure_bits = (
        when(predicate(col("text")), bit).otherwise(0)
        for bit, predicate in predicates.items()
        if predicate != EXACT_DUPLICATE
    )
    masks = texts.select(
        "doc_id", "part", sum(failure_bits, lit(0)).alias("mask"), "doc", "hash"
    )
    if not (
        duplicate_bit := sum(
            bit for bit, predicate in predicates.items() if predicate == EXACT_DUPLICATE
        )
    ):
        return masks.drop("doc", "hash")

    with StagingContext(docs.sparkSession) as staging:
        masks = staging.stage(masks)
        bloom_filter = build_repeat_filter(masks, "hash", sizing)
        candidates = _apply_repeat_filter(
            texts.select("doc", "hash", "text"), bloom_filter, keep_cleared=False
        )
        originals = candidates.groupBy("hash", "text").agg(F.min("doc").alias("doc"))
        originals = staging.stage(
            originals.select("doc", "hash", lit(True).alias("is_original")).distinct()
        )
        flagged = _apply_repeat_filter(masks, bloom_filter, keep_cleared=True).join(
            originals, ["doc", "hash"], "left"
        )
        mask_expr = (
            f"mask + if(may_repeat AND is_original IS NULL, {duplicate_bit}, 0) AS mask"
        )
        return stage_result(flagged.selectExpr("doc_id", "part", mask_expr))


def mask_counts(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the `documents` per `part` and `mask`, and how many of them are labeled `good` and `toxic`."""
    doc_labels = labels.groupBy("doc_id").agg(
        expr("bool_or(quality = 1) AS good"), expr("bool_or(toxic = 1) AS toxic")
    )
    count_exprs = map(
        expr,
        ("count(*) AS documents", "count_if(good) AS good", "count_if(toxic) AS toxic"),
    )
    return (
        masks.join(doc_labels, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(*count_exprs)
    )


def order_report(counts: DataFrame, filter_names: Sequence[str]) -> DataFrame:
    """Return document counts per `part`, `filter_order` and 1-based `step`, including zero counts.

    `kept` counts the documents remaining after the step and `removed` those it drops, of which `good_lost` and
    `toxic_lost` have the corresponding label. `redundant` counts documents that fail the step's filter but were already
    removed, and `unique_fails` those that fail only this filter. `shapley` is the filter's removals summed over all
    orderings; divide it by the number of orderings to get the Shapley value.
    """
    bits = {name: 2**i for i, name in enumerate(filter_names)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": bits[name],
            "earlier": sum(map(bits.get, order[:i])),
        }
        for order in permutations(filter_names)
        for i, name in enumerate(order)
    ]
    step_array = from_json(
        lit(json.dumps(steps)),
        "array<struct<filter_order string, step int, own int, earlier int>>",
    )
    fails_step = expr("(mask & own) > 0")
    passed_earlier = expr("(mask & earlier) = 0")

    def sum_if(condition: Column, value_expr: str = "documents") -> Column:
        return F.sum(when(condition, expr(value_expr)).otherwise(0))

    return (
        counts.select("*", inline(step_array))
        .groupBy("part", "filter_order", "step")
        .agg(
            sum_if(passed_earlier & ~fails_step).alias("kept"),
            sum_if(passed_earlier & fails_step).alias("removed"),
            sum_if(~passed_earlier & fails_step).alias("redundant"),
            sum_if(col("mask") == col("own")).alias("unique_fails"),
            sum_if(passed_earlier & fails_step, "good").alias("good_lost"),
            sum_if(passed_earlier & fails_step, "toxic").alias("toxic_lost"),
            # Among the filters that a document fails, each comes first in the same number of orderings.
            sum_if(
                fails_step,
                f"documents * ({math.factorial(len(filter_names))} div bit_count(mask))",
            ).alias("shapley"),
        )
    )


def _text_hash() -> Column:
    return xxhash64("text")


def _apply_repeat_filter(
    df: DataFrame, sieve: RepeatFilter, keep_cleared: bool
) -> DataFrame:
    """Add a `may_repeat` flag for each row's `hash`, dropping rows where it is false unless `keep_cleared` is set."""
    schema = df.withColumn("may_repeat", lit(True)).schema
    return df.mapInArrow(
        partial(_flag_repeat_candidates, sieve=sieve, keep_cleared=keep_cleared), schema
    )


def _flag_repeat_candidates(
    batches: Batches, sieve: RepeatFilter, keep_cleared: bool
) -> Batches:
    for batch in batches:
        may_repeat = pa.array(sieve.may_repeat(batch["hash"].to_numpy()))
        flagged = batch.append_column("may_repeat", may_repeat)
        yield flagged if keep_cleared else flagged.filter(may_repeat)
