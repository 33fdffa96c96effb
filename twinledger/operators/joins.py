"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Keys with more rows than this are split across as many salts as needed, up to MAX_SALTS.
ROWS_PER_SALT = 2_000
MAX_SALTS = 4_096
MAX_HOT_KEYS = 100


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to an aggregated `lookup_df` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly
    from a shuffle. A side just aggregated on the join keys is not reshuffled, so the hot key would
    stay in one task. Adding the keys' hash as a join key forces that side to shuffle, and lets
    the join sort on an integer instead of on account numbers with long common prefixes.
    """
    left, right = (
        side.withColumn("key_hash", xxhash64(*keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its salt count, using a single-pass top-k sketch without shuffling rows."""
    (top_keys,) = df.selectExpr(
        f"approx_top_k(xxhash64({', '.join(keys)}), {MAX_HOT_KEYS})"
    ).first()
    return {
        key: min(count // ROWS_PER_SALT + 1, MAX_SALTS)
        for key, count in top_keys
        if count > ROWS_PER_SALT
    }


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, int],
    spread_by: str,
) -> DataFrame:
    """Run a salted inner `lookup_join` for high fan-out joins, such as when `lookup_df` has a row for every date.

    AQE detects skew from a partition's input size and would split it too late. Instead, rows with a
    hot key are salted by the `spread_by` column, and the matching lookup rows are replicated for each salt.
    """
    if not hot_keys:
        return lookup_join(df, lookup_df, keys)
    salt_counts = create_map(
        *(lit(number).cast("bigint") for entry in hot_keys.items() for number in entry)
    )
    num_salts = coalesce(salt_counts[xxhash64(*keys)], lit(1))
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), num_salts))
    replicated = lookup_df.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(salted, replicated, [*keys, "salt"]).drop("salt")
