"""A persisted n-gram inverted index for finding customers by id or name substring.

It has three tables, each hash-partitioned on its first column and sorted by that column within each file:

    postings   gram, customer_id    every n-gram of one to three characters in a lower-cased name
    grams      gram, customers      the number of names containing each n-gram
    names      customer_id, customer_name

A term of up to three characters is itself an n-gram. A longer term can only occur in names containing all its
trigrams, and the rarest few are selective enough to find candidates. Those names are then fetched and checked against
the term. A search therefore reads only a few partitions per table, and the sort order lets it skip most of their data.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from twinledger.operators.profile import matches_term
from twinledger.session import run_concurrently
from twinledger.sources.editions import VersionStore
from twinledger.sources.files import StoragePath, literal
from twinledger.sources.published import create_empty_df
from twinledger.sources.schemas import to_ddl
from twinledger.sources.scratch import stage_dataframe

MAX_NGRAM_LENGTH = 3
NGRAMS_PER_TERM = 3
MIN_BUCKETS = 16
ROWS_PER_BUCKET = 4_000_000
# Far below Parquet's default, because a row group is the minimum read unit for a lookup.
ROW_GROUP_BYTES = 4 << 20

_TABLE_SCHEMAS = {
    "postings": {"gram": "string", "customer_id": "bigint"},
    "grams": {"gram": "string", "customers": "bigint"},
    "names": {"customer_id": "bigint", "customer_name": "string"},
}


@dataclass(frozen=True)
class NameIndex:
    """One version of the index. `buckets` maps each table to its bucket count."""

    folder: StoragePath
    buckets: dict[str, int]

    @classmethod
    def open(cls, location: StoragePath) -> "NameIndex":
        """Open the current version. Raise `FileNotFoundError` if no complete version exists."""
        version = VersionStore(location).require_current()
        return cls(version.folder, version.details["buckets"])

    @classmethod
    def build(
        cls,
        customers: DataFrame,
        location: StoragePath,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> "NameIndex":
        """Index every name in full as a new version. Searches use the previous version until the build completes."""
        names = customers.select(*_TABLE_SCHEMAS["names"])
        row_count, char_count = names.agg(
            count("*"), zeroifnull(F.sum(F.length("customer_name")))
        ).first()
        sizes = {
            "names": row_count,
            "postings": char_count * MAX_NGRAM_LENGTH,
            "grams": row_count,
        }
        buckets = {
            table: max(MIN_BUCKETS, math.ceil(size / rows_per_bucket))
            for table, size in sizes.items()
        }
        with VersionStore(location).publishing(buckets=buckets) as folder:
            index = cls(folder, buckets)
            write_jobs = [
                lambda: index._write("names", names),
                lambda: index._write_grams(names),
            ]
            run_concurrently(location.spark, lambda job: job(), write_jobs)
        return index

    def search(self, terms: Sequence[str]) -> DataFrame:
        """Return one row of `term`, `customer_id` and `customer_name` per distinct term and matching customer.

        A term matches a customer's id in decimal digits, or a case-insensitive substring of their name. Terms are
        matched literally, without normalisation. Empty terms are ignored.
        """
        spark = self.folder.spark
        unique_terms = pa.array(
            [term for term in dict.fromkeys(terms) if term], pa.string()
        )
        terms_df = spark.createDataFrame(pa.table({"term": unique_terms}))
        id_candidates = terms_df.select(
            "term", col("term").try_cast("bigint").alias("customer_id")
        ).dropna()
        candidates = stage_dataframe(
            self._holders_of_rare_grams(terms_df).union(id_candidates).distinct()
        )
        matches = candidates.join(
            self._lookup("names", candidates), "customer_id"
        ).filter(matches_term(col("term")))
        return matches.select("term", "customer_id", "customer_name")

    def _holders_of_rare_grams(self, terms_df: DataFrame) -> DataFrame:
        lowercased = lower("term")
        grams = when(
            F.length(lowercased) > MAX_NGRAM_LENGTH, _runs(lowercased, MAX_NGRAM_LENGTH)
        ).otherwise(array(lowercased))
        term_grams = terms_df.select("term", explode(grams).alias("gram"))
        term_window = Window.partitionBy("term")
        ranked = term_grams.join(
            self._lookup("grams", term_grams), "gram", "left"
        ).select(
            "term",
            "gram",
            least(count("*").over(term_window), lit(NGRAMS_PER_TERM)).alias("needed"),
            bool_and(col("customers").isNotNull()).over(term_window).alias("all_occur"),
            row_number().over(term_window.orderBy("customers", "gram")).alias("rarity"),
        )
        rarest_grams = stage_dataframe(
            ranked.filter(f"all_occur AND rarity <= {NGRAMS_PER_TERM}")
        )
        match_counts = (
            self._lookup("postings", rarest_grams)
            .join(rarest_grams, "gram")
            .groupBy("term", "needed", "customer_id")
            .count()
        )
        return match_counts.filter("count >= needed").select("term", "customer_id")

    def _lookup(
        self, table: str, keys_df: DataFrame, max_pushdown_keys: int = 1000
    ) -> DataFrame:
        """Return a superset of the rows with a key in `keys_df`, reading only the partitions for those keys."""
        spark = self.folder.spark
        key = next(iter(_TABLE_SCHEMAS[table]))
        root = self.folder / table
        bucketed_keys = keys_df.select(key, self._bucket(table)).distinct()
        key_rows = bucketed_keys.take(max_pushdown_keys + 1)
        buckets = (
            key_rows
            if len(key_rows) <= max_pushdown_keys
            else bucketed_keys.select("bucket").distinct().collect()
        )
        partition_dirs = {f"bucket={row.bucket}" for row in buckets}.intersection(
            root.children()
        )
        if not partition_dirs:
            return create_empty_df(spark, _TABLE_SCHEMAS[table])
        df = self._read(table, partition_dirs)
        # For a short key list, predicate pushdown skips the row groups and pages that contain none of the keys.
        return (
            df.filter(col(key).isin([row[key] for row in key_rows]))
            if len(key_rows) <= max_pushdown_keys
            else df
        )

    def _write_grams(self, names: DataFrame) -> None:
        lowercased = names.hint("rebalance").select(
            "customer_id", lower("customer_name").alias("name")
        )
        grams = concat(
            *(_runs(col("name"), length) for length in range(1, MAX_NGRAM_LENGTH + 1))
        )
        self._write(
            "postings", lowercased.select(explode(grams).alias("gram"), "customer_id")
        )
        self._write(
            "grams",
            self._read("postings", [""])
            .groupBy("gram")
            .agg(count("*").alias("customers")),
        )

    def _write(self, table: str, df: DataFrame) -> None:
        """Write a table partitioned by bucket. Rebalancing splits buckets skewed by common n-grams across tasks."""
        rebalanced = df.select(*_TABLE_SCHEMAS[table], self._bucket(table)).hint(
            "rebalance", "bucket"
        )
        writer = rebalanced.sortWithinPartitions(
            "bucket", *_TABLE_SCHEMAS[table]
        ).write.partitionBy("bucket")
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            (self.folder / table).location
        )

    def _read(self, table: str, partition_dirs: Collection[str]) -> DataFrame:
        paths = (
            literal(f"{self.folder.location}/{table}/{partition_dir}")
            for partition_dir in sorted(partition_dirs)
        )
        return self.folder.spark.read.schema(to_ddl(_TABLE_SCHEMAS[table])).parquet(
            *paths
        )

    def _bucket(self, table: str) -> Column:
        return pmod(
            xxhash64(next(iter(_TABLE_SCHEMAS[table]))), lit(self.buckets[table])
        ).alias("bucket")


def _runs(text: Column, length: int) -> Column:
    """Extract distinct n-grams of `length` characters. A regex lookahead finds them in one pass for any text length."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1))
