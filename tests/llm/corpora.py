"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc tag row key hash count label node first kept spans bytes verdict words part rank score length".split()
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang]) tuples, with extra columns to expose name collisions."""
    df = spark.createDataFrame(
        [(*row, None)[:3] for row in rows], "doc_id bigint, text string, lang string"
    )
    return with_clashing_columns(df.coalesce(partitions))


def with_clashing_columns(table: DataFrame) -> DataFrame:
    return table.withColumns(
        {
            name: lit("other")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in table.columns
        }
    )


class RandomTextGenerator:
    """Generates random text from a large vocabulary, so that texts overlap only where a test intends them to."""

    def __init__(
        self,
        seed: int,
        letters: str = "abcdefghijklmnopqrstuvwxyzé",
        vocabulary: int = 3000,
    ):
        self.draw = random.Random(seed)
        self.vocabulary = [
            "".join(self.draw.choices(letters, k=self.draw.randint(2, 11)))
            for _ in range(vocabulary)
        ]

    def words(self, count: int) -> list[str]:
        return self.draw.choices(self.vocabulary, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for i in self.draw.sample(range(len(words)), num_edits):
            words[i] = self.words(1)[0]
        return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").encode().lower().decode())


def split_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010FFFF]+", (text or "").encode().lower().decode()
    )


def shingles(words: list[str], width: int) -> set[tuple]:
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
