"""Tests for benchmark decontamination, using synthetic questions."""

import random
import re
from collections import defaultdict

from pyspark.sql.functions import col

from tests.llm.corpora import RandomTextGenerator, documents, with_clashing_columns
from tests.support import rows
from twinledger.llm.decontamination import (
    NUMBER_WORDS,
    SENTENCE_STARTERS,
    UNITS,
    drop_contaminated,
    find_contamination,
    to_template,
    split_words,
)

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market, where {3} gives {4} {5} apples. "
    "how many apples does {6} carry over the {7} {8} home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Anna", "Tom", 12, "Tom", 3, "miles"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "which river flows through the capital"),
]
BENCHMARK_ITEMS += [(3, None), (4, "too short"), (5, "1 2 3 4 5 6 7 8 9")]


def benchmark(spark, items: list[tuple] = BENCHMARK_ITEMS):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def test_detects_only_copies_and_consistent_rewrites(spark):
    generator = RandomTextGenerator(1)
    snippets = {
        10: ORIGINAL_QUESTION,
        11: ORIGINAL_QUESTION.upper(),
        12: ORIGINAL_QUESTION.lower().replace(" ", " |\n"),
        13: QUESTION_TEMPLATE.format(
            "Émile", "7.5", "km", "Rosa", "Émile", "forty", "Émile", "7.5", "km"
        ),
        14: QUESTION_TEMPLATE.format(
            "Max", 7, "km", "Rosa", "Ida", 40, "Ben", 9, "feet"
        ),
        15: " ".join(ORIGINAL_QUESTION.split()[:14]),
        16: " ".join(ORIGINAL_QUESTION.split()[:9]),
        17: "which river flows through the capital",
        18: "too short",
        19: "9 8 7 6 5 4 3 2 1",
        20: "1 2 3 4 5 6 7 8 9",
    }
    docs = documents(
        spark,
        [
            (i, f"{generator.text(30)} {text} {generator.text(30)}")
            for i, text in snippets.items()
        ],
    )
    actual = rows(
        find_contamination(docs, benchmark(spark)),
        "doc_id",
        "item_id",
        "matched_words",
        "changed_slots",
    )
    verbatim = [(10, 1, 24, 0), (11, 1, 24, 0), (12, 1, 24, 0)]
    assert actual == [
        *verbatim,
        (13, 1, 24, 5),
        (15, 1, 14, 0),
        (17, 2, 6, 0),
        (20, 5, 9, 0),
    ]


def test_matches_despite_case_changes_and_multiword_values(spark):
    question = "{0} has {1} apples and gives {2} of them to {3}. How many apples does {0} have now?"
    item = question.format("Tom", 12, 5, "Anna")
    texts = [
        item.title(),
        item.replace("How", "how"),
        question.format("Tom", 30, 9, "Anna").title(),
    ]
    texts.append(question.format("Mary Jane", "forty-two", "twenty-one", "John Smith"))
    result = find_contamination(
        documents(spark, list(enumerate(texts))), benchmark(spark, [(1, item)])
    )
    assert rows(result, "doc_id", "coverage", "changed_slots") == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 1, 2),
        (3, 1, 4),
    ]


def test_matches_short_items_and_scripts_without_spaces(spark):
    chinese = "小明有{}个苹果，他给了小红{}个。他还剩几个苹果？"
    items = [(1, "Who wrote Moby Dick?"), (2, chinese.format(12, 5)), (3, "Why not?")]
    texts = [
        "quiz: who wrote moby dick? nobody",
        "Who wrote Don Quixote?",
        "WHY NOT",
        "and why not ask",
    ]
    texts += [
        f"请回答{chinese.format(12, 5)}谢谢",
        chinese.format(30, 7),
        "小明有一只猫。",
    ]
    result = find_contamination(
        documents(spark, list(enumerate(texts))), benchmark(spark, items)
    )
    assert rows(result, "doc_id", "item_id", "changed_slots") == [
        (0, 1, 0),
        (2, 3, 0),
        (4, 2, 0),
        (5, 2, 2),
    ]


def test_builds_templates_without_per_word_lowercasing(spark, capsys):
    expected = {
        "": "",
        " ,.\n": "",
        "miles 3 Miles miles, 4\n5,5.0 m. mm": "miles <number> <unit> miles <number> <number> <unit> mm",
        "tense Forty-two 7\u212am oNE kilo": "tense <number> <number> <unit> <number> kilo",
        "ten milestones": "<number> milestones",
        "The Mary Jane met Émile. How iPhone NASA": "the <name> met <name> how iphone nasa",
        "caféœuf tené abc小明 ℂat ΟΔΟΣ ΣΑ": "caféœuf tené abc 小 明 ℂat οδος σα",
        "<number>\nkm $1 \\": "number km <number>",
    }
    texts = spark.createDataFrame([(text,) for text in expected], "text string")
    templates = texts.select(
        "text", to_template(split_words(col("text"))).alias("template")
    )
    assert dict(templates.collect()) == {
        text: template.split() for text, template in expected.items()
    }
    templates.explain()
    plan = capsys.readouterr().out
    assert "lower(" in plan and "lower(lambda" not in plan


def typed_words(text: str) -> list[tuple[str, str]]:
    """Return (template token, value) pairs for a text whose words are separated by a single space or a period."""
    tokens: list[tuple[str, str]] = []
    for period, word in re.findall(r"(\.?) ?(\w+)", text):
        token = word.lower()
        prev_token = tokens[-1][0] if tokens else None
        if word.isdigit() or token in NUMBER_WORDS:
            token = "<number>"
        elif token in UNITS and prev_token == "<number>":
            token = "<unit>"
        elif word.istitle() and token not in SENTENCE_STARTERS:
            token = "<name>"
        if (
            token == prev_token
            and token in ("<number>", "<name>")
            and not period
            and not word.isdigit()
        ):
            word = f"{tokens.pop()[1]} {word}"
        tokens.append((token, word.lower()))
    return tokens


def brute_force_match(text: str, item: str) -> tuple | None:
    """Compare every item window with every text window and return the best match's metrics, or None."""
    matches = []
    for doc_words, item_words in (
        [*map(typed_words, pair)]
        for pair in ((text, item), (text.lower(), item.lower()))
    ):
        width = min(8, len(item_words))
        covered = defaultdict(set)
        for item_start in range(len(item_words) - width + 1):
            item_template, item_values = zip(
                *item_words[item_start : item_start + width], strict=True
            )
            is_distinctive = (
                width >= 5
                and 2 * sum(token[0] == "<" for token in item_template) <= width
            )
            for doc_start in range(len(doc_words) - width + 1):
                doc_template, doc_values = zip(
                    *doc_words[doc_start : doc_start + width], strict=True
                )
                if doc_template == item_template and (
                    is_distinctive or doc_values == item_values
                ):
                    covered[doc_start - item_start] |= {
                        *range(item_start, item_start + width)
                    }
        alignments = []
        for shift, positions in covered.items():
            slots = {
                (item_words[i][1], doc_words[i + shift][1])
                for i in positions
                if item_words[i][0][0] == "<"
            }
            consistency = (
                min(len({slot[side] for slot in slots}) for side in (0, 1)) / len(slots)
                if slots
                else 1
            )
            if consistency >= 0.8:
                alignments.append(
                    (positions, consistency, sum(old != new for old, new in slots))
                )
        if alignments:
            positions, consistencies, changes = zip(*alignments, strict=True)
            if (matched_words := len(set().union(*positions))) >= min(
                13, 0.6 * len(item_words)
            ):
                matches.append(
                    (
                        matched_words / len(item_words),
                        matched_words,
                        min(consistencies),
                        max(changes),
                    )
                )
    return max(matches, default=None)


def test_random_rewrites_match_brute_force(spark):
    rng, groups = random.Random(1), [
        ["Ann", "Bob", "Cyd"],
        ["3", "40", "ten", "two"],
        ["km", "cups"],
        ["How", "the"],
    ]
    groups += [[word] for word in "gives takes apples runs near. far left".split()]

    def rewrite(words: list[str]) -> str:
        swaps = {
            old: new
            for group in groups
            for old, new in zip(group, rng.sample(group, len(group)), strict=True)
        }
        swaps, noise_rate = rng.choice([swaps, swaps, {}]), rng.choice([0, 0.05, 0.3])
        group_of = {word: group for group in groups for word in group}
        words = [
            (
                rng.choice(group_of[word])
                if rng.random() < noise_rate
                else swaps.get(word, word)
            )
            for word in words
        ]
        return rng.choice([str, str, str.upper])(
            " ".join(["far", *words[rng.choice([0, 0, 6]) :], "left"])
        )

    items = [
        [rng.choice(rng.choice(groups)) for _ in range(size)]
        for size in (6, 9, 12, 20, 20, 30, 30, 45)
    ]
    texts, items = [rewrite(item) for item in items * 20], [
        " ".join(item) for item in items
    ]
    compared = (
        (i, j, brute_force_match(text, item))
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
    )
    expected = [
        (doc_id, item_id, *metrics) for doc_id, item_id, metrics in compared if metrics
    ]
    result = find_contamination(
        documents(spark, list(enumerate(texts))),
        benchmark(spark, list(enumerate(items))),
    )
    metric_columns = ("coverage", "matched_words", "slot_consistency", "changed_slots")
    assert rows(result, "doc_id", "item_id", *metric_columns) == expected and 50 < len(
        expected
    ) < len(texts)


def test_reports_edge_case_rows_once_and_keeps_clean_rows(spark):
    long_text = (
        f"{RandomTextGenerator(2).text(50_000)} {'1,' * 20_000} {ORIGINAL_QUESTION}"
    )
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            *[(3, "clean"), (3, ORIGINAL_QUESTION)] * 2,
            (None, long_text),
        ],
    )
    assert sorted(
        (row.doc_id for row in find_contamination(docs, benchmark(spark)).collect()),
        key=str,
    ) == [3, None]
    clean_df = drop_contaminated(docs, benchmark(spark))
    assert clean_df.columns == docs.columns
    assert sorted((row.doc_id, row.text) for row in clean_df.collect()) == [
        (1, None),
        (2, ""),
        (3, "clean"),
        (3, "clean"),
    ]


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )
