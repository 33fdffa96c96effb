"""Test the secret scanner against Python's regular expressions. All credentials are fake."""

import base64
import math
import random
import re
import statistics
import uuid
from collections import Counter
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, digits

import pytest
from pyspark.sql.functions import array, col, inline, lit

from tests.llm.corpora import documents
from twinledger.llm.secret_scan import (
    ALPHABETS,
    find_secrets,
    randomness_tests,
    redact_secrets,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def by_regex(text: str | None, whole_matches: bool = False) -> list[tuple]:
    matches = [
        (match.start(0 if whole_matches else group), order, kind, match.end(group))
        for order, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, kind, end) for start, _, kind, end in sorted(matches)]


def spans(spark, texts: list) -> list[list[tuple]]:
    secrets_df = find_secrets(documents(spark, list(enumerate(texts))))
    return [list(map(tuple, row.spans)) for row in sorted(secrets_df.collect())]


def test_pattern_spans_match_regex_code_point_offsets(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "x.y",
        *"😀é \n",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [None, "", "token=token = abcdefgh", "a" * 23, "a" * 24]
    texts += ["passwd=" + "f" * 200_000, ("b" * 30 + " é ") * 3000]
    actual = [
        [span for span in doc_spans if span[1] != "random"]
        for doc_spans in spans(spark, texts)
    ]
    assert actual == list(map(by_regex, texts))


def test_detects_random_strings_and_ignores_non_random_ones(spark):
    rng = random.Random(2)
    encodings = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        f"see {encode(rng.randbytes(30)).decode()} here"
        for encode in encodings
        for _ in range(50)
    ]
    non_random = """donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean /usr/local/share/applications
        test_random_strings_are_discovered PNEUMONOULTRAMICROSCOPIC 01234567890123456789012
        ------------------------ ABCDEFGHIJKLMNOPQRSTUVWXYZ234567 the-state-of-the-art-in-2024""".split()
    actual = spans(spark, keys + non_random)
    assert sum(
        doc_spans == [(4, "random", len(key) - 5)]
        for doc_spans, key in zip(actual, keys, strict=False)
    ) >= 0.97 * len(keys)
    assert not any(actual[len(keys) :])


def generate_fake_keys(rng: random.Random) -> dict[str, tuple[str, str]]:
    """Return a (prefix, key) pair for each key format."""

    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    return {
        "short": ("", random_string(ascii_letters + digits, 16)),
        "prefixed": ("key_", random_string("0123456789ABCDEF", 32)),
        "grouped": ("", str(uuid.UUID(bytes=rng.randbytes(16), version=4))),
        "letters": ("", random_string(ascii_lowercase, 32)),
        "in a path": (
            "https://example.com/services/incoming/",
            random_string(ascii_letters + digits, 24),
        ),
    }


def generate_identifier(rng: random.Random) -> str:
    words = "get set user account balance report request handler default value index buffer window query max".split()
    style = rng.choice(
        [
            ("", str),
            ("", str.title),
            ("_", str),
            ("_", str.upper),
            ("-", str),
            ("/", str),
        ]
    )
    return style[0].join(map(style[1], rng.sample(words, rng.randint(3, 6))))


def by_battery(text: str, rate: float = 0.05) -> list[tuple]:
    """Return the expected spans of random strings, computed one string at a time.

    Applies the three randomness tests, then the weighted Benjamini-Hochberg step-up procedure.
    """

    def p_value(value: str) -> float:
        effective_length = (
            max(len(value) - 16, 0)
            if re.fullmatch("[a-z]+|[A-Z]+", value)
            else len(value)
        )
        if (
            re.fullmatch("[0-9a-f-]+", value, re.I)
            and re.search("[0-9]", value)
            and re.search("[a-f]", value, re.I)
        ):
            value = value.replace("-", "")
        value = value.replace("-", "+").replace("_", "/")
        alphabet = next(
            alphabet for alphabet in ALPHABETS if set(value) <= set(alphabet)
        )
        n, k = len(value), len(alphabet)
        chi_squared = sum((value.count(s) - n / k) ** 2 / (n / k) for s in alphabet)
        variance = 2 / (9 * (k - 1))
        adjacent_pairs = list(
            pairwise(alphabet.index(symbol) - (k - 1) / 2 for symbol in value)
        )
        statistic = ((chi_squared / (k - 1)) ** (1 / 3) - 1 + variance) ** 2 / variance
        statistic += (
            sum((a < 0) != (b < 0) for a, b in adjacent_pairs) - (n - 1) / 2
        ) ** 2 / ((n - 1) / 4)
        statistic += (
            sum(a * b for a, b in adjacent_pairs) / statistics.pvariance(range(k))
        ) ** 2 / (n - 1)
        return (
            statistics.NormalDist(math.sqrt(effective_length + 2)).cdf(
                math.sqrt(statistic)
            )
            if statistic <= 21.1
            else 1
        )

    def weighted_p_value(value: str) -> float:
        return p_value(value) / math.log(len(value))

    ranked = []
    for candidate in re.finditer("[A-Za-z0-9+/_-]{16,}", text):
        parts = (
            [*re.compile("[A-Za-z0-9]{16,}").finditer(text, *candidate.span())]
            if set("/_-") & set(candidate[0])
            else []
        )
        if parts and p_value(candidate[0]) > rate:
            ranked += [(weighted_p_value(part[0]), *part.span()) for part in parts]
        else:
            ranked.append(
                (
                    min(weighted_p_value(match[0]) for match in (candidate, *parts)),
                    *candidate.span(),
                )
            )
    ranked.sort()
    mean_weight = statistics.mean(math.log(end - start) for _, start, end in ranked)
    cutoff = max(
        (
            rank
            for rank, row in enumerate(ranked, 1)
            if row[0] * mean_weight <= rate * rank / len(ranked)
        ),
        default=0,
    )
    return sorted((start, "random", end) for _, start, end in ranked[:cutoff])


def test_detects_all_key_formats_with_prefixes_and_separators(spark):
    rng = random.Random(5)
    cases = [
        (key_format, *key)
        for _ in range(100)
        for key_format, key in generate_fake_keys(rng).items()
    ]
    actual = spans(spark, [f"{prefix}{key} ends it" for _, prefix, key in cases])
    detected = Counter()
    for (key_format, prefix, key), doc_spans in zip(cases, actual, strict=True):
        detected[key_format] += any(
            start <= len(prefix) and end == len(prefix + key)
            for start, _, end in doc_spans
        )
    assert len(detected) == 5 and min(detected.values()) >= 85, detected


def test_randomness_tests_match_reference_and_control_false_discovery_rate(spark):
    rng, texts = random.Random(6), []
    for _ in range(150):
        keys = " ".join(
            map(
                "".join,
                rng.sample(list(generate_fake_keys(rng).values()), rng.randint(0, 5)),
            )
        )
        texts.append(
            f"{keys} | {' '.join(generate_identifier(rng) for _ in range(rng.randint(4, 30)))}"
        )
    actual = spans(spark, texts)
    assert actual == list(map(by_battery, texts))
    false_positives = [
        [start > text.index("|") for start, *_ in doc_spans] or [False]
        for text, doc_spans in zip(texts, actual, strict=True)
    ]
    assert (
        sum(map(len, actual)) > 250
        and statistics.mean(map(statistics.fmean, false_positives)) <= 0.05
    )


def test_random_string_scores_are_approximately_standard_normal(spark):
    rng = random.Random(3)
    values_df = spark.createDataFrame(
        [(rng.randbytes(40).hex(),) for _ in range(600)], "value string"
    )
    for scores in zip(
        *values_df.select(inline(array(randomness_tests(col("value"))))).collect(),
        strict=True,
    ):
        assert (statistics.mean(scores), statistics.stdev(scores)) == pytest.approx(
            (0, 1), abs=0.15
        )


def test_short_keys_need_stronger_evidence_among_many_non_random_strings(spark):
    rng = random.Random(4)
    keys = " ".join(
        base64.b64encode(rng.randbytes(size)).decode()
        for size in (15, 60)
        for _ in range(20)
    )
    actual = spans(spark, [keys, keys + " averylongwrittenidentifier" * 2000])
    keys_only, with_identifiers = (
        Counter(end - start for start, _, end in doc_spans) for doc_spans in actual
    )
    assert keys_only[80] == with_identifiers[80] == 20
    assert keys_only[20] >= 17 and with_identifiers[20] <= 12


def test_redaction_masks_overlapping_spans_once_and_keeps_all_rows(spark):
    secret_row = (None, f"😀 token = 'x-{'ab' * 15}-y' and AKIA{'Z' * 16}")
    docs_df = documents(
        spark, [secret_row, secret_row, (1, None), (2, ""), (3, "nothing")]
    ).withColumn("n_chars", lit(0))
    redacted_df = redact_secrets(docs_df)
    masked = "😀 token = '[SECRET]' and [SECRET]"
    assert redacted_df.columns == docs_df.columns
    expected = [*[(masked, len(masked))] * 2, (None, None), ("", 0), ("nothing", 7)]
    assert [(row.text, row.n_chars) for row in redacted_df.collect()] == expected


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).collect() == []
