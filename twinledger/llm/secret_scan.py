"""Finding and redacting secrets with built-in functions only, row by row and without a shuffle.

Three patterns find secrets by their form. A battery of randomness tests finds those that have no
known form but do not look like anything a person would write.
"""

import math
from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_max,
    array_min,
    array_prepend,
    cbrt,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    flatten,
    get,
    greatest,
    instr,
    lit,
    log,
    log2,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from twinledger.llm.frames import bind_once, sanitize_text, replace_text

# For each kind of secret: its pattern, the group that is the secret, and that group's least length.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)
FALSE_DISCOVERY_RATE = 0.05
MIN_LENGTH = 16

# The letters from the rarest in English to the commonest. In this order written text keeps to one end of an
# alphabet, which the runs and serial tests see.
_LETTERS_BY_RARITY = "zqjxkvbywgpfmucdlhrsnioate"
_DIGITS = "0123456789"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BASE_62 = _DIGITS + _UPPER + _LETTERS_BY_RARITY
# A string is measured against the first of these that has all its symbols: decimal, hex, letters, base 32, 36, 62, 64.
ALPHABETS = (
    _DIGITS,
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _LETTERS_BY_RARITY,
    _LETTERS_BY_RARITY.upper(),
    _UPPER + "234567",
    _DIGITS + _LETTERS_BY_RARITY,
    _DIGITS + _LETTERS_BY_RARITY.upper(),
    _BASE_62,
    "+/" + _BASE_62,
)
# Each symbol of written text is taken to add at least this much to the battery's statistic. A word departs less
# from random letters than other text from its alphabet, so its first letters are taken to add nothing.
_DRIFT_PER_SYMBOL = 1.0
_FREE_LETTERS = 16
# One random string in ten thousand exceeds this: the chi-squared quantile for three degrees of freedom.
_RANDOM_LIMIT = 21.1


def find_secrets(
    docs: DataFrame,
    rate: float = FALSE_DISCOVERY_RATE,
    min_length: int = MIN_LENGTH,
    whole_matches: bool = False,
) -> DataFrame:
    """For every row: `doc_id` and its `spans`, as `secret_spans` gives them.

    A null or empty text has none, and a very long one is searched whole. Every row is judged alone, whatever its id
    and other columns, so repeated rows get the same result. An empty table gives no rows.
    """
    spans = secret_spans(sanitize_text(), rate, min_length, whole_matches)
    return docs.select(col("doc_id").cast("bigint"), spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    rate: float = FALSE_DISCOVERY_RATE,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Every row with all its columns, and one mask in place of each run of overlapping spans. Null stays null."""

    def masked(spans: Column) -> Column:
        return when(
            size(spans) > 0, _mask_spans(sanitize_text(), spans, mask)
        ).otherwise(col("text"))

    return replace_text(
        docs, bind_once(secret_spans(sanitize_text(), rate, min_length), masked)
    )


def secret_spans(
    text: Column,
    rate: float = FALSE_DISCOVERY_RATE,
    min_length: int = MIN_LENGTH,
    whole_matches: bool = False,
) -> Column:
    """The `start`, `kind` and exclusive `end` of the secrets in a text, in code points.

    They are ordered by start, then as in `KINDS`, and those of different kinds may overlap. The span
    of an assignment is its value, or with `whole_matches` everything from its keyword to the end of its value.
    Random strings are reported unless a pattern found the same secret.
    `rate` is the tolerated share of written text among one document's random strings.

    The battery tests every run of at least `min_length` base-64 symbols and, of a run that does not look random,
    the parts of that length between `/`, `_` and `-`. A lower value tests more, but few symbols tell little:
    random letters of one case need about 24 to be found as often as not.
    """

    def as_span(one: Column, order: Column, is_whole: bool = False) -> Column:
        start = one["start"] if is_whole else one["end"] - F.length(one["value"])
        return struct(
            start.alias("start"), order.alias("order"), one["end"].alias("end")
        )

    def as_random(found: Column) -> Column:
        return transform(found, lambda one: as_span(one, lit(KINDS.index(RANDOM))))

    def by_form(kind: str) -> Column:
        pattern, group, least = PATTERNS[kind]
        found = F.filter(
            _find_regex_matches(text, pattern, group),
            lambda one: F.length(one["value"]) >= least,
        )
        return transform(
            found, lambda one: one.withField("order", lit(KINDS.index(kind)))
        )

    def with_random(known: Column) -> Column:
        random = as_random(
            _benjamini_hochberg(_find_candidates(text, rate, min_length), rate)
        )
        spans = transform(known, lambda one: as_span(one, one["order"], whole_matches))
        return concat(spans, array_except(random, as_random(known)))

    def named(span: Column) -> Column:
        kind = array(*map(lit, KINDS))[span["order"]]
        return struct(
            span["start"].alias("start"), kind.alias("kind"), span["end"].alias("end")
        )

    return transform(
        sort_array(bind_once(concat(*map(by_form, PATTERNS)), with_random)), named
    )


def randomness_tests(value: Column) -> Column:
    """Three scores of a string, each about standard normal if its symbols are uniform and independent.

    `uniformity` is the chi-squared of the symbol counts over the inferred alphabet, `runs` counts the
    changes between the alphabet's lower and upper half, and `serial` is the correlation of neighbours.
    Hyphens between groups of hex digits, as in a UUID, are left out.
    """

    def with_alphabet(value: Column) -> Column:
        return bind_once(
            _detect_alphabet(value),
            lambda alphabet: _randomness_scores(value, alphabet),
        )

    is_grouped = value.rlike("^(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F-]+$")
    symbols = when(is_grouped, translate(value, "-", "")).otherwise(
        translate(value, "-_", "+/")
    )
    return bind_once(symbols, with_alphabet)


def _detect_alphabet(value: Column) -> Column:
    return coalesce(
        *(when(value.rlike(f"^[{symbols}]+$"), symbols) for symbols in ALPHABETS)
    )


def _randomness_scores(value: Column, alphabet: Column) -> Column:
    def from_symbols(symbols: Column) -> Column:
        n = size(symbols).cast("double")
        k = F.length(alphabet).cast("double")
        counts = transform(
            split(alphabet, ""), lambda symbol: n - octet_length(replace(value, symbol))
        )
        chi_squared = (
            _array_sum(transform(counts, lambda count: count * count)) * k / n - n
        )
        # The cube root of a chi-squared is nearly normal (Wilson and Hilferty).
        variance = 2 / (9 * (k - 1))
        uniformity = (cbrt(chi_squared / (k - 1)) - 1 + variance) / sqrt(variance)

        products = transform(
            F.slice(symbols, 2, size(symbols)),
            lambda symbol, before: symbol * symbols[before],
        )
        changes = size(F.filter(products, lambda product: product < 0))
        runs = (2 * changes - (n - 1)) / sqrt(n - 1)
        serial = _array_sum(products) * 12 / (k * k - 1) / sqrt(n - 1)
        return struct(
            uniformity.alias("uniformity"), runs.alias("runs"), serial.alias("serial")
        )

    centre = (F.length(alphabet) + 1) / 2
    return bind_once(
        transform(split(value, ""), lambda symbol: instr(alphabet, symbol) - centre),
        from_symbols,
    )


def _find_candidates(text: Column, rate: float, min_length: int) -> Column:
    """The tested runs. One that is not significant by itself gives way to its long parts, if it has any.

    Any other ranks with the best of its parts, so that a prefix can widen a span but never hide it.
    """

    def whole_or_parts(run: Column) -> Column:
        def choice(tested: Column) -> Column:
            is_enough = (tested[0]["p_value"] <= rate) | (size(tested) == 1)
            whole = tested[0].withField("ratio", array_min(tested["ratio"]))
            return when(is_enough, array(whole)).otherwise(
                F.slice(tested, 2, size(tested))
            )

        def in_text(part: Column) -> Column:
            ends = ((part[end] + run["start"]).alias(end) for end in ("start", "end"))
            return struct(*ends, part["value"].alias("value"))

        parts = transform(
            _find_regex_matches(run["value"], f"[A-Za-z0-9]{{{min_length},}}"), in_text
        )
        strings = when(
            run["value"].rlike("[/_-]"), array_prepend(parts, run)
        ).otherwise(array(run))
        return bind_once(transform(strings, _with_p_value), choice)

    return flatten(
        transform(
            _find_regex_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}"),
            whole_or_parts,
        )
    )


def _with_p_value(candidate: Column) -> Column:
    """A `candidate` with its `p_value`, its log length as `weight`, and first of all the `ratio` of the two.

    The squared scores add up to a statistic that stays near 3 for a random string and grows with the
    length of a written one. The p-value is the chance of so small a sum in written text of that length.
    """
    length = candidate["end"] - candidate["start"]
    is_word = candidate["value"].rlike("^([a-z]+|[A-Z]+)$")
    telling = when(is_word, greatest(length - _FREE_LETTERS, lit(0))).otherwise(length)

    def p_value(statistic: Column) -> Column:
        shortfall = sqrt(statistic) - sqrt(_DRIFT_PER_SYMBOL * telling + 2)
        return when(statistic <= _RANDOM_LIMIT, _normal_cdf(shortfall)).otherwise(1.0)

    def weighed(p: Column) -> Column:
        fields = {
            "ratio": p / log(length),
            "weight": log(length),
            "p_value": p,
            "candidate": candidate,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    scores = randomness_tests(candidate["value"])
    statistic = bind_once(
        scores, lambda z: z["uniformity"] ** 2 + z["runs"] ** 2 + z["serial"] ** 2
    )
    return bind_once(bind_once(statistic, p_value), weighed)


def _benjamini_hochberg(tested: Column, rate: float) -> Column:
    """The candidates that the weighted Benjamini-Hochberg procedure declares random."""

    def accepted(ranked: Column) -> Column:
        def last_passing(weights: Column) -> Column:
            ranks = transform(
                ranked,
                lambda one, i: when(one["ratio"] * weights <= (i + 1) * rate, i + 1),
            )
            return coalesce(array_max(ranks), lit(0))

        return F.slice(
            ranked["candidate"],
            1,
            bind_once(_array_sum(ranked["weight"]), last_passing),
        )

    return bind_once(sort_array(tested), accepted)


def _find_regex_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """`start` and `end` of each match, and the `value` of a group that ends it. Places follow from the gaps."""

    def place(value: Column, end: Column) -> Column:
        return struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def placed(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            add,
        )
        found = zip_with(matches, ends, place)
        if group:
            values = regexp_extract_all(text, lit(pattern), group)
            found = zip_with(
                found, values, lambda one, value: one.withField("value", value)
            )
        return when(size(matches) > 0, found).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), placed)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def rebuilt(parts: Column) -> Column:
        characters = parts["characters"]
        reach = parts["reach"]

        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def up_to_span(span: Column, i: Column) -> Column:
            done = coalesce(get(reach, i - 1), lit(0))
            return when(
                span["start"] >= done, concat(between(done, span["start"]), lit(mask))
            )

        rest = between(element_at(reach, -1), size(characters))
        return concat(array_join(transform(spans, up_to_span), ""), rest)

    parts = struct(
        split(text, "").alias("characters"),
        _prefix_scan(spans["end"], greatest).alias("reach"),
    )
    return bind_once(parts, rebuilt)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of a non-empty array of positive integers, in doubling strides and so in n log n."""

    def stride(so_far: Column, power: Column) -> Column:
        back = F.pow(2, power).cast("int")
        return transform(
            so_far,
            lambda value, i: combine(value, coalesce(get(so_far, i - back), lit(0))),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), ceil(log2(size(values))).cast("int")), values, stride
        )

    return bind_once(values, scan)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normal_cdf(z: Column) -> Column:
    """Formula 26.2.17 of Abramowitz and Stegun, good to seven places."""

    def at(z: Column) -> Column:
        t = 1 / (1 + 0.2316419 * F.abs(z))
        series = lit(0.0)
        for coefficient in (
            1.330274429,
            -1.821255978,
            1.781477937,
            -0.356563782,
            0.319381530,
        ):
            series = (series + coefficient) * t
        tail = exp(-z * z / 2) / math.sqrt(math.tau) * series
        return when(z < 0, tail).otherwise(1 - tail)

    return bind_once(z, at)
