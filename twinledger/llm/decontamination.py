"""Detect benchmark items in documents, even with changed numbers, names or units. Uses only Spark built-ins.

Texts are converted to templates in which those three kinds of word become typed placeholders (slots). Template
windows are then joined on their hash. A match counts only if the document fills the item's slots consistently:
wherever the item repeats a value the document must repeat one too, and vice versa.

Names are detected only by capitalization, which a copy may have changed. Each text is therefore compared in two
variants: as written, and lowercased, where no names are detected. The better match is kept.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from twinledger.llm.frames import (
    KEY_COLUMNS,
    broadcast_if_small,
    to_keyed_text,
    stage_result,
    sanitize_text,
    drop_rejected,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Words treated as units when they follow a number: length, mass, volume, time, speed, currency and others.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeters centimetres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups gallon gallons
    s second seconds min minute minutes h hour hours day days week weeks month months year years
    mph kph knots
    cent cents dollar dollars euro euros yen
    percent degree degrees
""".split()
# Words that are capitalized because they start a sentence or question, and are not treated as names.
SENTENCE_STARTERS = """
    a an the this that these those there each every all some it he she they we you his her their its our my your
    how what which who whom whose when where why is are was were do does did has have had can could would should
    if then after before while since in on at by for from to with of and but or so as now
    question problem answer find calculate compute determine solve suppose given let
""".split()

_BROADCAST_HASHES = 10_000_000
_BROADCAST_WINDOWS = 200_000
# Windows that are shorter than this, or mostly slots, match too broadly by template and must match word for word.
_MIN_INFORMATIVE_WORDS = 5

# Scripts written without spaces, where each character is treated as a word: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]"
# A lookahead on the first three letters avoids trying every number word at most positions in a text.
_NUMBER_START = "".join(
    f"[{''.join(sorted({word[i] for word in NUMBER_WORDS}))}]" for i in range(3)
)
_NUMBER_WORD = f"(?i:(?={_NUMBER_START})(?:{'|'.join(NUMBER_WORDS)}))(?!{_LETTER})"
_CAPITAL = r"\p{Lu}\p{M}*\p{Ll}"
_NAME_WORD = f"(?={_CAPITAL})(?!(?i:{'|'.join(SENTENCE_STARTERS + NUMBER_WORDS)})(?!{_LETTER})){_LETTER}++"
# Multi-word numbers and names, such as "forty-two" or "Mary Jane", count as a single word.
_WORD = "|".join(
    [
        # Fast path for the fourth alternative: non-number words that start with lowercase Latin letters.
        f"(?!{_NUMBER_WORD})[a-zß-öø-ÿ]++(?:(?=[ ,.])|{_LETTER}*+)",
        f"(?:[0-9]+(?:[.,][0-9]+)*+|{_NUMBER_WORD})(?:[ -]{_NUMBER_WORD})*+",
        f"{_NAME_WORD}(?:[ -]{_NAME_WORD})*+",
        f"{_LETTER}+",
        r"[\p{L}\p{M}]",
    ]
)
# Patterns over lowercase, newline-prefixed words: a number, and a unit that follows a number placeholder.
_NUMBER_LINE = (
    rf"\n(?:[0-9]|(?={_NUMBER_START})(?:{'|'.join(NUMBER_WORDS)})(?![^\n -]))[^\n]*+"
)
_UNIT_LINE = rf"{NUMBER}\n(?:{'|'.join(UNITS)})(?![^\n])"


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    Windows of `window` words that match at the same offset form an alignment. An alignment counts if its slot
    consistency is at least `min_consistency`, where 1 means that the item's values map one-to-one to the document's.
    These alignments must cover at least `min_words` words or a `min_coverage` fraction of the item.
    Items shorter than `min_item_words` occur by chance in any text, so they must match the entire document.
    """

    window: int = 8
    min_consistency: float = 0.8
    min_words: int = 13
    min_coverage: float = 0.6
    min_item_words: int = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) that it contains.

    Output columns: `doc_id`, `item_id`, `matched_words`, `coverage`, `slot_consistency`, and `changed_slots`,
    which is 0 for a verbatim copy.

    Matching ignores punctuation and finds copies regardless of case. Items shorter than the window must match in full.
    Null texts and texts with no words match nothing, and empty input returns no rows. Very long texts are loaded in
    full as a single array of words. Rows with the same id and text are deduplicated, and null ids are reported as
    null. Other columns are ignored.
    """
    return _detect_contamination(docs, benchmark, config).drop(*KEY_COLUMNS)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    return drop_rejected(docs, _detect_contamination(docs, benchmark, config))


def split_words(text: Column) -> Column:
    """Split text into words. Each match also consumes common trailing separators so the regex does not rescan them."""
    return regexp_extract_all(text, lit(f"({_WORD})[ ,.]*+"), 1)


def to_template(words: Column) -> Column:
    """Lowercase the words and replace numbers, the units that follow them, and names with placeholders.

    Spark interprets a lambda once per word, so lowercasing and number and unit replacement run on a single
    newline-delimited string instead. Only the words changed by that pass are then checked for names.
    """

    def mask_name(word: Column, token: Column) -> Column:
        is_name = (
            (word != token)
            & ~token.isin(NUMBER, UNIT, *SENTENCE_STARTERS)
            & word.rlike(f"^{_CAPITAL}")
        )
        return when(is_name, NAME).otherwise(token)

    lines = lower(concat_ws("\n", lit(""), words))
    lines = regexp_replace(
        regexp_replace(lines, _NUMBER_LINE, f"\n{NUMBER}"),
        _UNIT_LINE,
        f"{NUMBER}\n{UNIT}",
    )
    return zip_with(words, F.slice(split(lines, "\n"), 2, size(words)), mask_name)


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Join document windows to the benchmark item windows that have the same template."""
    item_windows = stage_result(_item_windows(benchmark, config))
    specs = sorted(item_windows.select("width", "is_whole").distinct().collect()) or [
        (config.window, False)
    ]
    spec_array = array(
        *(
            struct(lit(width).alias("width"), lit(is_whole).alias("is_whole"))
            for width, is_whole in specs
        )
    )
    texts = _with_template(to_keyed_text(docs)).select("*", inline(spec_array))
    # Prefilter on the hashes alone: they can be broadcast for a much larger benchmark, so only matches are shuffled.
    hashes = broadcast_if_small(
        item_windows.select("hash").distinct(), _BROADCAST_HASHES
    )
    matches = _explode_windows(texts, *KEY_COLUMNS, "doc_id").join(hashes, "hash")
    joined = matches.join(
        broadcast_if_small(item_windows.drop("width", "is_whole"), _BROADCAST_WINDOWS),
        "hash",
    )
    return joined.filter(
        col("is_telling")
        | (_normalize_words(array_join("values", " ")) == col("item_values"))
    )


def _detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    matches = _match_windows(docs, benchmark, config)
    slots = zip_with(
        "item_slots",
        "values",
        lambda old, new: struct(old.alias("old"), _normalize_words(new).alias("new")),
    )
    pair_keys = (*KEY_COLUMNS, "doc_id", "item_id", "item_tag")
    variant_keys = (*pair_keys, "is_lowered", "item_words")
    alignments = matches.groupBy(
        *variant_keys, (col("at") - col("item_at")).alias("shift")
    ).agg(
        _collect_union(sequence("item_at", col("item_at") + col("width") - 1)).alias(
            "covered"
        ),
        _collect_union(F.filter(slots, lambda slot: slot["old"].isNotNull())).alias(
            "slots"
        ),
    )
    distinct_values = least(
        size(array_distinct("slots.old")), size(array_distinct("slots.new"))
    )
    consistency = coalesce(try_divide(distinct_values, size("slots")), lit(1.0))
    contaminated = (
        alignments.filter(consistency >= config.min_consistency)
        .groupBy(*variant_keys)
        .agg(
            size(_collect_union(col("covered"))).alias("matched_words"),
            F.min(consistency).alias("slot_consistency"),
            F.max(
                size(F.filter("slots", lambda slot: slot["old"] != slot["new"]))
            ).alias("changed_slots"),
        )
        .withColumn("coverage", col("matched_words") / col("item_words"))
        .filter(
            (col("matched_words") >= config.min_words)
            | (col("coverage") >= config.min_coverage)
        )
    )
    best_match = F.max(
        struct("coverage", "matched_words", "slot_consistency", "changed_slots")
    ).alias("best")
    metric_cols = (
        f"best.{name}"
        for name in ("matched_words", "coverage", "slot_consistency", "changed_slots")
    )
    return (
        contaminated.groupBy(*pair_keys)
        .agg(best_match)
        .select(*KEY_COLUMNS, "doc_id", "item_id", *metric_cols)
    )


def _item_windows(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    key_cols = col("item_id").cast("bigint"), xxhash64(sanitize_text()).alias(
        "item_tag"
    )
    items = _with_template(
        benchmark.select(*key_cols, sanitize_text().alias("text"))
    ).filter("size(words) > 0")
    size_cols = {
        "item_words": size("words"),
        "width": least(size("words"), lit(config.window)),
        "is_whole": size(split(array_join("words", " "), "[ -]"))
        < config.min_item_words,
    }
    windows = _explode_windows(
        items.withColumns(size_cols), "item_id", "item_tag", "item_words", "is_whole"
    )
    slots = zip_with(
        "shape",
        "values",
        lambda token, value: when(
            token.isin(NUMBER, NAME, UNIT), _normalize_words(value)
        ),
    )
    is_informative = (col("width") >= _MIN_INFORMATIVE_WORDS) & (
        2 * size(array_compact(slots)) <= col("width")
    )
    return windows.select(
        "hash",
        "width",
        "is_whole",
        "item_id",
        "item_tag",
        "item_words",
        col("at").alias("item_at"),
        _normalize_words(array_join("values", " ")).alias("item_values"),
        slots.alias("item_slots"),
        is_informative.alias("is_telling"),
    ).distinct()


def _with_template(texts: DataFrame) -> DataFrame:
    """Explode each text into original and lowercased (`is_lowered`) variants, and add `words` and `template`."""
    variants = texts.withColumn("is_lowered", explode(lit([False, True])))
    words = split_words(expr("if(is_lowered, lower(text), text)"))
    return variants.withColumn("words", words).withColumn(
        "template", to_template(col("words"))
    )


def _explode_windows(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per `width`-word window: position (`at`), template (`shape`), template `hash` and `values`."""
    last_start = size("template") - col("width") + 1
    has_windows = (last_start == 1) | (last_start > 1) & ~col("is_whole")
    starts = texts.withColumn(
        "at", explode(when(has_windows, sequence(lit(1), last_start)))
    )
    shape, values = (
        F.slice(name, col("at"), col("width")) for name in ("template", "words")
    )
    window_cols = (
        xxhash64("is_lowered", "is_whole", shape).alias("hash"),
        shape.alias("shape"),
        values.alias("values"),
    )
    return starts.select(*passthrough_cols, "is_lowered", "width", "at", *window_cols)


def _normalize_words(words: Column) -> Column:
    return translate(lower(words), "-", " ")


def _collect_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))
