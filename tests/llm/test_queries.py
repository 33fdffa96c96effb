"""Test the queries on the sample tables against SQL specs, brute-force results and ground-truth labels."""

import hashlib
import re
import struct
import zlib
from collections import defaultdict

import duckdb
import pytest

from tests.llm import test_packing, test_repeated_bytes, test_secret_scan
from tests.llm.corpora import documents, split_words
from tests.support import assert_same_rows, run_sql
from twinledger.llm import queries
from twinledger.sql_specs import load_sql_spec


def table(data_dir: str, name: str, columns: str) -> list[tuple]:
    return (
        duckdb.connect()
        .read_parquet(f"{data_dir}/{name}.parquet")
        .select(columns)
        .fetchall()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.near_duplicates,
        queries.filter_interactions,
        queries.ranked_documents,
    ],
)
def test_query_matches_sql_spec(spark, sample, query):
    assert_same_rows(
        query(spark, sample).collect(),
        run_sql(sample, load_sql_spec(query.__name__)).fetchall(),
    )


def test_repeated_byte_report_matches_brute_force(spark, small_sample):
    reference = test_repeated_bytes.brute_force_repeats(
        table(small_sample, "documents", "doc_id, text"), 400
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference
    ]
    actual = queries.repeated_byte_report(spark, small_sample).collect()
    assert_same_rows((row[:5] for row in actual), expected)
    expected_details = [
        (doc_id, bool(spans), spans, kept_bytes.decode(errors="replace"))
        for doc_id, _, spans, kept_bytes in reference
    ]
    assert_same_rows(((row.doc_id, *row[5:]) for row in actual), expected_details)


def test_shared_passages_cover_every_fifty_word_duplicate(spark, sample):
    removed_by_doc = defaultdict(list)
    first_doc_by_hash = {}
    num_duplicates = 0
    for row in queries.shared_passages(spark, sample).where("NOT kept").collect():
        removed_by_doc[row.doc_id].append(row)
    for doc_id, text in sorted(table(sample, "documents", "doc_id, text")):
        words = split_words(text)
        for i in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(hash(tuple(words[i : i + 50])), doc_id)
                != doc_id
            ):
                num_duplicates += 1
                assert any(
                    row.start_word <= i <= row.end_word - 50
                    for row in removed_by_doc[doc_id]
                )
    assert num_duplicates


def test_secret_report_counts_and_digests_match_regex_reference(spark, sample):
    expected = []
    for doc_id, text in table(sample, "documents", "doc_id, text"):
        matches = test_secret_scan.by_regex(text, whole_matches=True)
        spans_str = ",".join(f"{kind}:{start}:{end}" for start, kind, end in matches)
        counts = (spans_str.count(kind) for kind in ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans_str.encode()).hexdigest())
        )
    assert_same_rows(
        (row[:5] for row in queries.secret_report(spark, sample).collect()), expected
    )


def test_secret_report_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake.
    cases = [
        ("😀 my_Token = 'abcdef'", (1, 0, 0), "assign:5:20"),
        (f"api_key:AKIA{'Z' * 16} passwd=short", (1, 1, 0), "assign:0:28,access:8:28"),
        (f"{'0' * 23}apikey={'f' * 24}", (1, 0, 2), "hex:0:24,assign:23:54,hex:30:54"),
        (None, (0, 0, 0), ""),
    ]
    documents(spark, [(n, case[0]) for n, case in enumerate(cases)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (n, *counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str)
        for n, (_, counts, spans_str) in enumerate(cases)
    ]
    assert_same_rows(
        (row[:6] for row in queries.secret_report(spark, str(tmp_path)).collect()),
        expected,
    )


def test_randomness_tests_rarely_flag_ordinary_words(spark, large_sample):
    texts = dict(table(large_sample, "documents", "doc_id, text"))
    report = (
        queries.secret_report(spark, large_sample).select("doc_id", "spans").collect()
    )
    spans = [
        (doc_id, *offsets)
        for doc_id, spans_str in report
        for offsets in re.findall(r"random:(\d+):(\d+)", spans_str)
    ]
    false_positive_ids = {
        doc_id
        for doc_id, a, b in spans
        if re.fullmatch("[A-Za-z][a-z]+", texts[doc_id][int(a) : int(b)])
    }
    assert len(false_positive_ids) <= len(texts) / 1000


def test_benchmark_leaks_reports_full_coverage_exactly_for_verbatim_matches(
    spark, sample
):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalise(text) for (text,) in table(sample, "benchmark", "text")]
    texts = {
        doc_id: normalise(text)
        for doc_id, text in table(sample, "documents", "doc_id, text")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    leaks = queries.benchmark_leaks(spark, sample).collect()
    assert {row.doc_id for row in leaks if row.coverage == 1} == verbatim_ids != set()


@pytest.mark.parametrize("query", [queries.secret_report, queries.benchmark_leaks])
def test_physical_plan_has_no_python_udfs(spark, small_sample, query):
    plan = query(spark, small_sample)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_packing_plan_matches_tokenizer_ids_with_under_one_percent_padding(
    spark, small_sample
):
    tokenizer, _ = test_packing.both_encoders()
    texts = table(small_sample, "documents", "doc_id, text")
    ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts
    }
    chunks = queries.packing_plan(spark, small_sample).collect()
    for row in chunks:
        chunk_ids = ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.length}I", *chunk_ids))
    assert (num_tokens := sum(row.length for row in chunks)) == sum(
        map(len, ids.values())
    )
    assert len({row.sequence_id for row in chunks}) <= 1.01 * num_tokens / 2048 + 1


def test_predicts_language_of_held_out_documents(spark, sample):
    languages = dict(table(sample, "documents", "doc_id, lang"))
    predictions = queries.document_languages(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    correct = [
        row.lang_pred == languages[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_quality_filter_keeps_high_quality_and_drops_most_low_quality_documents(
    spark, sample
):
    kept_by_doc = dict(
        queries.document_quality(spark, sample).select("doc_id", "kept").collect()
    )
    kept_by_label = defaultdict(list)
    for doc_id, quality, toxic in table(sample, "labels", "doc_id, quality, toxic"):
        # High-quality but toxic documents are excluded from training, so they serve as held-out positives.
        if toxic or not quality:
            kept_by_label[quality].append(kept_by_doc[doc_id])
    assert sum(kept_by_label[1]) >= 0.95 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) <= 0.5 * len(kept_by_label[0])


def test_every_page_has_verdict_consistent_with_matched_rule(spark, sample):
    verdicts = queries.url_verdicts(spark, sample).collect()
    assert len(verdicts) == len(table(sample, "pages", "page_id"))
    assert all(
        row.verdict == queries.URL_RULES.get(row.rule, row.verdict) is not None
        for row in verdicts
    )
