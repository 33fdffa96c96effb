"""End-to-end pipeline tests on a corpus with one case per stage. All credentials are fake."""

import pytest
from pyspark.sql.functions import expr, length

import corpus_pipeline
from tests.llm.corpora import RandomTextGenerator, documents
from tests.llm.test_packing import both_encoders, unpack_token_ids


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows: list[tuple], benchmark_items: list[tuple]) -> list:
        docs_df = documents(spark, rows).withColumn(
            "n_chars", length("text").cast("bigint")
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(
            benchmark_items, "item_id bigint, text string"
        ).write.parquet(str(tmp_path / "benchmark.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path)).collect()

    return run_pipeline


def test_applies_every_stage_and_preserves_clean_documents(run):
    gen_a = RandomTextGenerator(1, vocabulary=300)
    gen_b = RandomTextGenerator(2, vocabulary=300)
    clean = [(i, (gen_a, gen_b)[i % 2].text(150), "ab"[i % 2]) for i in range(30)]
    benchmark_item = gen_a.text(20)
    secret_prefix = gen_a.text(100)
    rows = [
        *clean,
        clean[3],
        (None, gen_a.text(100), None),
        (40, None, "a"),
        (41, "", None),
        (42, "123 456", "a"),
    ]
    rows += [
        (43, clean[0][1], "a"),
        (44, gen_a.edited(clean[0][1], 1), "a"),
        (45, f"{gen_a.text(80)} {benchmark_item}", "a"),
    ]
    rows += [(46, f"{secret_prefix} password: hunter22", "a")]

    tokenizer, _ = both_encoders()
    chunks = run(rows, [(1, benchmark_item)])
    expected = {doc_id: text for doc_id, text, _ in rows[:32]} | {
        46: f"{secret_prefix} password: [SECRET]"
    }
    assert {
        row.doc_id: tokenizer.decode(unpack_token_ids(row.ids)[:-1]) for row in chunks
    } == expected
    assert len(chunks) == len(expected)


def test_multi_megabyte_text_is_not_truncated(run):
    gen = RandomTextGenerator(1, vocabulary=300)
    long_text = gen.text(400_000)
    rows = [
        (1, f"{long_text} token=abcdefgh", "a"),
        (2, f"{long_text} and more", "a"),
        (3, gen.text(200), "a"),
    ]
    chunks = sorted(
        (row.piece, row.ids) for row in run(rows, [(1, gen.text(20))]) if row.doc_id < 3
    )
    tokenizer, _ = both_encoders()
    assert (
        tokenizer.decode(unpack_token_ids(b"".join(ids for _, ids in chunks))[:-1])
        == f"{long_text} token=[SECRET]"
    )


def test_all_stages_handle_invalid_utf8(spark, small_sample):
    # Deliberately corrupt the text with invalid UTF-8 bytes.
    docs_df = documents(spark, [(1, RandomTextGenerator(1).text(100), "a")])
    docs_df = docs_df.withColumn(
        "text", expr("concat(text, string(X'FFC3'), ' token=abcdefgh')")
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stage(spark, docs_df, small_sample)
    tokenizer, _ = both_encoders()
    assert tokenizer.decode(unpack_token_ids(docs_df.first().ids)[:-1]).endswith(
        "\ufffd\ufffd token=[SECRET]"
    )


def test_empty_input(run):
    assert run([], []) == []
