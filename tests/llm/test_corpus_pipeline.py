"""Tests for the corpus pipeline. The credential and low-quality texts are synthetic test data."""

import hashlib
import random

import pytest

import corpus_pipeline
from apklake.llm.plans import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)


def generate_text(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnop", k=rng.randint(2, 8))) for _ in range(n_words)
    )


BENCHMARK_QUESTION = generate_text(1000, 30)
CLEAN_TEXTS = [generate_text(seed) for seed in range(20)]
LOW_QUALITY_TEXTS = [generate_text(seed).replace(" ", "$$$ ") for seed in range(20, 30)]


@pytest.fixture
def tables(spark, tmp_path) -> str:
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(0, 30, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_applies_each_stage_and_retains_clean_documents(spark, tables):
    dirty_texts = [
        CLEAN_TEXTS[0],
        f"{CLEAN_TEXTS[1]} and more",
        f"{generate_text(40)} {BENCHMARK_QUESTION}",
        f"{generate_text(41)} password=hunter22 end",
    ]
    docs = documents(spark, [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *dirty_texts])
    docs.write.parquet(f"{tables}/documents.parquet")
    encoded_rows = collect_sorted_by_id(
        corpus_pipeline.run(spark, tables, f"{tables}/out")
    )

    stages = enumerate(corpus_pipeline.STAGES[:-1], 1)
    outputs = [
        spark.read.parquet(f"{tables}/out/{stage_number}_{name}")
        for stage_number, (name, _) in stages
    ]
    assert all(output.dtypes == docs.dtypes for output in outputs)
    ids_by_stage = [
        [row["doc_id"] for row in collect_sorted_by_id(output)] for output in outputs
    ]
    assert ids_by_stage == [
        [*range(20), *dirty_ids]
        for dirty_ids in ([30, 31, 32, 33], [32, 33], [33], [33])
    ]
    redacted_text = f"{generate_text(41)} password=[REDACTED] end"
    assert [
        (row["text"], row["n_chars"]) for row in collect_sorted_by_id(outputs[-1])
    ] == [(t, len(t)) for t in [*CLEAN_TEXTS, redacted_text]]
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in [*CLEAN_TEXTS, redacted_text]
    ]
    assert [row["decoded_sha256"] for row in encoded_rows] == digests


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tables, name, stage):
    texts = [
        *CLEAN_TEXTS,
        *LOW_QUALITY_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(50, 50_000),
    ]
    base_docs = documents(spark, texts * 2, ids=[*range(len(texts) - 1), None] * 2)
    docs = with_conflicting_columns(
        base_docs,
        "score",
        "predicted",
        "contaminated",
        "secrets",
        "changed",
        "token_ids",
    )
    result_df = stage(spark, docs, tables)
    rows = collect_sorted_by_id(result_df)
    assert {row["doc_id"] for row in rows} >= set(range(20))
    if name != "byte_bpe":
        assert result_df.dtypes == docs.dtypes
        assert_preserves_other_columns(rows)
        assert {row["text"] for row in rows} <= set(texts) and {
            row["score"] for row in rows
        } == {"mine"}
    assert collect_sorted_by_id(stage(spark, documents(spark, []), tables)) == []


def test_retains_most_sample_documents(spark, sample_dir):
    retention_rate = (
        corpus_pipeline.run(spark, sample_dir).count()
        / read_table(spark, sample_dir, "documents").count()
    )
    assert 0.7 < retention_rate < 0.85
