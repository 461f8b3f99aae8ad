import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from apklake.llm import plans
from apklake.llm.quality_ranking import (
    fit_ranker,
    build_preference_pairs,
    train_classifier,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support.results import table

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed: int, corruption_rate: float) -> str:
    """Generate synthetic text, deliberately corrupted by appending symbols to the given fraction of its words."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(200)]
    return " ".join(
        word + "###" * (index < corruption_rate * len(words))
        for index, word in enumerate(words)
    )


def test_ranker_learns_total_order_from_adjacent_preferences(spark):
    docs = documents(
        spark,
        [generate_corrupted_text(doc_id, doc_id // 10 / 10) for doc_id in range(100)],
    )
    preferences = [(doc_id, doc_id + 10) for doc_id in range(90)] + [
        (1, 1000),
        (None, 2),
    ]
    ranker = fit_ranker(
        docs, spark.createDataFrame(preferences, "winner long, loser long")
    )
    held_out_docs = documents(
        spark, [generate_corrupted_text(1000 + step, step / 5) for step in range(5)]
    )
    strengths = [
        row["strength"]
        for row in collect_sorted_by_id(
            held_out_docs.withColumn("strength", ranker.strength())
        )
    ]
    assert strengths == sorted(strengths, reverse=True)


def test_preference_pairs_respect_max_rows(spark):
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 10 > 0)) for doc_id in range(1000)], LABELS_SCHEMA
    )
    pairs = build_preference_pairs(labels, max_rows=100, rivals=3).collect()
    assert (
        len(set(pairs)) == 150
        and len({doc_id for pair in pairs for doc_id in pair}) == 100
    )
    assert all(winner % 10 and not loser % 10 for winner, loser in pairs)


def test_explicit_quantile_is_computed_over_all_documents(spark, sample_dir):
    docs, labels = (
        plans.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    classifier = train_classifier(docs, labels, quantile=0.4)
    rejection_rate = 1 - np.mean(
        [row["predicted"] for row in collect_sorted_by_id(classifier.classify(docs))]
    )
    assert (
        rejection_rate == pytest.approx(classifier.quantile)
        and 0.39 <= rejection_rate <= 0.4
    )


def test_handles_edge_case_rows(spark):
    texts = [generate_corrupted_text(doc_id, doc_id % 2) for doc_id in range(20)] + [
        *EDGE_CASE_TEXTS,
        generate_corrupted_text(50, 1) * 2000,
    ]
    docs = documents(spark, texts * 2, ids=[*range(len(texts) - 1), None] * 2)
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(20)] * 2 + [
        (0, 0),
        (21, None),
        (None, 1),
        (999, 0),
    ]
    classifier = train_classifier(
        with_conflicting_columns(docs, "quality"),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    rows = collect_sorted_by_id(
        classifier.classify(with_conflicting_columns(docs, "score"))
    )
    assert [row["predicted"] for row in rows[:40] + rows[-2:]] == [1, 1, 0, 0] * 10 + [
        0,
        0,
    ]
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert rows[::2] == rows[1::2]
    assert_preserves_other_columns(rows)


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], [(0, 1)]), (["a", "b"], []), (["a", "b"], [(0, 0), (1, 0)])],
)
def test_accepts_all_documents_when_a_label_class_is_missing(spark, texts, labels):
    docs = documents(spark, texts)
    rows = collect_sorted_by_id(
        train_classifier(docs, spark.createDataFrame(labels, LABELS_SCHEMA)).classify(
            docs
        )
    )
    assert [(row["score"], row["predicted"]) for row in rows] == [(0.5, 1)] * len(texts)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    flipped_quality = when(
        crc32(col("doc_id").cast("string")) % 3 == 1, 1 - col("quality")
    ).otherwise(col("quality"))
    labels = plans.read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rows = collect_sorted_by_id(plans.quality_scores(spark, str(tmp_path)))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert rows == collect_sorted_by_id(plans.quality_scores(spark, sample_dir))
    for quality in (0, 1):
        class_rows = [
            rows[label["doc_id"]]
            for label in table(sample_dir, "labels")
            if label["quality"] == quality
        ]
        assert (
            np.mean(
                [row["predicted"] == quality for row in class_rows if row["held_out"]]
            )
            >= 0.9
        )
