"""Tests for classifier performance on held-out data, leakage and invariance, and cluster geometry."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, sha2, when

from apklake.learning import classifiers
from apklake.learning.token_classifier import (
    positive_class_probability,
    train_and_score,
)
from apklake.operators.releases import LatestCorpus
from apklake.plans import learning as plans
from apklake.plans.inputs import compile_primary_rules
from apklake.sources.tables import TableReader
from tests.support.build import (
    make_invoke_instruction,
    constant,
    make_release_rows,
    sha256,
    make_smali_class,
    make_tracker_rows,
    write_tables,
)
from tests.support.results import assert_same_rows, read_json_lines, query_rows


def roc_area(labels: list[bool], scores: list[float]) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def expected_splits(data_dir: str, label_col: str) -> list[tuple]:
    labels = query_rows(
        data_dir,
        f"SELECT app_id, {label_col} FROM latest LEFT JOIN current_listings USING (app_id)",
    )
    return [
        (
            app_id,
            (
                "unlabelled"
                if label is None
                else "test" if sha256(app_id) < "4" else "train"
            ),
            label,
        )
        for app_id, label in labels
    ]


def test_genre_classifier_beats_majority_class_baseline(
    spark, large_sample_dir, tmp_path
):
    rows = plans.genre_classifier(spark, large_sample_dir, str(tmp_path)).collect()
    assert_same_rows(
        [row[:3] for row in rows], expected_splits(large_sample_dir, "genre")
    )
    train_genre_counts = Counter(
        row.actual_genre for row in rows if row.fold == "train"
    )
    assert all(
        row.predicted_genre in train_genre_counts and 0 <= row.confidence <= 1
        for row in rows
    )
    test_rows = [row for row in rows if row.fold == "test"]
    accuracy = np.mean([row.actual_genre == row.predicted_genre for row in test_rows])
    assert (
        accuracy
        >= np.mean(
            [
                row.actual_genre == max(train_genre_counts, key=train_genre_counts.get)
                for row in test_rows
            ]
        )
        + 0.25
    )
    assert read_json_lines(tmp_path / "quality") == [
        {"tested": len(test_rows), "accuracy": pytest.approx(accuracy)}
    ]


def test_ad_support_classifier_meets_auc_threshold(spark, large_sample_dir, tmp_path):
    rows = plans.ad_support_classifier(spark, large_sample_dir, str(tmp_path)).collect()
    assert_same_rows(
        [row[:3] for row in rows], expected_splits(large_sample_dir, "ad_supported")
    )
    assert all(
        row.suspect == (row.declared is False and row.ad_probability >= 0.8)
        for row in rows
    )
    auc = roc_area(
        *zip(
            *((row.declared, row.ad_probability) for row in rows if row.fold == "test")
        )
    )
    assert auc >= 0.8
    assert read_json_lines(tmp_path / "quality")[0]["roc_area"] == pytest.approx(
        auc, abs=0.005
    )


def test_tracker_code_classifier_meets_auc_threshold(spark, sample_dir):
    rows = plans.tracker_code_classifier(spark, sample_dir).collect()
    expected_sql = """
        SELECT file_sha256, count(DISTINCT app_id),
               file_sha256 IN (SELECT file_sha256 FROM class_hits WHERE source = 'main'),
               if(file_sha256 < '4', 'test', 'train')
        FROM smali GROUP BY file_sha256"""
    assert_same_rows([row[:4] for row in rows], query_rows(sample_dir, expected_sql))
    assert (
        roc_area(*zip(*((row.listed, row.score) for row in rows if row.fold == "test")))
        >= 0.85
    )


def test_score_is_invariant_to_class_renaming(spark, tmp_path):
    def make_class_file(class_name: str, literal: str) -> dict:
        return make_smali_class(
            class_name,
            constant(literal),
            make_invoke_instruction(f"{class_name}$1"),
            make_invoke_instruction("java.net.URL", "openConnection"),
        )

    original = make_class_file("com.ads.Spy", "device")
    renamed = make_class_file("a.b", "device")
    files = {"/smali/Null.smali": None, **original, **renamed}
    for i in range(12):
        files |= make_class_file(f"com.ads.C{i}", "device") | make_class_file(
            f"com.app.C{i}", "recipe"
        )
    trackers = make_tracker_rows(("Ads", [], ["com.ads."]))
    data_dir = write_tables(
        tmp_path, corpus_files=make_release_rows("com.app", 1, files), trackers=trackers
    )
    scores = {
        row.file_sha256: row.score
        for row in plans.tracker_code_classifier(spark, data_dir).collect()
    }
    assert scores[sha256(*renamed.values())] == scores[sha256(*original.values())]
    train_files = {
        path: text for path, text in files.items() if text and sha256(text) >= "4"
    }
    matching_train_labels = [
        "/ads/" in path for path, text in train_files.items() if "device" in text
    ]
    assert scores[sha256(*renamed.values())] == pytest.approx(
        np.mean(matching_train_labels), abs=0.01
    )
    assert 0 <= scores[sha256("")] <= 1


def test_held_out_labels_and_duplicate_rows_do_not_affect_predictions(
    spark, sample_dir, tmp_path
):
    tables = TableReader(spark, sample_dir)

    def predict(corpus_df, snapshots_df, model_name: str) -> list:
        model_path = str(tmp_path / model_name)
        result = classifiers.classify_genres(
            LatestCorpus(corpus_df),
            compile_primary_rules(tables),
            snapshots_df,
            model_path,
        )
        return sorted(
            result.predictions.select(
                "app_id", "predicted_genre", "confidence"
            ).collect()
        )

    genre = when(sha2("app_id", 256) < "4", "leaked").otherwise(col("listing.genre"))
    relabelled_df = tables.store_records.withColumn(
        "listing", col("listing").withField("genre", genre)
    )
    before = predict(tables.corpus_files, tables.store_records, "before")
    after = predict(
        tables.corpus_files.union(tables.corpus_files),
        relabelled_df.union(relabelled_df),
        "after",
    )
    assert [tuple(row) for row in after] == [
        (*row[:2], pytest.approx(row.confidence, abs=1e-9)) for row in before
    ]


@pytest.mark.parametrize(
    ("trained", "expected"),
    [([], None), ([True], 1.0), ([False], 0.0), ([True, False], 0.5)],
)
def test_handles_empty_or_minimal_training_set(spark, tmp_path, trained, expected):
    rows = [(label, "train", []) for label in trained] + [(True, "test", ["unseen"])]
    examples_df = spark.createDataFrame(
        rows, "flag boolean, fold string, tokens array<string>"
    )
    scored_df = train_and_score(examples_df, "flag", str(tmp_path / "model")).select(
        positive_class_probability()
    )
    assert [probability for (probability,) in scored_df.collect()] == pytest.approx(
        [expected] * len(rows)
    )
