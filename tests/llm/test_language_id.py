import math
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from apklake.llm import kneser_ney, plans
from apklake.llm.kneser_ney import to_code_points, compute_cross_entropies
from apklake.llm.language_id import train_identifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support.results import table

NGRAM_ORDER = 3
TRAINING_TEXTS = [
    "The cat sat on the mat, then the rat ran.",
    "A hat is not a cat!",
    "that  is 12 that",
    "The end",
]


def char_ngrams(text: str) -> list[str]:
    padded = " " * (NGRAM_ORDER - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [
        padded[start : start + NGRAM_ORDER]
        for start in range(len(padded) - NGRAM_ORDER + 1)
    ]


def reference_probability(ngram: str, counts: Counter) -> float:
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n_singletons, n_doubletons = (
        list(counts.values()).count(frequency) for frequency in (1, 2)
    )
    discount = min(max(n_singletons / (n_singletons + 2 * n_doubletons), 0.1), 0.9)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark, sample_dir):
    return train_identifier(plans.read_table(spark, sample_dir, "documents"))


def test_model_matches_reference_kneser_ney(spark):
    (model,) = train_identifier(
        documents(spark, TRAINING_TEXTS, lang=["en"] * 4), order=NGRAM_ORDER
    ).models
    counts = Counter(ngram for text in TRAINING_TEXTS for ngram in char_ngrams(text))
    texts = ["the mat", "... Zebra, éh?", "a"]
    entropies, ngram_counts = compute_cross_entropies(texts, [model], NGRAM_ORDER)
    for text, (entropy,), n_ngrams in zip(texts, entropies, ngram_counts, strict=True):
        assert n_ngrams == len(char_ngrams(text))
        bits = -sum(
            math.log2(reference_probability(ngram, counts))
            for ngram in char_ngrams(text)
        )
        assert entropy == pytest.approx(bits / n_ngrams)


@pytest.mark.parametrize("max_grams", [1000, 30])
def test_probabilities_sum_to_one_with_and_without_pruning(spark, max_grams):
    (model,) = train_identifier(
        documents(spark, TRAINING_TEXTS, lang=["en"] * 4), NGRAM_ORDER, max_grams
    ).models
    for context in ("th", " t", "zz"):
        ngrams = np.tile(to_code_points(f"{context}?"), (sys.maxunicode + 1, 1))
        ngrams[:, -1] = np.arange(len(ngrams))
        assert model.probabilities(ngrams).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_grams, is_huge", [(150, False), (0, True)])
def test_results_are_independent_of_ngram_limit_per_task(
    spark, request, max_grams, is_huge
):
    english_texts = [
        f"{first} {second}" for first in TRAINING_TEXTS for second in TRAINING_TEXTS
    ]
    training_df = documents(
        spark,
        [*english_texts, *(text[::-1] for text in english_texts)],
        lang=["en"] * 16 + ["mirrored"] * 16,
    )
    docs = with_conflicting_columns(
        documents(spark, [*TRAINING_TEXTS, *EDGE_CASE_TEXTS, "tac eht", "tac eht"])
    )
    expected = collect_sorted_by_id(train_identifier(training_df).identify(docs))
    if is_huge:
        request.getfixturevalue("nothing_is_small")
    rows = collect_sorted_by_id(
        train_identifier(training_df, max_grams=max_grams).identify(docs)
    )
    for row, expected_row in zip(rows, expected, strict=True):
        assert row == {
            key: pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for key, value in expected_row.items()
        }


def test_scores_long_text_without_truncation(identifier, sample_dir, monkeypatch):
    monkeypatch.setattr(kneser_ney, "PIECE_CHARS", 500)
    text_by_lang = {
        doc["lang"]: doc["text"]
        for doc in table(sample_dir, "documents")
        if len(doc["text"]) > 3000
    }
    entropies, _ = compute_cross_entropies(
        [text_by_lang["de"][:500] + "0" * 1000 + text_by_lang["fr"]],
        identifier.models,
        4,
    )
    assert identifier.languages[entropies.argmin()] == "fr"


def test_unknown_languages_are_rejected(spark, identifier):
    texts = [
        "Съешь же ещё этих мягких французских булок " * 9,
        "Wjazd przy zbyt wysokiej krawędzi grzbietu " * 9,
    ]
    rows = collect_sorted_by_id(identifier.identify(documents(spark, texts)))
    assert all(
        row["rejected"] and row["lang_pred"] in identifier.languages for row in rows
    )


def test_handles_edge_case_rows(spark, identifier):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 2, ids=[None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    rows = collect_sorted_by_id(
        identifier.identify(with_conflicting_columns(docs, "score"))
    )
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert_preserves_other_columns(rows)
    for row in rows:
        assert (
            (row["lang_pred"] != "und")
            == any(map(str.isalpha, row["text"] or ""))
            == (0 < row["score"] <= 1)
        )
    assert identifier.identify(documents(spark, [])).count() == 0


def test_handles_tied_scores_and_empty_training_set(spark):
    docs = documents(
        spark,
        ["same words", "same words", None, "123", "no label"],
        lang=["b", "a", "c", "d", None],
    )
    tied_row = collect_sorted_by_id(
        train_identifier(with_conflicting_columns(docs)).identify(docs)
    )[0]
    assert (tied_row["lang_pred"], tied_row["score"], tied_row["rejected"]) == (
        "a",
        0.5,
        True,
    )
    assert {
        row["lang_pred"]
        for row in collect_sorted_by_id(
            train_identifier(documents(spark, [])).identify(docs)
        )
    } == {"und"}


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = plans.read_table(spark, sample_dir, "documents")
    masked_lang = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, "hidden"
    ).otherwise(col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_by_id(plans.language_id(spark, str(tmp_path)))
    ground_truth = table(sample_dir, "documents")
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0 for doc in ground_truth
    ]
    held_out = [
        (row, doc["lang"]) for row, doc in zip(rows, ground_truth) if row["held_out"]
    ]
    assert np.mean([row["lang_pred"] == lang for row, lang in held_out]) >= 0.98
    assert np.mean([row["rejected"] for row, _ in held_out]) <= 0.08
