import random
import textwrap
from fractions import Fraction
from itertools import pairwise

import pytest

from apklake.llm import plans
from apklake.llm.license_scan import match_templates, scan_licenses
from apklake.llm.license_templates import PHRASES, TEMPLATES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    documents,
    split_ascii_words,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, table


def reference_phrase_stats(text: str | None) -> dict:
    words = split_ascii_words(text)
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in PHRASES
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": matches[0][0] if matches else None,
        "last_word": matches[-1][0] if matches else None,
        "base_labels": sorted({label for _, label in matches}),
    }


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_candidate_filters_keep_all_matching_block_template_pairs(spark, threshold):
    rng = random.Random(1)
    templates = [
        (f"t{size}", " ".join(rng.choices("abcde", k=size)))
        for size in (2, 3, 4, 6, 6, 9, 11)
    ]
    texts = [
        " ".join(rng.choices("abcdef", weights=[5, 4, 3, 2, 1, 1], k=rng.randrange(70)))
        for _ in range(80)
    ]
    expected, stride = [], 10
    for doc_id, text in enumerate(texts):
        bigrams = list(pairwise(text.split()))
        for start in range(0, max(len(bigrams) - stride, 1), stride):
            for template_id, (_, template_text) in enumerate(templates):
                template_bigrams = set(pairwise(template_text.split()))
                containment = Fraction(
                    len(template_bigrams & set(bigrams[start : start + 2 * stride])),
                    len(template_bigrams),
                )
                if containment >= Fraction(str(threshold)):
                    expected.append((doc_id, start, template_id, float(containment)))
    matches_df = match_templates(documents(spark, texts), templates, threshold)
    assert len(expected) > 50
    assert_same_rows(
        matches_df.select("key.doc_id", "start", "template", "containment"), expected
    )


def test_detects_every_template_regardless_of_wrapping_and_offset(spark):
    notices = [
        textwrap.fill(text.upper(), 30, subsequent_indent=" * ")
        for _, text in TEMPLATES
    ]
    texts = [
        f"{'filler ' * 13 * i}{notice} {'more ' * 100}"
        for i, notice in enumerate(notices)
    ]
    for row, (label, _) in zip(
        collect_sorted_by_id(scan_licenses(documents(spark, texts))),
        TEMPLATES,
        strict=True,
    ):
        assert label in row["labels"] and row["score"] == 1


def test_matches_reworded_notice_and_ignores_near_miss(spark):
    reworded = (
        "Redistribution and use in source and binary forms, with or without changes, are permitted provided that the "
        "following conditions are met"
    )
    rows = collect_sorted_by_id(
        scan_licenses(
            documents(
                spark,
                [reworded, "Released under the Zlib License. Rights: all reserved."],
            )
        )
    )
    assert [(row["labels"], row["score"]) for row in rows] == [
        (["bsd"], 0.9),
        ([], 0.0),
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_handles_edge_case_rows(spark):
    phrases = [
        "MIT-license; mit\nLICENSE apache license",
        "general public",
        "submit license émit license mit licenses",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *phrases,
        "word " * 200_000 + "General Public License. All rights reserved",
    ]
    docs = documents(spark, texts * 2, ids=[None] * len(texts) + [7] * len(texts))
    rows = collect_sorted_by_id(
        scan_licenses(with_conflicting_columns(docs.union(docs), "labels", "tokens"))
    )
    assert len(rows) == 4 * len(texts)
    assert_preserves_other_columns(rows)
    for row in rows:
        assert reference_phrase_stats(row["text"]).items() <= row.items()
        assert (
            row["labels"]
            == ["all-rights-reserved"] * (row["text"] == texts[-1]) + row["base_labels"]
        )
    assert scan_licenses(documents(spark, [])).count() == 0


def test_sample_report_matches_reference(spark, sample_dir):
    for row, doc in zip(
        collect_sorted_by_id(plans.license_scan(spark, sample_dir)),
        table(sample_dir, "documents"),
        strict=True,
    ):
        expected_stats, normalized_text = reference_phrase_stats(doc["text"]), " ".join(
            split_ascii_words(doc["text"])
        )
        assert (
            expected_stats | {"base_labels": ",".join(expected_stats["base_labels"])}
        ).items() <= row.items()
        template_labels = [
            label
            for label in ("all-rights-reserved", "cc-by-nc")
            if label.replace("-", " ") in normalized_text
        ]
        assert row["labels"] == ",".join(
            sorted(expected_stats["base_labels"] + template_labels)
        )
