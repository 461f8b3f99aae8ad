import random
import re
from collections import Counter

import pytest

from apklake.llm import plans
from apklake.llm.quality_rules import (
    BoilerplateThresholds,
    apply_quality_rules,
    compute_text_metrics,
    remove_frequent_lines,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    documents,
    uses_python_udf,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support.results import table

FOOTER = "Copyright 2024, all of us. Page 7"


def reference_quality_metrics(text: str | None) -> dict:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def prose(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n_words))


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "é", "<#>", " ", " ", " ", "\n", "\r\n", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a a a",
        *("".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(60)),
    ]
    half_repeated = f"{prose(1, 15)} {prose(2, 30)} {prose(1, 15)}"
    for row in collect_sorted_by_id(
        compute_text_metrics(
            documents(spark, [*texts, half_repeated, prose(3, 100_000) * 2])
        )
    ):
        assert reference_quality_metrics(row["text"]).items() <= row.items()


@pytest.mark.parametrize("is_huge", [False, True])
def test_removes_lines_only_from_hosts_where_they_are_frequent(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("nothing_is_small")
    footer_variants = [
        FOOTER,
        FOOTER.upper(),
        "copyright 1999 - all of us - page 12\r",
        FOOTER,
    ]
    texts_with_footer = [
        f"{prose(seed)}\n\n{footer}\n---\n{footer}"
        for seed, footer in enumerate(footer_variants)
    ]
    texts = [
        *texts_with_footer,
        f"too short\n{FOOTER}",
        *texts_with_footer,
        *texts_with_footer[:3],
        *[texts_with_footer[0]] * 9,
    ]
    hosts = ["a"] * 5 + [None] * 4 + ["at the limit"] * 3 + ["copies"] * 9
    rows = collect_sorted_by_id(
        remove_frequent_lines(
            documents(spark, texts, source=hosts),
            limits=BoilerplateThresholds(max_documents=3),
        )
    )
    assert [row["n_removed_lines"] for row in rows] == [2] * 4 + [1] + [2] * 4 + [
        0
    ] * 12
    assert [row["doc_id"] for row in rows if row["depleted"]] == [4]
    assert (rows[0]["clean_text"], rows[0]["n_removed_words"]) == (
        f"{prose(0)}\n\n---",
        14,
    )
    assert all(row["clean_text"] == row["text"] for row in rows[9:])


def test_removes_frequent_lines_regardless_of_relative_frequency(spark):
    texts = [
        f"{prose(seed)}\n{FOOTER if seed < 6 else 'another line'}" for seed in range(20)
    ]
    rows = collect_sorted_by_id(remove_frequent_lines(documents(spark, texts)))
    assert [(row["n_removed_lines"], row["clean_text"]) for row in rows] == [
        (1, prose(seed)) for seed in range(20)
    ]


@pytest.mark.parametrize("is_huge", [False, True])
def test_frequency_threshold_is_independent_of_host_size(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("nothing_is_small")
    above_threshold = [
        f"{prose(5000, 100)}\n{prose(seed, 10)}\n{FOOTER}" for seed in range(6)
    ]
    at_threshold = [
        f"{prose(5001)}\n{prose(seed, 200)}\n{prose(5001)}" for seed in range(6, 11)
    ]
    texts = [*above_threshold, *at_threshold, *map(prose, range(11, 2000))]
    rows = collect_sorted_by_id(
        apply_quality_rules(documents(spark, texts, source=["large"] * len(texts)))
    )
    for seed, row in enumerate(rows[:6]):
        assert (row["clean_text"], row["n_removed_lines"], row["kept"]) == (
            prose(seed, 10),
            2,
            False,
        )
    assert [(row["clean_text"], row["kept"]) for row in rows[6:]] == [
        (text, True) for text in texts[6:]
    ]


def test_rejects_documents_that_are_mostly_boilerplate(spark):
    texts = [
        f"{prose(seed, 25 if seed else 200)}\n{prose(99, 100)}" for seed in range(7)
    ]
    rows = collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    assert [(row["base_failed"], row["kept"]) for row in rows] == [(False, True)] + [
        (False, False)
    ] * 6


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 7, ids=[None, *range(1, len(EDGE_CASE_TEXTS))] * 7
    )
    rows = collect_sorted_by_id(
        apply_quality_rules(with_conflicting_columns(docs, "kept", "N_WORDS", "lines"))
    )
    assert len(rows) == 7 * len(EDGE_CASE_TEXTS)
    assert all(
        row["clean_text"] == row["text"] and not row["kept"] and not row["depleted"]
        for row in rows
    )
    assert_preserves_other_columns(rows)
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_sample_report_matches_reference(spark, sample_dir):
    report_df = plans.quality_rules(spark, sample_dir)
    assert not uses_python_udf(report_df)
    rows = collect_sorted_by_id(report_df)
    for row, doc in zip(rows, table(sample_dir, "documents"), strict=True):
        assert reference_quality_metrics(doc["text"]).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])
    assert any(row["n_removed_lines"] for row in rows)
    assert sum(row["kept"] for row in rows) >= 0.99 * sum(
        not row["base_failed"] for row in rows
    )
