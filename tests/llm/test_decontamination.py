import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from apklake.llm import plans
from apklake.llm.decontamination import find_contamination
from apklake.llm.wu_manber import WuManber, build_searchers_by_length
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    documents,
    split_ascii_words,
    run_sql,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows

BENCHMARK_SCHEMA = "item_id long, text string"
WORD_STRATEGY = st.sampled_from([b"a", b"b", b"c"])


def reference_contamination_search(
    text: str | None, items: list[tuple], ngram_size: int
) -> dict:
    words = split_ascii_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_ascii_words(item_text)) for item_id, item_text in items
    ):
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            item_ids.add(item_id)
    sorted_ids = sorted(map(str, item_ids - {None}))
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": sorted_ids,
        "contaminated": bool(hit_positions),
    }


@given(
    st.sets(st.lists(WORD_STRATEGY, min_size=1, max_size=10).map(tuple), min_size=1),
    st.lists(WORD_STRATEGY, max_size=20),
    st.data(),
)
def test_wu_manber_finds_all_occurrences(patterns, noise, data):
    injected_pattern = data.draw(st.sampled_from(sorted(patterns)))
    words = (*injected_pattern, *noise, *injected_pattern, *injected_pattern[1:])
    expected = [
        (start, pattern)
        for start in range(len(words))
        for pattern in patterns
        if words[start : start + len(pattern)] == pattern
    ]
    for searchers in ([WuManber(list(patterns))], build_searchers_by_length(patterns)):
        assert sorted(
            match for searcher in searchers for match in searcher.occurrences(words)
        ) == sorted(expected)


@pytest.mark.parametrize("windows_per_pass", [10_000, 20])
def test_single_and_multi_pass_search_match_reference(spark, windows_per_pass):
    rng = random.Random(1)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "É", "é1"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(3, 12))) for item_id in range(14)]
    items += [
        items[0],
        (2, "ONE"),
        (None, "zwei wÖrter"),
        (20, None),
        (21, "?!"),
        (22, "Kelvin"),
        (23, "kelvin"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randrange(80)) for _ in range(50)),
        "x " * 30_000 + items[5][1],
    ]
    docs = documents(
        spark, texts * 2, ids=[None, None, *(i // 2 for i in range(len(texts) - 2))] * 2
    )
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, BENCHMARK_SCHEMA), "window"
    )
    rows = collect_sorted_by_id(
        find_contamination(
            with_conflicting_columns(docs, "n_hit"), benchmark, 5, windows_per_pass
        )
    )
    assert len(rows) == 2 * len(texts)
    assert_preserves_other_columns(rows)
    for row in rows:
        assert (
            reference_contamination_search(row["text"], items, 5).items() <= row.items()
        )


def test_handles_empty_tables(spark):
    empty_benchmark = spark.createDataFrame([], BENCHMARK_SCHEMA)
    benchmark = spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
    (row,) = collect_sorted_by_id(
        find_contamination(documents(spark, ["a b"]), empty_benchmark)
    )
    assert (row["n_words"], row["hit_spans"], row["contaminated"]) == (2, [], False)
    assert (
        collect_sorted_by_id(find_contamination(documents(spark, []), benchmark)) == []
    )


def test_sample_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, plans.get_reference_sql("benchmark_contamination"))
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(plans.benchmark_contamination(spark, sample_dir), expected)
