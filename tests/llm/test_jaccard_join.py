import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from apklake.llm import candidate_groups, plans
from apklake.llm.divide_skip import OverlapIndex, divide_skip
from apklake.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    documents,
    run_sql,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows


def brute_force_jaccard_join(
    ids: list, texts: list, width: int, threshold: Fraction
) -> list[tuple]:
    word_lists = [split_on_whitespace(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in word_lists
    ]
    components = [{row} for row in range(len(ids))]
    link_counts = Counter()
    for a, b in combinations(range(len(ids)), 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold * len(shingle_sets[a] | shingle_sets[b]):
            link_counts.update((a, b))
            for row in (merged := components[a] | components[b]):
                components[row] = merged
    component_ids = [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
    return [
        (ids[row], len(shingle_sets[row]), component_ids[row], link_counts[row])
        for row in range(len(ids))
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choices(
            ["x", "y", f"new{rng.random()}"], k=rng.randint(0, 1)
        )
    return words


def make_near_duplicate_corpus() -> list[str]:
    """Build a near-duplicate cluster, a chain of cumulative edits, exact duplicates, and texts sharing only a passage."""
    rng = random.Random(1)
    cluster_base, chain, passage = (
        [f"{prefix}{i}" for i in range(70)] for prefix in "abc"
    )
    word_lists = [
        apply_random_edits(rng, cluster_base, rng.randint(0, 4)) for _ in range(150)
    ] + [passage] * 20
    word_lists += [
        passage + [f"own{rng.random()}" for _ in range(rng.randint(1, 30))]
        for _ in range(30)
    ]
    for _ in range(40):
        word_lists.append(chain := apply_random_edits(rng, chain, 1))
    word_lists += [rng.choices("pq", k=rng.randint(1, 30)) for _ in range(60)]
    return [" ".join(words) for words in word_lists]


@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 20), min_size=1).map(sorted), st.integers(1, 4)
        )
    ),
    st.data(),
)
def test_divide_skip_matches_brute_force_count(posting_lists, data):
    min_candidate = data.draw(st.integers(0, 10))
    base_overlap = data.draw(st.integers(1, 12))
    weights = [
        sum(weight for ids, weight in posting_lists if candidate in ids)
        for candidate in range(21)
    ]
    expected = [
        candidate
        for candidate in range(min_candidate, 21)
        if weights[candidate] >= base_overlap + candidate // 8
    ]
    assert (
        list(
            divide_skip(
                posting_lists,
                min_candidate,
                lambda candidate: base_overlap + candidate // 8,
            )
        )
        == expected
    )


@pytest.mark.parametrize("n_sets", [2, 10, 80])
def test_index_finds_each_similar_pair_once_with_and_without_complemented_lists(n_sets):
    rng = random.Random(n_sets)
    threshold = Fraction(3, 5)
    shingle_sets = [
        {
            shingle
            for shingle in range(60)
            if rng.random() < (0.9 if shingle < 40 else 0.2)
        }
        for _ in range(n_sets)
    ]
    sizes = np.array([len(shingles) + rng.randint(0, 3) for shingles in shingle_sets])
    index = OverlapIndex(
        [np.array(list(shingles)) for shingles in shingle_sets],
        sizes,
        np.arange(n_sets),
        threshold,
    )
    pairs = [
        tuple(sorted((query, target)))
        for query in range(n_sets)
        for target in index.similar_to(query)
    ]
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(n_sets), 2)
    }
    assert sorted(pairs) == [
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= threshold * int(sizes[a] + sizes[b] - n)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"),
    [(4, "0.85", 10**6), (5, "0.8", 10**4), (2, "0.5", 4000)],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, block_shingles
):
    texts = make_near_duplicate_corpus()
    ids = random.Random(2).sample(range(-100, 1000), len(texts))
    result_df = find_near_duplicates(
        documents(spark, texts, ids), width, float(threshold), block_shingles
    )
    assert_same_rows(
        result_df, brute_force_jaccard_join(ids, texts, width, Fraction(threshold))
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"),
    [(5, "0.8", 10**4), (4, "0.85", 2000), (5, "0.8", 10**6)],
)
def test_deduplication_keeps_min_id_of_each_brute_force_component(
    spark, width, threshold, block_shingles
):
    texts = make_near_duplicate_corpus()
    ids = random.Random(2).sample(range(-100, 1000), len(texts))
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts, ids), width, float(threshold), block_shingles
    )
    component_ids = {
        component_id
        for _, _, component_id, _ in brute_force_jaccard_join(
            ids, texts, width, Fraction(threshold)
        )
    }
    assert [row["doc_id"] for row in collect_sorted_by_id(deduplicated_df)] == sorted(
        component_ids
    )


@pytest.fixture
def visits(monkeypatch) -> Counter:
    """Count the tiles each shingle set is replicated to within a candidate group."""
    original_search_tiles = candidate_groups.search_tiles
    tile_counts = Counter()

    def search_tiles_spy(tiles, threshold):
        tile_counts.update(tiles.select("leader", "node").collect())
        return original_search_tiles(tiles, threshold)

    monkeypatch.setattr(candidate_groups, "search_tiles", search_tiles_spy)
    return tile_counts


def test_deduplicating_large_cluster_avoids_pairwise_block_comparison(spark, visits):
    shared_text = " ".join(f"w{i}" for i in range(100))
    # Every prefix and suffix occurs in several texts, so no two texts collapse into one template family.
    docs = documents(
        spark, [f"opening{i // 60} {shared_text} ending{i % 60}" for i in range(3000)]
    )
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(
            drop_near_duplicates(docs, block_shingles=25_000)
        )
    ] == [0]
    assert len({node for _, node in visits}) == 3000 and max(visits.values()) == 2


def test_template_family_is_searched_as_one_set_and_preserves_link_counts(
    spark, visits
):
    shared_text = " ".join(f"w{i}" for i in range(100))
    docs = documents(
        spark, [shared_text, *(f"{shared_text} ending{i}" for i in range(3000))]
    )
    result_df = find_near_duplicates(docs, block_shingles=25_000)
    assert_same_rows(
        result_df.groupBy("component_id", "n_links").count(), [(0, 3000, 3001)]
    )
    assert visits.total() == 2


@pytest.mark.usefixtures("nothing_is_small")
def test_dissimilar_family_members_are_connected_only_through_external_match(spark):
    def make_template(name: str) -> str:
        return " ".join(f"{name}{i}" for i in range(44))

    def make_family(name: str, n_suffix_words: int) -> list[str]:
        suffixes = (
            " ".join(f"{name}-{variant}-{i}" for i in range(n_suffix_words))
            for variant in (0, 0, 1, 2)
        )
        return [f"{make_template(name)} {suffix}" for suffix in suffixes]

    # With 40 shared shingles, two texts are exactly at the threshold with five unique shingles each, and below it with six.
    texts = [
        *make_family("close", 5),
        *make_family("apart", 6),
        *make_family("bridged", 6),
        make_template("bridged"),
    ]
    ids = list(range(len(texts)))
    expected = brute_force_jaccard_join(ids, texts, 5, Fraction("0.8"))
    assert [component_id for _, _, component_id, _ in expected] == [
        0,
        0,
        0,
        0,
        4,
        4,
        6,
        7,
        8,
        8,
        8,
        8,
        8,
    ]
    assert_same_rows(find_near_duplicates(documents(spark, texts, ids)), expected)
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(
            drop_near_duplicates(documents(spark, texts, ids))
        )
    ] == [0, 4, 6, 7, 8]


@pytest.mark.usefixtures("nothing_is_small")
def test_handles_edge_case_rows(spark):
    long_text_words = [f"w{i}" for i in range(100_000)]
    borderline_texts = [
        " ".join(f"t{i}" for i in range(size)) for size in (20, 23, 19 + 8)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "zwei wörter",
        *borderline_texts,
    ]
    texts += [" ".join(long_text_words), "\n".join(long_text_words[900:])]
    ids = [None if row % 7 == 3 else row // 2 for row in range(len(texts))]
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, texts, ids), "size", "digest"),
        4,
        0.85,
    )
    assert_same_rows(
        result_df, brute_force_jaccard_join(ids, texts, 4, Fraction("0.85"))
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["only one"]])
def test_keeps_all_rows_when_there_are_no_duplicates(spark, texts):
    assert [
        row["text"]
        for row in collect_sorted_by_id(drop_near_duplicates(documents(spark, texts)))
    ] == texts


def test_keeps_one_row_per_component(spark):
    shared_text = " ".join(f"w{i}" for i in range(100))
    rows = [
        (5, shared_text),
        (5, shared_text),
        (None, shared_text),
        (9, f"{shared_text} end"),
        (9, "same id"),
        (3, None),
        (3, None),
    ]
    rows += [(None, "no id"), (None, "no id"), (None, "No ID")]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]),
        "wins",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_preserves_other_columns(deduplicated := collect_sorted_by_id(deduplicated))
    expected = [(3, ""), (3, ""), (5, shared_text), (9, "same id"), (None, "no id")]
    assert [
        (row["doc_id"], ascii_lower(row["text"])) for row in deduplicated
    ] == expected


def test_sample_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, plans.get_reference_sql("near_duplicates"))
    assert any(expected["n_links"].to_pylist())
    assert_same_rows(plans.near_duplicates(spark, sample_dir), expected)
