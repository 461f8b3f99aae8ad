"""Test generic operators against brute-force implementations on random, heavily skewed inputs."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from apklake.operators import set_similarity
from apklake.operators.asof import asof_join
from apklake.operators.class_graphs import compute_hop_distances, resolve_ancestors
from apklake.operators.graphs import connected_components, page_rank
from apklake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    materialize_with_size,
    apply_bloom_filter,
    with_group_aggregates,
)
from apklake.operators.neighbours import find_nearest_neighbours
from apklake.operators.ordering import with_row_number, rank_by_count
from apklake.session import setting
from tests.support import models
from tests.support.build import at
from tests.support.results import assert_same_rows, collect_records


def test_broadcast_limit_applies_to_bytes_not_row_count(spark):
    with setting(spark, BROADCAST_LIMIT_SETTING, 2000):
        assert materialize_with_size(spark.range(100)).is_small
        assert not materialize_with_size(
            spark.sql("SELECT repeat('x', 3000) AS wide")
        ).is_small


@pytest.mark.usefixtures("nothing_is_small")
def test_bloom_filter_avoids_shuffle_when_keys_exceed_broadcast_limit(spark):
    filtered_df = apply_bloom_filter(
        spark.range(200_000), materialize_with_size(spark.range(0, 200_000, 10)), ["id"]
    )
    assert filtered_df.where("id % 10 = 0").count() == 20_000
    assert filtered_df.count() < 21_000
    assert (
        "SortMergeJoin"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_rows_are_numbered_across_partitions(spark):
    rows = [
        ("hot" if value % 5 else f"cold {value % 7}", value) for value in range(3000)
    ]
    counters = defaultdict(lambda: itertools.count(1))
    expected = [(group, value, next(counters[group])) for group, value in rows]
    random.Random(0).shuffle(rows)
    assert_same_rows(
        with_row_number(
            spark.createDataFrame(rows, "g string, v int"), "g", ["v"], "no"
        ),
        expected,
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_group_aggregates_use_skew_join_for_hot_key(spark, capsys):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, NULL) AS g"
    )
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k"),
    ):
        aggregated_df = with_group_aggregates(df, ["g"], F.count("*").alias("size"))
        assert Counter(row.size for row in aggregated_df.collect()) == {
            180_000: 180_000,
            1: 20_000,
        }
    aggregated_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_ties_share_a_rank(spark):
    df = spark.createDataFrame(
        [("a", 5), ("a", 5), ("a", 2), ("b", 2)], "g string, n int"
    )
    assert_same_rows(
        rank_by_count(df, ["g"], "n", "rank"),
        [("a", 5, 1), ("a", 5, 1), ("a", 2, 3), ("b", 2, 1)],
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, forward):
    rng = random.Random(1)

    def generate_rows(count: int) -> list[tuple]:
        keys = rng.choices(
            ["hot", "cold", None, f"only in {count}"], [12, 2, 1, 1], k=count
        )
        timestamps = [
            at(hours=rng.randrange(80)) if i % 9 else None for i in range(count)
        ]
        return list(zip(keys, range(count), timestamps))

    def find_nearest_record(key, event_time) -> tuple:
        key_matches = [
            (record_time, record_no)
            for record_key, record_no, record_time in records
            if key and record_key == key and record_time and event_time
        ]
        candidates = [
            record
            for record in key_matches
            if (record[0] >= event_time if forward else record[0] <= event_time)
        ]
        return (min if forward else max)(candidates, default=(None, None))[::-1]

    events = generate_rows(300)
    records = generate_rows(90)
    joined_df = asof_join(
        spark.createDataFrame(events, "k string, event_no int, happened timestamp"),
        spark.createDataFrame(
            records * 2, "k string, record_no bigint, taken timestamp"
        ),
        *("k", "happened", "taken", "record_no"),
        forward=forward,
        period=timedelta(hours=4),
    )
    assert_same_rows(
        joined_df,
        [
            (key, event_no, event_time, *find_nearest_record(key, event_time))
            for key, event_no, event_time in events
        ],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(700), 700)
    edges = [
        *itertools.pairwise(nodes[:200]),
        *((nodes[200], leaf) for leaf in nodes[200:500]),
        *((rng.choice(nodes[500:]), rng.choice(nodes[500:])) for _ in range(130)),
    ]
    expected = [
        pair for pair in models.components(nodes, edges).items() if pair[0] != pair[1]
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "src int, dst int")), expected
    )


def test_page_rank_with_cycles_and_dangling_nodes(spark):
    edges = {(leaf, 0) for leaf in range(6, 60)} | {
        (0, 1),
        (1, 2),
        (2, 1),
        (0, 3),
        (4, 5),
        (5, 4),
        (5, 3),
    }
    ranked_rows = page_rank(
        spark.createDataFrame(list(edges) * 2, "src int, dst int")
    ).collect()
    assert {row.node: row.score for row in ranked_rows} == pytest.approx(
        models.page_rank(edges), rel=5e-4
    )
    assert [
        (row.in_degree, row.out_degree) for row in ranked_rows if row.node == 0
    ] == [(54, 2)]


parametrize_traversal_modes = pytest.mark.parametrize(
    "task_nodes", [1000, 20, 1], ids=["in tasks", "mixed", "by joins"]
)


@parametrize_traversal_modes
def test_compute_hop_distances(spark, task_nodes):
    rng = random.Random(3)
    rows, expected = [], []
    for release, size in {"large": 60, "small": 8, "single": 1}.items():
        names = [str(rng.randrange(size)) for _ in range(size)]
        graph = [
            (name, [str(rng.randrange(size + 2)) for _ in range(2)], name == names[0])
            for name in names
        ]
        rows += [
            ("app", release, *row)
            for row in [*graph, (None, names, True), (names[0], None, False)]
        ]
        distances = {names[0]: 0}
        for level in range(size):
            distances = {
                link: level + 1
                for name, links, _ in graph
                if distances.get(name) == level
                for link in links
            } | distances
        expected += [("app", release, name, distances.get(name)) for name in set(names)]
    schema = "app_id string, apk_sha256 string, node string, links array<string>, is_start boolean"
    assert_same_rows(
        compute_hop_distances(spark.createDataFrame(rows, schema), task_nodes), expected
    )


@parametrize_traversal_modes
def test_resolve_ancestors(spark, task_nodes):
    expected = [
        *(("app", "chain", str(i), str(i - 1), "-1", i) for i in range(70)),
        ("app", "other", "1", "0", "0", 0),
        ("app", "other", "root", None, None, 0),
        ("app", "other", "child", "root", None, 1),
        *(
            ("app", "other", node, parent, None, None)
            for node, parent in ["ab", "bc", "ca", "da", "ss"]
        ),
    ]
    rows = [(*row[:4], "first") for row in expected] * 2 + [
        ("app", "other", "root", "a", "second")
    ]
    schema = "app_id string, apk_sha256 string, node string, parent string, precedence string"
    assert_same_rows(
        resolve_ancestors(spark.createDataFrame(rows[::-1], schema), task_nodes),
        expected,
    )


def generate_token_sets(count: int, seed: int) -> dict[str, set[str]]:
    """Generate token sets by mutating a few templates. All sets share one token, and many are duplicates."""
    rng = random.Random(seed)
    templates = [set(rng.sample(range(60), rng.randint(1, 14))) for _ in range(12)]
    mutated_sets = (
        rng.choice(templates) ^ set(rng.sample(range(70), rng.randrange(4)))
        for _ in range(count)
    )
    return {
        f"item {i:04}": {"everywhere", *map(str, tokens)}
        for i, tokens in enumerate(mutated_sets)
    }


def make_items_df(spark, token_sets: dict):
    return spark.createDataFrame(
        [(item, sorted(token_sets[item])) for item in token_sets],
        "item string, tokens array<string>",
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 3)])
def test_similar_pairs_match_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(set_similarity, "BLOCK_ROWS", 4)
    token_sets = generate_token_sets(250, seed=4) | {
        "seven": set("abcdefg"),
        "ten": set("abcdefghij"),
    }
    expected = [
        (
            a,
            b,
            len(token_sets[a] & token_sets[b]),
            models.jaccard(token_sets[a], token_sets[b]),
        )
        for a, b in itertools.combinations(sorted(token_sets), 2)
        if Fraction(
            len(token_sets[a] & token_sets[b]), len(token_sets[a] | token_sets[b])
        )
        >= threshold
    ]
    assert_same_rows(
        set_similarity.find_similar_pairs(make_items_df(spark, token_sets), threshold),
        expected,
    )


def test_nearest_neighbours_have_high_recall_with_small_blocks(spark):
    token_sets = generate_token_sets(2000, seed=5)
    neighbours = collect_records(
        find_nearest_neighbours(
            make_items_df(spark, token_sets), count=5, block_rows=16
        )
    )
    assert (
        models.neighbour_recall(token_sets, [tuple(row.values()) for row in neighbours])
        >= 0.95
    )
