"""Test frequent itemsets, the co-occurrence graph and basket similarity against brute-force results."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import expr

from joblake.operators import network
from joblake.operators.baskets import (
    TILE_SIZE,
    Baskets,
    frequent_itemsets,
    frequent_pairs,
)
from joblake.operators.communities import _Network, detect_communities
from joblake.operators.frames import create_local_df
from joblake.operators.similarity import SHORT_SET_SIZE, _SimilaritySearch, most_similar
from tests.support import assert_same_rows


def create_baskets(spark, itemsets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(itemsets) for item in items
    ]
    return Baskets(create_local_df(spark, rows, "basket bigint, item bigint"))


@pytest.fixture(scope="module")
def ordinary():
    """Return baskets of one to nine items, half containing item 0, plus one with a single isolated item."""
    rng = random.Random(1)
    return [
        set(rng.sample(range(1, 25), rng.randint(1, 8))) | {i % 2} for i in range(150)
    ] + [{-9}]


@pytest.mark.parametrize("min_count", [1, 5])
def test_frequent_itemsets_match_brute_force_counts(spark, ordinary, min_count):
    counts = Counter(
        items
        for basket in ordinary
        for size in (2, 3, 4)
        for items in combinations(sorted(basket), size)
    )
    result_df = frequent_itemsets(
        create_baskets(spark, ordinary), min_count, 4
    ).selectExpr("sort_array(items)", "basket_count")
    assert_same_rows(
        result_df, [entry for entry in counts.items() if entry[1] >= min_count]
    )


def test_large_basket_is_counted_without_enumerating_subsets(spark, ordinary):
    large_basket = set(range(50_000))
    counts = Counter(
        items
        for basket in ordinary
        for size in (2, 3)
        for items in combinations(sorted(basket), size)
    )
    baskets = create_baskets(spark, [*ordinary, large_basket])

    result_df = frequent_itemsets(baskets, 3, 3).selectExpr(
        "sort_array(items)", "basket_count"
    )
    assert_same_rows(
        result_df, [(items, count + 1) for items, count in counts.items() if count >= 2]
    )
    assert network.neighbour_counts(baskets).groupBy(
        "neighbour_count"
    ).count().collect() == [(49_999, 50_000)]


def test_frequent_pairs_span_tiles_of_large_baskets(spark):
    size = 2 * TILE_SIZE + 7
    pairs_df = frequent_pairs(create_baskets(spark, [set(range(size))] * 3), 2)
    assert pairs_df.groupBy("basket_count").count().collect() == [
        (3, math.comb(size, 2))
    ]


def test_subsets_of_duplicate_baskets_are_enumerated_once(spark):
    duplicates_df = spark.range(20_000).selectExpr(
        "id AS basket", "explode(sequence(1L, 30L)) AS item"
    )
    actual = (
        frequent_itemsets(Baskets(duplicates_df), 5, 4)
        .groupBy("basket_count")
        .count()
        .collect()
    )
    assert actual == [(20_000, sum(math.comb(30, size) for size in (2, 3, 4)))]


def test_page_rank_and_neighbour_counts_match_edge_list_reference(spark, ordinary):
    itemsets = [*ordinary, set(range(20, 90)), {100, 101}]
    edges = defaultdict(Counter)
    for basket in itemsets:
        for src, dst in combinations(basket, 2):
            edges[src][dst] += 1
            edges[dst][src] += 1
    scores = dict.fromkeys(edges, 1 / len(edges))
    for _ in range(6):
        contributions = {
            node: score / edges[node].total() for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(edges)
            + 0.85
            * sum(contributions[src] * weight for src, weight in edges[node].items())
            for node in edges
        }

    baskets = create_baskets(spark, itemsets)
    assert_same_rows(network.page_rank(baskets, iterations=6), list(scores.items()))
    assert_same_rows(
        network.neighbour_counts(baskets),
        [(node, len(neighbours)) for node, neighbours in edges.items()],
    )


def test_detects_planted_communities(spark):
    rng = random.Random(1)
    itemsets = [
        {100 * (i % 5) + item for item in rng.sample(range(20), 4)} for i in range(400)
    ]
    itemsets += [{rng.randrange(20), 100 + rng.randrange(20)} for _ in range(10)]
    labels = detect_communities(create_baskets(spark, itemsets)).collect()

    assert len(labels) == 100
    assert (
        len({row.label for row in labels})
        == len({(row.label, row.item // 100) for row in labels})
        == 5
    )


def test_baskets_above_tile_size_keep_full_edge_weight(spark):
    size = 4 * TILE_SIZE
    itemsets = [set(range(size)), set(range(size, 2 * size))]
    result_df = (
        detect_communities(create_baskets(spark, itemsets))
        .groupBy("label", "strength")
        .count()
    )
    assert result_df.drop("label").collect() == [(size - 1, size)] * 2


def test_disconnected_components_never_share_a_community(spark):
    triangles = Baskets(
        spark.range(9000).selectExpr("id DIV 3 AS basket", "id AS item")
    )
    assert detect_communities(triangles).select("label").distinct().count() == 3000


def test_large_sparse_clusters_each_form_one_community(spark):
    item_expr = "id % 10 * 3000 + pmod(xxhash64(id, draw), 3000) AS item"
    draws_df = spark.range(60_000).selectExpr("id", "explode(sequence(1, 5)) AS draw")
    result_df = detect_communities(
        Baskets(draws_df.selectExpr("id AS basket", item_expr).distinct())
    )
    assert result_df.selectExpr(
        "count(DISTINCT label)", "count(DISTINCT label, item DIV 3000)"
    ).first() == (10, 10)


def test_community_weights_include_every_edge_of_large_baskets(spark):
    itemsets = [set(range(2 * TILE_SIZE)), set(range(400, 900)), {0, 899, 1000}]
    members_df = (
        create_baskets(spark, itemsets)
        .shared_members()
        .selectExpr("basket", "size", "item AS node", "1L AS items")
    )
    nodes_df = members_df.groupBy("node").agg(expr("sum(size - 1) AS strength"))
    weights_df = _Network(members_df, nodes_df)._ties(
        nodes_df.selectExpr("*", "node % 50 AS label")
    )

    expected = Counter(
        (src, dst % 50)
        for basket in itemsets
        for src in basket
        for dst in basket
        if src != dst
    )
    actual = {
        (node, target): weight
        for node, target, weight in weights_df.groupBy("node", "target")
        .sum("weight")
        .collect()
    }
    assert all(weight == expected[key] for key, weight in actual.items())
    assert all((node, node % 50) in actual for node, _ in expected)


@pytest.mark.parametrize("bystanders", [0, TILE_SIZE])
def test_merges_small_communities_connected_only_by_large_basket(spark, bystanders):
    large_groups = [set(range(100 * group, 100 * group + 15)) for group in range(20)]
    small_groups = [{-1, -2}, {-3, -4}]
    itemsets = [
        *large_groups * 200,
        *small_groups * 5,
        set().union(*large_groups, *small_groups),
    ]
    itemsets += [{10_000 + i, 20_000 + i} for i in range(bystanders)]
    communities = defaultdict(set)
    for row in detect_communities(create_baskets(spark, itemsets)).collect():
        communities[row.label].add(row.item)

    assert (
        all(
            group in communities.values() for group in [*large_groups, {-1, -2, -3, -4}]
        )
        and len(communities) == 21 + bystanders
    )


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_most_similar_matches_brute_force_for_small_and_large_baskets(
    spark, ordinary, threshold
):
    rng = random.Random(2)
    itemsets = [*ordinary, *[{1, 2, 3}] * 20, *[set(range(200, 240))] * 9]
    itemsets += [
        set(rng.sample(range(100, 124), SHORT_SET_SIZE + rng.randint(-6, 8)))
        for _ in range(400)
    ]
    itemsets += [
        set(rng.sample(range(200, 270), rng.randint(20, 65))) for _ in range(30)
    ]

    def jaccard(left_id, right_id):
        return len(itemsets[left_id] & itemsets[right_id]) / len(
            itemsets[left_id] | itemsets[right_id]
        )

    matches = defaultdict(dict)
    for row in most_similar(
        create_baskets(spark, itemsets), 5, threshold, min_size=3
    ).collect():
        assert row.other != row.basket and row.other not in matches[row.basket]
        assert (row.shared, row.similarity) == (
            len(itemsets[row.basket] & itemsets[row.other]),
            jaccard(*row[:2]),
        )
        matches[row.basket][row.other] = row.similarity

    eligible_ids = [
        basket_id for basket_id, items in enumerate(itemsets) if len(items) >= 3
    ]
    assert set(matches) <= set(eligible_ids)
    for basket_id in eligible_ids:
        top_scores = sorted(
            (
                jaccard(basket_id, other_id)
                for other_id in eligible_ids
                if other_id != basket_id
            ),
            reverse=True,
        )[:5]
        assert sorted(matches[basket_id].values(), reverse=True) == [
            score for score in top_scores if score >= threshold
        ]


def test_large_near_duplicate_baskets_avoid_all_pairs_comparison(spark):
    near_duplicates_df = spark.range(20_000).selectExpr(
        "id AS basket", "explode(array_append(sequence(-16L, -1L), id)) AS item"
    )
    actual = (
        most_similar(Baskets(near_duplicates_df), 5, 0.5)
        .groupBy("similarity")
        .count()
        .collect()
    )
    assert actual == [(16 / 18, 5 * 20_000)]


def test_large_dissimilar_baskets_produce_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    best_of = _SimilaritySearch._best_of
    rng = random.Random(3)
    monkeypatch.setattr(
        _SimilaritySearch,
        "_best_of",
        lambda *args: candidate_counts.append(args[1].count()) or best_of(*args),
    )
    assert most_similar(
        create_baskets(spark, [rng.sample(range(300), 14) for _ in range(2000)]), 5, 0.5
    ).isEmpty()
    assert sum(candidate_counts) < 2000
