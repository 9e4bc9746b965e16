"""Metrics on the item co-occurrence graph, where an edge's weight is the number of baskets containing both items.

A basket of n items implies n * (n - 1) / 2 edges, so the edge list is never materialized. Scores are propagated
from items to baskets and back, which is linear in the number of basket rows.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from joblake.operators.baskets import Baskets, co_occurrences
from joblake.operators.frames import look_up, repartition_for_fanout
from joblake.operators.joins import broadcast_if_small
from joblake.storage.scratch import materialize

_ITERATIONS_PER_WRITE = 4
_MAX_BITMASK_BASKETS = 8


def neighbour_counts(baskets: Baskets) -> DataFrame:
    """Compute the exact degree (`neighbour_count`) of every item with at least one edge.

    The largest baskets would generate the most edges, so their items are grouped by a basket membership bitmask
    and neighbours are counted from the group sizes. Only edges outside those baskets are enumerated.
    """
    largest_baskets = baskets.longest(_MAX_BITMASK_BASKETS)
    items_df = materialize(baskets.items(largest_baskets))
    masks = np.arange(1 << len(largest_baskets))
    items_per_mask = np.zeros_like(masks)
    for mask, item_count in items_df.groupBy("mask").count().collect():
        items_per_mask[mask] = item_count
    degree_by_mask = ((masks[:, None] & masks) > 0) @ items_per_mask - (masks > 0)

    remaining_edges_df = (
        co_occurrences(baskets.lists(items_df, without=largest_baskets))
        .filter("(first.mask & second.mask) = 0")
        .selectExpr("first.item AS one", "second.item AS other")
        .distinct()
    )
    endpoints_df = remaining_edges_df.selectExpr(
        "explode(array(one, other)) AS item", "1L AS edges"
    )
    degrees_df = endpoints_df.unionByName(
        items_df.select("item", look_up(degree_by_mask, "mask").alias("edges"))
    )
    return (
        degrees_df.groupBy("item")
        .agg(expr("sum(edges) AS neighbour_count"))
        .filter("neighbour_count > 0")
    )


def page_rank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank `score` of every item with an edge, using a fixed number of iterations.

    An item contributes `score / strength` per unit of edge weight, where strength is its weighted degree.
    From each basket it receives the sum of the contributions of the basket's items, minus its own.
    """
    members_df = baskets.shared_members()
    nodes_df = materialize(
        members_df.groupBy("item").agg(expr("sum(size - 1) AS strength"))
    )
    node_count = nodes_df.count()
    uniform_score = f"(1D / {max(node_count, 1)})"
    scores_df = nodes_df.selectExpr("item", "strength", f"{uniform_score} AS score")
    incoming_score = expr(
        "sum(score / strength) OVER (PARTITION BY basket) - score / strength"
    )
    next_score = expr(
        f"(1 - {damping}D) * {uniform_score} + {damping}D * sum(received) AS score"
    )

    by_basket_df = (
        repartition_for_fanout(members_df.select("basket", "item"), "basket")
        .sortWithinPartitions("basket")
        .persist()
    )
    try:
        for iteration in range(1, iterations + 1):
            contribs_df = by_basket_df.join(
                broadcast_if_small(scores_df, node_count), "item"
            )
            scores_df = (
                contribs_df.withColumn("received", incoming_score)
                .groupBy("item", "strength")
                .agg(next_score)
            )
            if iteration % _ITERATIONS_PER_WRITE == 0 or iteration == iterations:
                scores_df = materialize(scores_df)
    finally:
        by_basket_df.unpersist()
    return scores_df.select("item", "score")
