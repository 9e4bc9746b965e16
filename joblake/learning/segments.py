"""Cluster postings into market segments by their skills, with k-means.

Each posting is a unit vector with equal weight on each of its skills. These vectors are nearly orthogonal, so randomly
initialized k-means gets stuck in a local optimum. The clusters are initialized from skill communities instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from joblake.operators.baskets import Baskets
from joblake.operators.clustering import settle
from joblake.operators.communities import detect_communities
from joblake.operators.dedup import first_by_key
from joblake.operators.frames import create_local_df
from joblake.operators.joins import join_dimension
from joblake.operators.vectors import Vectors
from joblake.storage.scratch import materialize

SEGMENT_COUNT = 20


def posting_segments(baskets: Baskets, segment_count: int = SEGMENT_COUNT) -> DataFrame:
    """Return each posting's `segment` and its exact `squared_distance` to the segment centroid."""
    item_lists = materialize(
        baskets.members.groupBy("basket").agg(expr("collect_list(item) AS items"))
    )
    vectors = Vectors(item_lists, baskets.items().selectExpr("item", "1D AS weight"))
    initial_assignments = _assign_by_skill_family(baskets, segment_count)
    while (refined := _split(baskets, initial_assignments, segment_count)) is not None:
        initial_assignments = refined
    return settle(vectors, initial_assignments).toDF(
        "job_id", "skill_count", "segment", "squared_distance"
    )


def _assign_by_skill_family(baskets: Baskets, segment_count: int) -> DataFrame:
    """Assign each posting to whichever of the largest communities has most of its skills, defaulting to the last."""
    communities = detect_communities(baskets)
    volumes = communities.groupBy("label").agg(expr("sum(strength) AS volume"))
    top_labels = [
        row.label
        for row in volumes.orderBy(desc("volume"), "label").take(segment_count)
    ]
    cluster_ids = create_local_df(
        communities.sparkSession, enumerate(top_labels), "cluster int, label bigint"
    )
    labeled_items = baskets.members.join(
        communities.join(cluster_ids, "label"), "item", "left"
    )
    votes = labeled_items.groupBy("basket", "cluster").agg(
        expr("count(cluster) AS votes")
    )
    assignments = first_by_key(votes, ["basket"], ["votes DESC", "cluster DESC"])
    return materialize(
        assignments.selectExpr(
            "basket", f"coalesce(cluster, {max(len(top_labels) - 1, 0)}) AS cluster"
        )
    )


def _split(
    baskets: Baskets, assignments: DataFrame, segment_count: int
) -> DataFrame | None:
    """Fill unused segment ids by splitting the largest segments on the skill that divides each most evenly.

    Return None if all ids are in use or no segment can be split.
    """
    sizes = assignments.groupBy("cluster").agg(expr("count(*) AS postings"))
    unused_ids = sorted(
        set(range(segment_count)) - {row.cluster for row in sizes.collect()}
    )
    if not unused_ids:
        return None
    cluster_items = baskets.members.join(assignments, "basket")
    candidates = join_dimension(
        cluster_items.groupBy("cluster", "item").count(), sizes, "cluster"
    )
    candidates = candidates.selectExpr(
        "cluster", "item", "least(count, postings - count) AS parted"
    ).filter("parted > 0")
    best = first_by_key(candidates, ["cluster"], ["parted DESC", "item"]).orderBy(
        desc("parted"), "cluster"
    )
    splits = [
        (row.cluster, row.item, new_id)
        for row, new_id in zip(best.take(len(unused_ids)), unused_ids)
    ]
    if not splits:
        return None
    splits_df = create_local_df(
        cluster_items.sparkSession, splits, "cluster int, item bigint, new int"
    )
    reassigned = assignments.join(
        cluster_items.join(splits_df, ["cluster", "item"]).select("basket", "new"),
        "basket",
        "left",
    )
    return materialize(
        reassigned.selectExpr("basket", "coalesce(new, cluster) AS cluster")
    )
