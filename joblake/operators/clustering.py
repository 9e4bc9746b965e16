"""k-means on sparse vectors of any dimension.

Centroids are stored as a table and each vector block reads only its own items, so no machine needs a full centroid.
"""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from joblake.operators.vectors import Vectors
from joblake.storage.scratch import materialize, temporary

# Lloyd's algorithm stops once at most this fraction of the vectors would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.005


def settle(
    vectors: Vectors,
    initial_assignments: DataFrame,
    by_angle: bool = False,
    each_cluster: bool = False,
) -> DataFrame:
    """Run k-means and return each basket's `size`, `cluster` and exact `squared_distance` to its centroid.

    `initial_assignments` seeds some baskets with a small integer `cluster`, and needs at least one row unless there
    are no baskets. `by_angle` assigns baskets by cosine similarity, which removes the bias towards the low-norm
    centroids of mixed clusters. `each_cluster` also applies the convergence threshold to the baskets nearest to
    each centroid, so a cluster smaller than that fraction of the dataset still converges.
    """
    assignments = initial_assignments.select("basket", "cluster")
    cluster_sizes = dict(initial_assignments.groupBy("cluster").count().collect())
    count_exprs = (
        "count(*) AS size",
        "count(cluster) AS placed",
        "count_if(cluster <> nearest) AS moved",
    )
    while True:
        with temporary(vectors.sums(assignments, ["cluster"])) as cluster_sums:
            nearest_df = materialize(
                _assign_nearest_cluster(
                    vectors, assignments, cluster_sums, cluster_sizes, by_angle
                )
            )
        cluster_stats = (
            nearest_df.groupBy("nearest").agg(*map(expr, count_exprs)).collect()
        )
        cluster_sizes = {row.nearest: row.size for row in cluster_stats}
        all_assigned = all(row.placed == row.size for row in cluster_stats)
        has_converged = sum(
            row.moved for row in cluster_stats
        ) <= CONVERGENCE_THRESHOLD * sum(cluster_sizes.values())
        has_unconverged_cluster = each_cluster and any(
            row.moved / row.size > CONVERGENCE_THRESHOLD for row in cluster_stats
        )
        if all_assigned and has_converged and not has_unconverged_cluster:
            return nearest_df.drop("nearest")
        assignments = nearest_df.selectExpr("basket", "nearest AS cluster")


def _assign_nearest_cluster(
    vectors: Vectors,
    assignments: DataFrame,
    cluster_sums: DataFrame,
    cluster_sizes: dict[int, int],
    by_angle: bool,
) -> DataFrame:
    """Return each basket's current `cluster`, if any, and its `nearest` one, using |x - m|^2 = 1 - 2 x.m + |m|^2."""
    sums_of_squares = (
        cluster_sums.groupBy("cluster").agg(expr("sum(total * total)")).collect()
    )
    squared_norms = {
        cluster_id: sum_sq / cluster_sizes[cluster_id] ** 2
        for cluster_id, sum_sq in sorted(sums_of_squares)
    }

    def assign_block(
        block: SimpleNamespace, block_assignments: pa.Table, block_sums: pa.Table
    ) -> pa.Table:
        item_idx, cluster_ids, totals = (
            block_sums[name].to_numpy() for name in ("place", "cluster", "total")
        )
        current_cluster = block_assignments["cluster"].to_numpy()
        offsets = np.cumsum(block.sizes) - block.sizes
        min_cost = np.full(len(offsets), np.inf)
        nearest = np.zeros(len(offsets), np.int32)
        current_distance = np.zeros(len(offsets))
        for cluster_id, squared_norm in squared_norms.items():
            centroid = np.zeros(len(block.items))
            in_cluster = cluster_ids == cluster_id
            centroid[item_idx[in_cluster]] = (
                totals[in_cluster] / cluster_sizes[cluster_id]
            )
            dot_product = np.add.reduceat(block.value * centroid[block.place], offsets)
            distance = 1 - 2 * dot_product + squared_norm
            # Round so that summation order cannot break ties and identical vectors always get the same cluster.
            cost = np.rint(
                1e9 * (-dot_product / np.sqrt(squared_norm) if by_angle else distance)
            )
            nearest[cost < min_cost] = cluster_id
            min_cost = np.minimum(min_cost, cost)
            current_distance = np.where(
                current_cluster == cluster_id, np.maximum(0, distance), current_distance
            )
        base_cols = {
            "basket": block.baskets,
            "size": block.sizes.astype(np.int32),
            "cluster": block_assignments["cluster"],
        }
        return pa.table(
            base_cols | {"squared_distance": current_distance, "nearest": nearest}
        )

    schema = (
        "basket bigint, size int, cluster int, squared_distance double, nearest int"
    )
    return vectors.map_blocks(assign_block, schema, assignments, cluster_sums)
