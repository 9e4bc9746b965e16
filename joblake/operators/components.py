"""Connected components of a graph of any diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from joblake.operators.joins import join_dimension
from joblake.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `component`, identified by the smallest node id in it.

    The smallest node of each component is omitted. Alternates the large-star and small-star steps of Kiveris et al.
    (2014). Each iteration shortens paths by a constant factor, never adds edges, and needs only a minimum per node,
    so no task has to collect the neighbours of a high-degree node.
    """
    oriented_edges = edges.toDF("one", "other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    current_edges = materialize(oriented_edges.filter("high > low").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.selectExpr("high AS node", "low AS component")


def components_by_shared_values(
    df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return `key_col` and `component`, as in `connected_components`, treating keys that share a value as connected.

    Each key is linked only to the smallest key with the same value, which avoids generating all pairs.
    """
    min_keys = df.groupBy(value_col).agg(F.min(key_col).alias("smallest"))
    edges = join_dimension(df, min_keys, value_col).select(key_col, "smallest")
    return connected_components(edges).withColumnRenamed("node", key_col)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(expr("min(low) AS smallest"))
        .withColumnRenamed("high", "low")
    )
    return join_dimension(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(expr("min(low) AS smallest"))
    joined_df = join_dimension(edges, min_neighbours, "high")
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    unconverged_nodes = (
        endpoints.groupBy("node")
        .agg(expr("any(points_down) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
    )
    return unconverged_nodes.isEmpty()
