"""Modularity-based community detection on the item co-occurrence graph.

Implements the Louvain method (Blondel et al., 2008). Each item starts with its own label, and all move synchronously
to the label with the highest gain. Each label then becomes a node of a coarser graph, until no merge adds modularity.

Node-to-label weights are computed from per-basket item counts. Edges are enumerated only for large baskets, and only
when no other move improves modularity, to ensure that no merge is missed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from joblake.operators.baskets import TILE_SIZE, Baskets, co_occurrences
from joblake.operators.dedup import top_by_key
from joblake.operators.frames import union_all
from joblake.operators.joins import broadcast_if_small, join_dimension
from joblake.storage.scratch import materialize

# When an iteration gains less modularity than this, continue on the coarsened graph, where the search is faster.
_MIN_ROUND_GAIN = 0.01
# Maximum candidate labels per large basket. The limit applies as long as it still yields merges.
_MAX_CANDIDATES = 16


class _LabelEvaluation(NamedTuple):
    """A label assignment with its modularity and each node's best next move."""

    nodes: DataFrame  # node, strength, label, its best `target`, and whether that label `is_larger`.
    modularity: (
        float  # Relative to the baseline where every node is a singleton community.
    )
    movers: int


def detect_communities(baskets: Baskets) -> DataFrame:
    """Return the community `label` and `strength` (weighted degree) of every `item` that has an edge."""
    members = materialize(
        baskets.shared_members().selectExpr(
            "basket", "size", "item AS node", "1L AS items"
        )
    )
    items = materialize(members.groupBy("node").agg(expr("sum(size - 1) AS strength")))
    item_network = _Network(members, items)
    labels = item_network.settle(
        item_network.appraise(
            _merge_until_converged(item_network, items.selectExpr("*", "node AS label"))
        )
    )
    # Reassigning individual items may have enabled further merges that improve modularity.
    return _merge_until_converged(item_network.coarsened(labels), labels).selectExpr(
        "node AS item", "strength", "label"
    )


def _merge_until_converged(network: "_Network", labels: DataFrame) -> DataFrame:
    """Merge the item `labels`, which are the nodes of `network`, until no merge improves modularity."""
    while (merged_labels := network.merge_nodes()) is not None:
        label_mapping = network.small(
            merged_labels.selectExpr("node AS label", "label AS merged")
        )
        labels = materialize(
            join_dimension(labels, label_mapping, "label").selectExpr(
                "node", "strength", "merged AS label"
            )
        )
        network = network.coarsened(merged_labels)
    return labels


class _Network:
    """A graph stored as `nodes` with their `strength`, and `members` with the count of `items` per basket and node."""

    def __init__(self, members: DataFrame, nodes: DataFrame):
        self._members, self._nodes = members, nodes
        self._node_count, self._total = nodes.selectExpr(
            "count(*)", "coalesce(sum(strength), 1)"
        ).first()
        self._has_long_baskets = (
            self._node_count > TILE_SIZE
            and not members.filter(f"size > {TILE_SIZE}").isEmpty()
        )

    def small(self, per_node_df: DataFrame) -> DataFrame:
        return broadcast_if_small(per_node_df, self._node_count)

    def merge_nodes(self) -> DataFrame | None:
        """Return labels that improve modularity, or None if no two nodes benefit from merging."""
        singletons = self._nodes.selectExpr("*", "node AS label")
        merged_labels = self._merged(self.appraise(singletons))
        if merged_labels is None and self._has_long_baskets:
            return self._merged(self._appraised(singletons, self._all_ties(singletons)))
        return merged_labels

    def _merged(self, baseline: _LabelEvaluation) -> DataFrame | None:
        if not baseline.movers:
            return None
        # Two singletons would just swap labels, so only the smaller one moves in the first iteration.
        first_pass = self.appraise(_apply_moves(baseline.nodes, "is_larger"))
        if first_pass.modularity > baseline.modularity:
            return self.settle(first_pass)
        # The simultaneous moves conflicted. Fall back to mutual best matches, which always improve modularity
        # and are guaranteed to exist if all links were evaluated.
        target_choices = self.small(
            baseline.nodes.selectExpr("node AS target", "target AS chosen")
        )
        paired_df = join_dimension(baseline.nodes, target_choices, "target")
        is_mutual = "is_larger AND chosen = node"
        return (
            None
            if paired_df.filter(is_mutual).isEmpty()
            else materialize(_apply_moves(paired_df, is_mutual))
        )

    def settle(self, best: _LabelEvaluation) -> DataFrame:
        """Reassign nodes until modularity converges, and return the best labels found."""
        while best.movers:
            previous = best
            candidate = self.appraise(_apply_moves(best.nodes, "true"))
            best = max(
                previous, candidate, key=lambda evaluation: evaluation.modularity
            )
            if best.modularity - previous.modularity < _MIN_ROUND_GAIN:
                break
        return best.nodes.select("node", "strength", "label")

    def coarsened(self, labels: DataFrame) -> "_Network":
        members = self._labelled(labels).groupBy(
            "basket", "size", col("label").alias("node")
        )
        nodes = labels.groupBy(col("label").alias("node")).agg(
            expr("sum(strength) AS strength")
        )
        return _Network(
            materialize(members.agg(expr("sum(items) AS items"))), materialize(nodes)
        )

    def appraise(self, labels: DataFrame) -> _LabelEvaluation:
        """Find the label with the highest modularity gain for each node. Ties keep the current label."""
        return self._appraised(labels, self._ties(labels))

    def _appraised(self, labels: DataFrame, links: DataFrame) -> _LabelEvaluation:
        volumes = labels.groupBy(col("label").alias("target")).agg(
            expr("sum(strength) AS volume")
        )
        links = links.groupBy("node", "strength", "label", "target").agg(
            expr("sum(weight) AS weight")
        )
        expected_weight = f"CAST(strength AS DOUBLE) * (volume - if(target = label, strength, 0)) / {self._total}"
        nodes = materialize(
            links.join(self.small(volumes), "target")
            .selectExpr(
                "*",
                f"weight - {expected_weight} AS excess",
                "(volume, target) > (strength, label) AS is_larger",
            )
            .groupBy("node", "strength", "label")
            .agg(
                expr("max(struct(excess, target = label, target, is_larger)) AS best"),
                expr("max(if(target = label, excess, NULL)) AS excess"),
            )
            .select(
                "node", "strength", "label", "excess", "best.target", "best.is_larger"
            )
        )
        total_excess, num_moves = nodes.selectExpr(
            "coalesce(sum(excess), 0D)", "count_if(target <> label)"
        ).first()
        return _LabelEvaluation(nodes, total_excess / self._total, num_moves)

    def _labelled(self, labels: DataFrame) -> DataFrame:
        return self._members.join(
            self.small(labels.select("node", "strength", "label")), "node"
        )

    def _ties(self, labels: DataFrame) -> DataFrame:
        """Compute the per-basket link `weight` between each node and each of its candidate `target` labels.

        Candidates are the node's own label, all labels in its small baskets and the top labels in its large ones, so
        a large basket has linear rather than quadratic cost. Each candidate's weight covers all edges in all baskets.
        """
        members = self._labelled(labels)
        if not self._has_long_baskets:
            return _links_to_all_labels(members)
        links = _links_to_all_labels(members.filter(f"size <= {TILE_SIZE}"))
        members = members.filter(f"size > {TILE_SIZE}")
        label_counts = members.groupBy("basket", col("label").alias("target")).agg(
            expr("sum(items) AS present")
        )
        top_labels = top_by_key(
            label_counts, ["basket"], ["present DESC", "target DESC"], _MAX_CANDIDATES
        )
        candidate_dfs = [
            links,
            members.withColumn("target", col("label")),
            join_dimension(members, top_labels, "basket"),
        ]
        candidates = union_all(
            df.select("node", "target") for df in candidate_dfs
        ).distinct()
        large_basket_links = join_dimension(
            join_dimension(members, candidates, "node"),
            label_counts,
            ["basket", "target"],
        )
        return links.unionByName(_with_weight(large_basket_links))

    def _all_ties(self, singletons: DataFrame) -> DataFrame:
        """Compute the links from each singleton node to itself and to every node it shares a basket with."""
        members = self._labelled(singletons)
        entries = expr(
            "sort_array(collect_list(struct(node, strength, items))) AS entries"
        )
        node_lists = (
            members.filter(f"size > {TILE_SIZE}").groupBy("basket").agg(entries)
        )
        node_lists = node_lists.groupBy("entries").agg(
            expr("min(basket) AS basket"), expr("count(*) AS copies")
        )
        weight = expr("sum(copies * first.items * second.items) AS weight")
        edges = co_occurrences(node_lists).groupBy("first", "second").agg(weight)
        bidirectional_expr = "inline(array((first AS one, second AS other), (second AS one, first AS other)))"
        link_dfs = [
            _links_to_all_labels(members.filter(f"size <= {TILE_SIZE}")),
            edges.selectExpr("weight", bidirectional_expr).selectExpr(
                "one.*", "other.node AS target", "weight"
            ),
            singletons.selectExpr("*", "node AS target", "0L AS weight"),
        ]
        return union_all(
            df.selectExpr("node", "strength", "node AS label", "target", "weight")
            for df in link_dfs
        )


def _links_to_all_labels(members: DataFrame) -> DataFrame:
    """Link each node to every label in its basket. Use for baskets with few nodes, such as any in a small graph."""
    return _with_weight(
        members.repartition("basket")
        .withColumn(
            "tally", expr("struct(label, sum(items) OVER (PARTITION BY basket, label))")
        )
        .withColumn("tally", expr("collect_set(tally) OVER (PARTITION BY basket)"))
        .selectExpr(*members.columns, "inline(tally) AS (target, present)")
    )


def _with_weight(links: DataFrame) -> DataFrame:
    return links.withColumn(
        "weight", expr("items * (present - if(target = label, items, 0))")
    )


def _apply_moves(nodes: DataFrame, condition: str) -> DataFrame:
    return nodes.selectExpr(
        "node", "strength", f"if({condition}, target, label) AS label"
    )
