"""Exact top-k Jaccard similarity search over baskets, without comparing every pair that shares an item."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    explode,
    expr,
    least,
    size,
    zeroifnull,
)

from joblake.operators.baskets import Baskets
from joblake.operators.dedup import top_by_key
from joblake.operators.frames import select_once, repartition_for_fanout
from joblake.operators.joins import join_dimension, join_large
from joblake.storage.scratch import materialize

# Sets up to this size are matched by enumerating their subsets (at most 2^12 per set).
SHORT_SET_SIZE = 12
# Longer sets are joined on signatures of up to this many rare items. Very long sets use fewer to limit combinations.
MAX_SIGNATURE_ITEMS = 4
# The first pass compares a long set with at most this many candidates per signature bucket.
HOT_BUCKET_SIZE = 32

_MAX_SIGNATURES = 3000
_CANDIDATE_JOIN_KEYS = ["signature", "own_class", "partner_class"]


def most_similar(
    baskets: Baskets, limit: int, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return up to `limit` top matches per `basket` with a Jaccard `similarity` of at least `threshold`.

    Each match has the `other` basket and the `shared` item count. Baskets with fewer than `min_size` items are
    excluded. Tie-breaking between equally similar baskets is unspecified.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return _SimilaritySearch(baskets, limit, threshold, min_size).run()


class _SimilaritySearch:
    """Implementation of `most_similar` over a single table of item sets."""

    def __init__(self, baskets: Baskets, limit: int, threshold: float, min_size: int):
        self._limit = limit
        self._threshold = threshold
        # SQL expression for the minimum overlap between a set and any of its matches.
        self._least_shared = f"CAST(ceil({threshold}BD * size) AS INT)"
        # `size` is the full set size; `items` lists only the items that also occur in another basket, rarest first.
        grouped_members = join_dimension(
            baskets.members, baskets.items(), "item"
        ).groupBy("basket")
        sets_df = grouped_members.agg(
            expr("CAST(count(*) AS INT) AS size"),
            expr(
                "sort_array(collect_list(if(total > 1, struct(total, item), NULL))).item AS items"
            ),
        )
        self._all_sets = materialize(
            sets_df.filter(
                f"size >= {min_size} AND size(items) >= {self._least_shared}"
            )
        )
        # Sets with the same `size` and `items` are interchangeable, so keep only `limit` + 1 representatives.
        self._sets = materialize(
            top_by_key(self._all_sets, ["size", "items"], ["basket"], limit + 1, "copy")
        )

    def run(self) -> DataFrame:
        """Search the representatives, then give each remaining duplicate the matches of its last representative."""
        top_k_df = materialize(self._search())
        last_rep_df = self._sets.filter(f"copy > {self._limit}").selectExpr(
            "size", "items", "basket AS stand_in"
        )
        duplicates_df = join_dimension(
            self._all_sets, last_rep_df, ["size", "items"]
        ).filter("basket > stand_in")
        inherited_df = join_dimension(
            duplicates_df, top_k_df.withColumnRenamed("basket", "stand_in"), "stand_in"
        )
        return top_k_df.unionByName(inherited_df.select(top_k_df.columns))

    def _search(self) -> DataFrame:
        """Score a bounded number of candidates per set, then scan hot buckets only where the top k could improve."""
        probes_df = self._meeting_points()
        index_df = probes_df.toDF(
            "signature",
            "partner_class",
            "own_class",
            "other",
            "other_size",
            "other_items_left",
        )
        capped_df = materialize(
            top_by_key(
                index_df,
                _CANDIDATE_JOIN_KEYS,
                ["other_size", "other"],
                HOT_BUCKET_SIZE + 1,
            )
        )
        top_k_df = self._best_of(
            self._short_set_candidates().unionByName(self._met(probes_df, capped_df))
        )
        hot_buckets_df = capped_df.filter(f"rank > {HOT_BUCKET_SIZE}")
        if hot_buckets_df.isEmpty():
            return top_k_df
        top_k_df = materialize(top_k_df)
        extra_candidates_df = self._met(
            self._still_hopeful(probes_df, hot_buckets_df, top_k_df), index_df
        )
        return self._best_of(
            top_k_df.select("basket", "other")
            .unionByName(extra_candidates_df)
            .distinct()
        )

    def _best_of(self, candidates_df: DataFrame) -> DataFrame:
        other_sets_df = self._sets.selectExpr(
            "basket AS other", "size AS other_size", "items AS other_items"
        )
        scored_df = (
            candidates_df.join(other_sets_df, "other")
            .join(self._sets, "basket")
            .withColumn("shared", size(array_intersect("items", "other_items")))
            .selectExpr(
                "basket",
                "other",
                "shared",
                "shared / (size + other_size - shared) AS similarity",
            )
        )
        top_k_df = top_by_key(
            scored_df, ["basket"], ["similarity DESC", "other"], self._limit
        )
        return top_k_df.filter(col("similarity") >= self._threshold).drop("rank")

    def _short_set_candidates(self) -> DataFrame:
        """Find the top candidate pairs among short sets.

        For a given shared subset, smaller sets have higher Jaccard similarity. Keeping only the `limit` + 1 smallest
        sets per subset therefore never drops a better match, no matter how many sets contain that subset.
        """
        items_sql = ", ".join(
            f"if(bit_get(choice, {bit}) = 1, items[{bit}], NULL)"
            for bit in range(SHORT_SET_SIZE)
        )
        subsets_df = (
            repartition_for_fanout(
                self._sets.filter(f"size <= {SHORT_SET_SIZE}"), "basket"
            )
            .selectExpr(
                "*", "explode(sequence(1, shiftleft(1, size(items)) - 1)) AS choice"
            )
            .filter(f"bit_count(choice) >= {self._least_shared}")
            .selectExpr(
                "basket",
                "size",
                "bit_count(choice) AS shared",
                f"xxhash64({items_sql}) AS subset",
            )
        )
        smallest_sets_df = top_by_key(
            subsets_df, ["subset"], ["size", "basket"], self._limit + 1
        )
        index_df = select_once(
            smallest_sets_df, "subset", "basket AS other", "size AS other_size"
        )
        matches_df = (
            join_large(subsets_df, index_df, "subset")
            .filter("basket <> other")
            .selectExpr(
                "basket", "other", "shared / (size + other_size - shared) AS at_least"
            )
            .filter(col("at_least") >= self._threshold)
            .groupBy("basket", "other")
            .agg(expr("max(at_least) AS at_least"))
        )
        return top_by_key(
            matches_df, ["basket"], ["at_least DESC", "other"], self._limit
        ).select("basket", "other")

    def _meeting_points(self) -> DataFrame:
        """Generate prefix-filter join keys for pairs in which at least one set is long.

        Matching sets have similar sizes, and their n rarest shared items fall within a short prefix of each (Wang
        et al., 2012). Sets are therefore joined on size class (0 for short sets) and a `signature` of n prefix
        items. Unrelated sets seldom share several rare items.
        """

        def build_size_class_sql(size_sql: str) -> str:
            return (
                f"CAST(greatest(0, ceil(log2({size_sql} / {SHORT_SET_SIZE}))) AS INT)"
            )

        max_size_sql = f"floor(size / {self._threshold}BD)"
        classes_sql = f"sequence({build_size_class_sql(self._least_shared)}, {build_size_class_sql(max_size_sql)})"
        widths_sql = f"array({', '.join(str(self._signature_width(size_class)) for size_class in range(1, 32))})"
        probes_df = (
            repartition_for_fanout(self._sets, "basket")
            .selectExpr(
                "*",
                f"{build_size_class_sql('size')} AS own_class",
                f"explode({classes_sql}) AS partner_class",
            )
            .filter("own_class + partner_class > 0")
            .selectExpr(
                "*", f"{widths_sql}[greatest(own_class, partner_class) - 1] AS width"
            )
            .selectExpr(
                "*",
                f"size(items) - {self._least_shared} AS spare",
                "-1 AS at",
                "0L AS signature",
            )
        )
        for i in range(MAX_SIGNATURE_ITEMS):
            positions_sql = f"if({i} < width, sequence(at + 1, spare + {i}), array(at))"
            probes_df = probes_df.withColumn("at", explode(expr(positions_sql)))
            probes_df = probes_df.withColumn(
                "signature", expr("xxhash64(signature, items[at])")
            )
        return probes_df.selectExpr(
            *_CANDIDATE_JOIN_KEYS,
            "basket",
            "size",
            "width + size(items) - 1 - at AS items_left",
        )

    def _signature_width(self, size_class: int) -> int:
        """Return the largest signature width allowed by the size class's minimum overlap and `_MAX_SIGNATURES`."""
        max_size = SHORT_SET_SIZE << size_class
        slack = max_size - math.ceil(self._threshold * max_size)
        widths = range(
            1,
            min(MAX_SIGNATURE_ITEMS, math.floor(self._threshold * (max_size // 2 + 1)))
            + 1,
        )
        return max(
            (
                width
                for width in widths
                if math.comb(slack + width, width) <= _MAX_SIGNATURES
            ),
            default=1,
        )

    def _still_hopeful(
        self, probes_df: DataFrame, hot_buckets_df: DataFrame, top_k_df: DataFrame
    ) -> DataFrame:
        """Return the probes whose top k could be improved by the unscanned part of a hot bucket.

        A candidate first found in this bucket shares at most the signature and the items after it, and is no smaller
        than those already scanned. This bound prunes the many postings that add a few skills to one long template.
        """
        cutoffs_df = top_k_df.groupBy("basket").agg(
            expr(f"if(count(*) = {self._limit}, min(similarity), 0) AS to_beat")
        )
        upper_bound = expr(
            "items_left / (size + greatest(other_size, items_left) - items_left)"
        )
        hot_probes_df = probes_df.join(hot_buckets_df, _CANDIDATE_JOIN_KEYS).join(
            cutoffs_df, "basket", "left"
        )
        return hot_probes_df.filter(
            (upper_bound >= self._threshold) & (upper_bound > zeroifnull("to_beat"))
        ).select(probes_df.columns)

    def _met(self, probes_df: DataFrame, index_df: DataFrame) -> DataFrame:
        """Return distinct pairs that share a signature bucket and have enough items left to reach the threshold."""
        max_overlap = least("items_left", "other_items_left")
        positional_filter = (
            max_overlap / (col("size") + col("other_size") - max_overlap)
            >= self._threshold
        )
        pairs_df = (
            join_large(probes_df, index_df, _CANDIDATE_JOIN_KEYS)
            .filter("basket <> other")
            .filter(positional_filter)
        )
        return pairs_df.select("basket", "other").distinct()
