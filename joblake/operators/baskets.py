"""Frequent itemset mining over baskets of items, such as the skills of each posting."""

from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, expr

from joblake.operators.frames import repartition_for_fanout, union_all
from joblake.operators.joins import join_dimension
from joblake.storage.scratch import materialize

# Pairs are generated from tiles of this many items, which bounds the fan-out of a single row.
TILE_SIZE = 256
_MASK_BITS = 63


class Baskets:
    """Distinct (`basket`, `item`) rows, both bigint. They are materialized because every use takes several passes."""

    def __init__(self, members: DataFrame):
        self.members = materialize(members.select("basket", "item"))

    @cached_property
    def sizes(self) -> DataFrame:
        """The `size` of each basket."""
        return self.members.groupBy("basket").agg(expr("count(*) AS size"))

    def shared_members(self) -> DataFrame:
        """Return the rows of baskets with more than one item, along with the basket's `size`."""
        return join_dimension(self.members, self.sizes.filter("size > 1"), "basket")

    def longest(self, limit: int) -> list[int]:
        """Return the ids of the `limit` largest baskets."""
        return [
            row.basket for row in self.sizes.orderBy(desc("size"), "basket").take(limit)
        ]

    def items(self, mask_baskets: Sequence[int] = ()) -> DataFrame:
        """Return each item's basket count as `total`, and a `mask` with bit n set if `mask_baskets[n]` contains it."""
        position_expr = f"array_position(CAST(array({', '.join(f'{basket}L' for basket in mask_baskets)}) AS ARRAY<BIGINT>), basket)"
        mask_expr = f"shiftrightunsigned(bit_or(shiftleft(1L, CAST({position_expr} AS INT))), 1) AS mask"
        return self.members.groupBy("item").agg(
            expr("count(*) AS total"), expr(mask_expr)
        )

    def lists(self, items: DataFrame, without: Sequence[int]) -> DataFrame:
        """Collect each basket's rows of `items` into `entries`, least frequent first, excluding baskets in `without`.

        Baskets with identical entries are deduplicated into one row, with their count in `copies`.
        """
        joined_df = join_dimension(
            self.members.filter(~col("basket").isin(list(without))), items, "item"
        )
        entries_df = joined_df.groupBy("basket").agg(_sorted_entries("item"))
        return entries_df.groupBy("entries").agg(
            expr("min(basket) AS basket"), expr("count(*) AS copies")
        )


def _sorted_entries(item_col: str) -> Column:
    return expr(
        f"sort_array(collect_list(struct(total, {item_col} AS item, mask))) AS entries"
    )


def co_occurrences(item_lists: DataFrame) -> DataFrame:
    """Explode each sorted list into all pairs where `first` precedes `second`, to be aggregated in the same stage.

    Lists are split into tiles and repartitioned, so the work for a long list is spread across many tasks.
    """
    passthrough_cols = [column for column in item_lists.columns if column != "entries"]
    tiles = (
        item_lists.filter("size(entries) > 1")
        .selectExpr("*", f"explode(sequence(1, size(entries), {TILE_SIZE})) AS _row")
        .selectExpr(
            "*", f"explode(sequence(_row, size(entries), {TILE_SIZE})) AS _column"
        )
        .selectExpr(
            *passthrough_cols,
            "_row",
            "_column",
            f"slice(entries, _row, {TILE_SIZE}) AS firsts",
            f"slice(entries, _column, {TILE_SIZE}) AS seconds",
        )
    )
    return (
        repartition_for_fanout(tiles, *passthrough_cols, "_row", "_column")
        .selectExpr("*", "posexplode(firsts) AS (_i, first)")
        .selectExpr("*", "posexplode(seconds) AS (_j, second)")
        .filter("_row + _i < _column + _j")
        .select(*passthrough_cols, "first", "second")
    )


def _frequent_by_size(
    baskets: Baskets, min_count: int, max_size: int
) -> Iterator[DataFrame]:
    # A frequent itemset must occur in at least one basket outside the min_count - 1 largest. Those baskets can
    # therefore skip candidate generation, whatever their size, and contribute their support through the bitmasks.
    largest_baskets = baskets.longest(min(min_count - 1, _MASK_BITS))
    item_lists = baskets.lists(
        baskets.items(largest_baskets).filter(f"total >= {min_count}"),
        without=largest_baskets,
    )
    for size in range(2, max_size + 1):
        *prefix_cols, first_col, second_col = item_cols = [
            f"item_{position}" for position in range(size)
        ]
        if size < max_size:
            item_lists = materialize(item_lists.filter("size(entries) > 1"))
        candidates = co_occurrences(item_lists).selectExpr(
            "basket",
            "copies",
            *prefix_cols,
            f"first.item AS {first_col}",
            f"second.item AS {second_col}",
            "second.total",
            "first.mask & second.mask AS mask",
        )
        support_df = candidates.groupBy(*item_cols, "mask").agg(
            expr("sum(copies) + bit_count(mask) AS basket_count")
        )
        frequent_df = support_df.filter(f"basket_count >= {min_count}")
        if size < max_size:
            frequent_df = materialize(frequent_df)
            pruned_df = candidates.join(frequent_df, item_cols, "left_semi")
            item_lists = pruned_df.groupBy(
                "basket", "copies", *prefix_cols, first_col
            ).agg(_sorted_entries(second_col))
        yield frequent_df.select(array(*item_cols).alias("items"), "basket_count")


def frequent_itemsets(baskets: Baskets, min_count: int, max_size: int) -> DataFrame:
    """Return every set of 2 to `max_size` `items` found in at least `min_count` baskets, with its exact `basket_count`.

    Uses level-wise Apriori search (Agrawal and Srikant, 1994): a basket generates a candidate only if it contains
    two frequent subsets that are one item smaller. Spark's FPGrowth has no maximum itemset size, so a few
    duplicates of one large basket would make it enumerate all their subsets.
    """
    if min_count < 1 or max_size < 2:
        raise ValueError("min_count must be at least 1 and max_size at least 2")
    return union_all(_frequent_by_size(baskets, min_count, max_size))


def frequent_pairs(baskets: Baskets, min_count: int) -> DataFrame:
    """Return each unordered (`item_a`, `item_b`) pair found in at least `min_count` baskets, with `basket_count`."""
    pairs = frequent_itemsets(baskets, min_count, max_size=2)
    return pairs.selectExpr("items[0] AS item_a", "items[1] AS item_b", "basket_count")
