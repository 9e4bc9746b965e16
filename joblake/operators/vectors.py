"""Sparse vectors of arbitrary dimension, stored in blocks for iterative algorithms.

Each pass shuffles one row per (block, item) instead of one per (vector, item), and each block receives data only for
the items it contains. No vector data goes through the driver. Per-block functions are nested in their callers so that
they are pickled by value and executors don't need this package installed.
"""

from collections.abc import Callable, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from joblake.operators.frames import (
    block_count,
    hash_block_id,
    group_by_block,
    union_all,
)
from joblake.operators.joins import join_large
from joblake.storage.scratch import materialize, release_shuffles

ENTRIES_PER_BLOCK = 2_000_000


class Vectors:
    """One L2-normalized vector per `basket` in `item_lists`, with its distinct `items` proportional to their `weight`.

    Any `item` missing from `weights` is dropped, as is any basket left with no items.
    """

    def __init__(self, item_lists: DataFrame, weights: DataFrame):
        def pack_block(basket_rows: pa.Table, item_weights: pa.Table) -> pa.Table:
            basket_rows = basket_rows.sort_by("basket")
            item_weights = item_weights.sort_by("item")
            item_idx = pc.index_in(
                pc.list_flatten(basket_rows["items"]),
                item_weights["item"].combine_chunks(),
            )
            basket_ids = np.repeat(
                basket_rows["basket"].to_numpy(),
                pc.list_value_length(basket_rows["items"]).to_numpy(),
            )
            baskets, sizes = np.unique(
                basket_ids[item_idx.is_valid().to_numpy()], return_counts=True
            )
            arrays = {"baskets": pa.array(baskets), "sizes": pa.array(sizes)}
            arrays |= {
                "items": item_weights["item"].combine_chunks(),
                "weights": item_weights["weight"].combine_chunks(),
            }
            columns = {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
            columns["places"] = [item_idx.drop_null().to_numpy().tobytes()]
            return pa.table({"block": basket_rows["block"][:1], **columns})

        self.spark = item_lists.sparkSession
        self._item_type = weights.schema["item"].dataType.simpleString()
        self._entries = item_lists.selectExpr("coalesce(sum(size(items)), 0)").first()[
            0
        ]
        self._count = block_count(self.spark, self._entries, ENTRIES_PER_BLOCK)
        item_lists = item_lists.select(
            hash_block_id("basket", self._count), "basket", "items"
        )
        block_items = item_lists.selectExpr(
            "block", "explode(items) AS item"
        ).distinct()
        self._holders = materialize(
            join_large(block_items, weights.select("item", "weight"), "item")
        )
        schema = f"""block int, baskets array<bigint>, sizes array<bigint>,
                     items array<{self._item_type}>, weights array<double>, places binary"""
        packed = (
            group_by_block(item_lists, self._count)
            .cogroup(group_by_block(self._holders, self._count))
            .applyInArrow(pack_block, schema)
        )
        self._blocks = materialize(packed.filter("size(baskets) > 0"))

    def baskets(self) -> DataFrame:
        """Return each `basket` that has a vector."""
        return self._blocks.selectExpr("explode(baskets) AS basket")

    def sums(
        self, labels: DataFrame, keys: Sequence[str], weight_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Sum the vectors grouped by the `keys` columns of `labels`, returning a `total` per group and `item`.

        Each column of `labels` named in `weight_cols` adds a sum of the vectors weighted by that column.
        """

        def aggregate_block(block: SimpleNamespace, block_labels: pa.Table) -> pa.Table:
            values = {"total": block.value} | {
                col: block.value * block_labels[col].to_numpy()[block.owner]
                for col in weight_cols
            }
            entries = pa.table(
                {
                    "place": block.place,
                    **{key: block_labels[key].take(block.owner) for key in keys},
                    **values,
                }
            )
            groups = entries.drop_null().group_by(["place", *keys], use_threads=False)
            aggregated = groups.aggregate([(name, "sum") for name in values])
            sums = {name: aggregated[f"{name}_sum"] for name in values}
            return pa.table(
                {
                    "item": block.items.take(aggregated["place"]),
                    **{key: aggregated[key] for key in keys},
                    **sums,
                }
            )

        sum_cols = ["total", *weight_cols]
        key_fields = [
            f"item {self._item_type}",
            *(f"{key} {dict(labels.dtypes)[key]}" for key in keys),
        ]
        schema = ", ".join([*key_fields, *(f"{name} double" for name in sum_cols)])
        partial_sums = self.map_blocks(
            aggregate_block, schema, labels.select("basket", *keys, *weight_cols)
        )
        return partial_sums.groupBy("item", *keys).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )

    def map_blocks(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        labels: DataFrame,
        item_attrs: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `func` to each block, passing the `labels` of its baskets and, if given, the `item_attrs` of its items.

        A block holds its sorted `baskets` with their `sizes`, its sorted `items`, and its entries in coordinate (COO)
        format: `owner` (basket index), `place` (item index) and `value`. Labels are aligned with the baskets, with
        nulls for any unlabeled `basket`. Item attributes get a `place` column with the index of their `item`.
        """

        def unpack_block(rows: pa.Table) -> tuple[SimpleNamespace, pa.Table]:
            row_idx = pc.index(rows["places"].is_valid(), True).as_py()
            baskets, sizes, items, weights = (
                rows[key][row_idx].values
                for key in ("baskets", "sizes", "items", "weights")
            )
            basket_idx = np.repeat(np.arange(len(sizes)), sizes.to_numpy())
            item_idx = np.frombuffer(rows["places"][row_idx].as_py(), np.int32).astype(
                np.intp
            )
            values = weights.to_numpy()[item_idx]
            values /= np.sqrt(np.bincount(basket_idx, values * values))[basket_idx]
            block = SimpleNamespace(
                baskets=baskets,
                sizes=sizes.to_numpy(),
                items=items,
                owner=basket_idx,
                place=item_idx,
                value=values,
            )
            block_labels = pa.Table.from_struct_array(
                rows["labels"].combine_chunks().flatten()
            )
            return block, block_labels.take(
                pc.index_in(baskets, block_labels["basket"].combine_chunks())
            )

        def apply_with_item_attrs(rows: pa.Table, attrs: pa.Table) -> pa.Table:
            block, block_labels = unpack_block(rows)
            return func(
                block,
                block_labels,
                attrs.append_column("place", pc.index_in(attrs["item"], block.items)),
            )

        if self._entries > ENTRIES_PER_BLOCK:
            release_shuffles(self.spark)
        labels_by_block = labels.groupBy(hash_block_id("basket", self._count)).agg(
            expr("collect_list(struct(*)) AS labels")
        )
        groups = group_by_block(
            union_all([self._blocks, labels_by_block], fill_missing=True), self._count
        )
        if item_attrs is None:
            return groups.applyInArrow(lambda rows: func(*unpack_block(rows)), schema)
        attrs_by_block = join_large(
            self._holders.select("item", "block"), item_attrs, "item"
        )
        return groups.cogroup(group_by_block(attrs_by_block, self._count)).applyInArrow(
            apply_with_item_attrs, schema
        )
