"""Exact top-k inner-product search with vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are hash-partitioned into shards and queries into blocks, and each task searches one shard for one block. It
scans the shard's quantized vectors, one byte per component, to bound every score. Candidates are then scored exactly
in descending order of upper bound, until no remaining one can reach the top k. Spark merges the per-shard results.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from joblake.llm.corpus import ship_package_to_workers, shuffle_partitions, materialize

CELLS = 64

# Below this squared norm, the inner product of two vectors cannot overflow a long.
_MAX_SQUARED_LENGTH = 2.0**62
# Minimum shard size when shards are made smaller than memory allows in order to use all shuffle partitions.
_MIN_SHARD_ROWS = 1024
_BOUNDS_PER_STEP = 1 << 20


class ApproximationFile(NamedTuple):
    """Vectors quantized to grid cells, using approximately equal-frequency bins in each dimension."""

    edges: (
        np.ndarray
    )  # [cell, dimension], with an extra row for the upper edge of the last cell.
    cells: np.ndarray  # [vector, dimension]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "ApproximationFile":
        edges = np.sort(vectors, axis=0)[
            np.linspace(0, len(vectors) - 1, CELLS + 1).astype(int)
        ]
        cells = np.empty(vectors.shape, np.uint8)
        for dimension, values in enumerate(vectors.T):
            cells[:, dimension] = np.searchsorted(edges[1:-1, dimension], values)
        return cls(edges, cells)

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and half-widths of each vector's cell, padded slightly for floating-point error."""
        low, high = (
            np.take_along_axis(edges, self.cells, axis=0)
            for edges in (self.edges[:-1], self.edges[1:])
        )
        return (low + high) / 2, (high - low) / 2 + 1e-10 * np.abs(self.edges).max(
            axis=0
        )


def fixed_point(vector: Column | str, scale: int) -> Column:
    """Convert each component to floor(scale * x), or null if it is non-finite or would overflow a long."""

    def scale_component(component: Column) -> Column:
        value = component.cast("double") * scale
        return when(F.abs(value) < 2.0**63, floor(value))

    return transform(vector, scale_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return up to k highest inner products per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an integer-valued `vector`. Ties are broken by ascending `vec_id`.
    `skip_own` excludes candidates with the same id as the query. `block_values` is the approximate number of
    components per shard or query block.

    Rows are dropped if the id, the vector or any component is null, or if the norm is large enough (2^31) for a score
    to overflow. Shorter and empty vectors are zero-padded. Duplicate candidates each get their own rank. Identical
    queries are deduplicated, while different queries that share an id are ranked separately. The result is empty if
    either input is empty. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package_to_workers(spark)
    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(_filter_valid_vectors(queries).distinct())
    vector_count, vector_dim = _shape(vectors)
    query_count, query_dim = _shape(queries)
    rows_per_block = max(1, block_values // max(vector_dim, query_dim, k))
    num_blocks = max(1, ceil(query_count / rows_per_block))
    shards_for_parallelism = min(
        ceil(shuffle_partitions(spark) / num_blocks), vector_count // _MIN_SHARD_ROWS
    )
    num_shards = max(1, ceil(vector_count / rows_per_block), shards_for_parallelism)

    # Duplicates hash to the same shard. A query can use at most k of them, so shuffle one row with a capped count.
    deduplicated_df = vectors.groupBy("vec_id", "vector").agg(
        least(count("*"), lit(k)).alias("copies")
    )
    vector_shards = _partition_and_replicate(
        deduplicated_df, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    query_blocks = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("variant", xxhash64("vector"))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search(shard.sort_by("vec_id"), block, k, skip_own)

    matches_df = vector_shards.cogroup(
        query_blocks.groupBy("shard", "block")
    ).applyInArrow(
        search_shard,
        "query_id long, variant long, vec_id long, copies long, score long",
    )
    matches_df = matches_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    rank = row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def rerank_candidates(
    query: np.ndarray,
    vectors: np.ndarray,
    candidates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the top k candidate indices and their exact scores, scoring growing batches by descending upper bound."""
    order = np.argsort(-upper_bounds, kind="stable")
    top_k, num_scored = np.zeros((2, 0), np.int64), 0
    while num_scored < len(candidates) and (
        num_scored < k or upper_bounds[order[num_scored]] >= top_k[1, -1]
    ):
        batch = candidates[order[num_scored : max(2 * num_scored, k)]]
        top_k = np.hstack([top_k, [batch, vectors[batch] @ query]])
        top_k = top_k[:, np.lexsort((top_k[0], -top_k[1]))[:k]]
        num_scored += len(batch)
    return top_k


def _search(shard: pa.Table, block: pa.Table, k: int, skip_own: bool) -> pa.Table:
    """Return the top k rows of a shard for each query in a block. The shard must be sorted by id."""
    matches = [np.zeros((3, 0), np.int64)]
    if len(shard) and len(block):
        vectors = _to_matrix(shard["vector"])
        queries = _to_matrix(block["vector"], vectors.shape[1])
        vec_ids = shard["vec_id"].to_numpy()
        query_ids = block["vec_id"].to_numpy()
        centres, half_widths = ApproximationFile.build(vectors).boxes()
        batch_size = max(1, _BOUNDS_PER_STEP // len(vectors))
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            estimates = queries[batch] @ centres.T
            errors = np.abs(queries[batch]) @ half_widths.T
            if skip_own:
                estimates[query_ids[batch, None] == vec_ids] = -np.inf
            effective_k = min(k, len(vectors))
            thresholds = np.partition(estimates - errors, -effective_k, axis=1)[
                :, -effective_k
            ]
            for query_idx, upper_bounds, threshold in zip(
                range(len(queries))[batch], estimates + errors, thresholds, strict=True
            ):
                candidates = np.flatnonzero(
                    upper_bounds >= max(threshold, np.finfo(float).min)
                )
                top_k = rerank_candidates(
                    queries[query_idx], vectors, candidates, upper_bounds[candidates], k
                )
                matches.append(np.vstack([np.full(top_k.shape[1], query_idx), top_k]))
    query_idx, row_idx, scores = np.hstack(matches)
    query_rows = block.select(["vec_id", "variant"]).take(query_idx)
    matched_rows = shard.select(["vec_id", "copies"]).take(row_idx)
    return pa.table(
        [*query_rows.columns, *matched_rows.columns, scores],
        ["query_id", "variant", "vec_id", "copies", "score"],
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors into a zero-padded matrix. Components beyond `width` would be multiplied by zero and are dropped."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "CAST(vec_id AS LONG) AS vec_id",
        "explode(array(CAST(vector AS ARRAY<LONG>))) AS vector",
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )


def _shape(df: DataFrame) -> tuple[int, int]:
    return df.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition and replicate it for every partition on the other side of the cogroup."""
    partition_expr = (
        f"pmod(xxhash64(vec_id, vector), {num_partitions}L) AS {partition_col}"
    )
    return df.selectExpr(
        "*",
        partition_expr,
        f"explode(sequence(0L, {num_replicas - 1}L)) AS {replica_col}",
    )
