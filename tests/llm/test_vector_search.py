import math
import random

import numpy as np
import pytest

from joblake.llm import queries
from joblake.llm.vector_search import (
    ApproximationFile,
    fixed_point,
    rerank_candidates,
    top_inner_products,
)
from joblake.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.support import read_parquet_rows, sorted_tuples, with_clashing_columns


def create_vectors_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id long, vector array<long>")
    )


def test_error_bounds_hold_and_prune_most_exact_vector_reads():
    class ReadCountingStore:
        reads = 0

        def __getitem__(self, indices):
            self.reads += len(indices)
            return vectors[indices]

    vectors = np.random.default_rng(1).normal(0, 128, (5000, 32)).astype(np.int64)
    query, store = vectors[0], ReadCountingStore()
    centres, half_widths = ApproximationFile.build(vectors).boxes()
    error_bounds = half_widths @ np.abs(query)
    assert (np.abs(vectors @ query - centres @ query) <= error_bounds).all()

    top_indices, _ = rerank_candidates(
        query, store, np.arange(5000), centres @ query + error_bounds, 10
    )
    assert (
        top_indices.tolist()
        == np.argsort(-vectors @ query, kind="stable")[:10].tolist()
        and store.reads < 500
    )


@pytest.mark.parametrize("block_values", [1 << 20, 120])
def test_ties_and_edge_cases_match_brute_force_across_block_sizes(spark, block_values):
    rng = random.Random(1)
    rows = [(vec_id, [rng.randint(-2, 2) for _ in range(4)]) for vec_id in range(200)]
    rows += [
        (300, []),
        (301, [5]),
        (302, [1, 1, 1, 1, 9, 9]),
        (303, [2**30, 1, 0, 0]),
        (304, [2**30, 0, 0, 1]),
    ]
    rows += [(305, [3, 3, 3, 3])] * 7 + [(305, [0, 0, 4, 0])]
    query_rows = rows[::10] + rows[200:]
    invalid_rows = [
        (None, [9, 9, 9, 9]),
        (400, None),
        (401, [9, None, 9, 9]),
        (402, [2**40, 0, 0, 0]),
    ]
    input_dfs = create_vectors_df(spark, rows + invalid_rows), create_vectors_df(
        spark, query_rows + invalid_rows
    )
    result_df = top_inner_products(*input_dfs, k=5, block_values=block_values)
    distinct_queries = {(vec_id, tuple(vector)) for vec_id, vector in query_rows}
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        brute_force.top_inner_products(rows, distinct_queries, 5)
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = create_vectors_df(spark, [(1, [1]), (2, [-3])])
    assert sorted_tuples(top_inner_products(vectors_df, vectors_df, 10).collect()) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert top_inner_products(vectors_df, vectors_df, 10, skip_own=False).count() == 4


def test_fixed_point_floors_components_and_nulls_non_finite_values(spark):
    embeddings_df = create_local_df(
        spark,
        [([0.5, -0.0001, math.nan, -math.inf, 1e30, None],)],
        "embedding array<float>",
    )
    assert embeddings_df.select(fixed_point("embedding", 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_exact_top_k_report_matches_brute_force(spark, sample_dir):
    embeddings = read_parquet_rows(sample_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(1024 * value) for value in vector])
        for vec_id, vector in embeddings
    ]
    expected = brute_force.top_inner_products(
        rows, [row for row in rows if row[0] % 100 == 0], 10
    )
    assert sorted_tuples(
        queries.exact_top_k(spark, sample_dir).collect()
    ) == sorted_tuples(expected)
