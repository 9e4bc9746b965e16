"""Tests for clustering vectors stored in blocks."""

import random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from joblake.learning import topics
from joblake.operators import vectors
from joblake.operators.clustering import settle
from joblake.operators.frames import create_local_df
from tests.support import get_physical_plan


def test_term_tables_are_not_broadcast_regardless_of_file_size(spark, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    texts_df = create_local_df(
        spark,
        enumerate(["tax audit", "truck route"] * 3),
        "basket bigint, job_requirement string",
    )
    seeds_df = create_local_df(spark, [(0, 0), (1, 1)], "basket bigint, cluster int")
    assignments_df = settle(topics._vectorize_texts(texts_df), seeds_df, by_angle=True)

    assert dict(assignments_df.select("basket", "cluster").collect()) == {
        basket: basket % 2 for basket in range(6)
    }
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_sums_across_blocks_match_dense_vector_sums(spark, monkeypatch):
    monkeypatch.setattr(vectors, "ENTRIES_PER_BLOCK", 40)
    rng = random.Random(1)
    baskets = [rng.sample(range(9), 3) for _ in range(40)]
    block_vectors = vectors.Vectors(
        create_local_df(
            spark, enumerate([*baskets, [8], []]), "basket bigint, items array<bigint>"
        ),
        create_local_df(
            spark,
            [(item, 1.0 + item) for item in range(8)],
            "item bigint, weight double",
        ),
    )
    labels_df = create_local_df(
        spark,
        [(basket, basket % 2) for basket in range(30)],
        "basket bigint, cluster int",
    )
    actual = np.zeros((2, 8))
    for item, cluster, total in block_vectors.sums(labels_df, ["cluster"]).collect():
        actual[cluster, item] = total

    dense = np.array(
        [[(1.0 + item) * (item in items) for item in range(8)] for items in baskets]
    )
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    assert actual == pytest.approx(
        np.array([dense[cluster:30:2].sum(axis=0) for cluster in range(2)])
    )
    assert sorted(row.basket for row in block_vectors.baskets().collect()) == list(
        range(40)
    )
