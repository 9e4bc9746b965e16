import random

import numpy as np
import pytest

from joblake.llm import queries, simhash
from joblake.llm.bitslice import find_close_pairs
from joblake.operators.components import connected_components
from joblake.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    make_documents,
    clashing_columns_preserved,
    generate_text,
    repetitive_corpus,
    read_parquet_rows,
    sorted_tuples,
    with_clashing_columns,
)


def generate_clustered_fingerprints(seed, count):
    """Generate fingerprints that are either random or a few bit flips from an earlier one.

    This produces transitive matches as well as pairs just outside the Hamming radius.
    """
    rng, fingerprints = random.Random(seed), [0]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
    return sorted(
        {brute_force.to_signed_int64(fingerprint) for fingerprint in fingerprints}
    )


def expected_duplicate_groups(rows):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    components = brute_force.hamming_components(fingerprints, 4)
    canonical_rows = {}
    for row, fingerprint in sorted(
        zip(rows, fingerprints), key=lambda pair: brute_force.document_order(pair[0])
    ):
        canonical_rows.setdefault(min(components[fingerprint]), row)
    return [
        (row, fingerprint, canonical_rows[min(components[fingerprint])])
        for row, fingerprint in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_bit_sliced_search_finds_exactly_the_pairs_within_radius(radius):
    fingerprints = generate_clustered_fingerprints(radius, 300)
    pair_batches = find_close_pairs(
        np.array(fingerprints), np.full(len(fingerprints), len(fingerprints)), radius
    )
    pairs = {
        (a, b)
        for left, right in pair_batches
        for a, b in zip(left.tolist(), right.tolist())
        if a < b
    }
    distances = {
        (a, b): ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        for b in range(len(fingerprints))
        for a in range(b)
    }
    assert pairs == {pair for pair in distances if distances[pair] <= radius}


@pytest.mark.parametrize(("tile", "typical_bucket"), [(10, 256), (2048, 1e-5)])
def test_tiling_and_extra_hash_tables_preserve_connected_components(
    spark, monkeypatch, tile, typical_bucket
):
    monkeypatch.setattr(simhash, "_TYPICAL_BUCKET", typical_bucket)
    fingerprints = generate_clustered_fingerprints("links", 500)
    edges_df = simhash.find_hamming_edges(
        create_local_df(
            spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        ),
        4,
        tile,
    )
    root_by_node = {
        node: min(component)
        for node, component in brute_force.hamming_components(fingerprints, 4).items()
    }
    assert dict(connected_components(edges_df).collect()) == {
        node: root for node, root in root_by_node.items() if node != root
    }


def test_groups_and_drops_near_duplicates_on_edge_cases(spark):
    rows = repetitive_corpus() + [
        (400, "One TWO É"),
        (401, "one\ttwo É"),
        (402, "one two é"),
        (403, generate_text(9, 70_000)),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    expected = expected_duplicate_groups(rows)
    expected_groups = [
        (row[0], brute_force.to_signed_int64(fingerprint), canonical_row[0])
        for row, fingerprint, canonical_row in expected
    ]
    assert sorted_tuples(
        simhash.near_duplicate_groups(docs_df).collect()
    ) == sorted_tuples(expected_groups)

    deduplicated = simhash.drop_near_duplicates(docs_df).collect()
    assert sorted_tuples(row[:2] for row in deduplicated) == sorted_tuples(
        {canonical_row for _, _, canonical_row in expected}
    )
    assert clashing_columns_preserved(deduplicated)


def test_simhash_dedup_report_matches_brute_force(spark, sample_dir):
    groups = expected_duplicate_groups(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (row[0], f"{fingerprint:016x}", canonical_row[0])
        for row, fingerprint, canonical_row in groups
    ]
    assert sorted_tuples(
        queries.simhash_dedup(spark, sample_dir).collect()
    ) == sorted_tuples(expected)
