"""Detect near-duplicate documents with SimHash.

Fingerprints are deduplicated, then bucketed so that any two within the Hamming radius share at least one bucket.
Comparisons within a bucket are bit-sliced. Each task returns a spanning forest instead of all matching pairs, and
Spark merges the forests into connected components.
"""

from itertools import combinations, count
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from joblake.llm.bitslice import find_close_pairs
from joblake.llm.corpus import (
    DOC_KEY,
    doc_key,
    ship_package_to_workers,
    shuffle_partitions,
    materialize,
    sanitize_text,
)
from joblake.operators.components import connected_components
from joblake.operators.joins import join_dimension, join_large

SEED = 42
# Larger buckets are split into tiles of about this many fingerprints, and each pair of tiles is compared separately.
TILE = 2048

_TYPICAL_BUCKET = 256
_MAX_TABLES = 500
_ROWS_PER_CALL = 50_000
_SHINGLES_PER_STEP = 1 << 15


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `fingerprint` and `component_id` for every row.

    Documents are connected if their fingerprints differ in at most `radius` bits. `component_id` is the smallest
    non-null id in the connected component, including the document's own, or null if all its ids are null.

    Null, empty and blank texts have fingerprint 0 and are clustered like any other; long texts are hashed in full.
    Rows that share an id are each evaluated on their own text, and duplicate rows get the same result. Empty input
    produces empty output. Other columns are ignored.
    """
    hashed_df = _compute_fingerprints(docs, shingle_words)
    members_df = _members(hashed_df, radius)
    component_ids_df = members_df.groupBy("component").agg(
        F.min("earliest.doc_id").alias("component_id")
    )
    labels_df = join_dimension(members_df, component_ids_df, "component").select(
        "fingerprint", "component_id"
    )
    return join_dimension(hashed_df, labels_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep only the earliest document, with all its columns, from each `near_duplicate_groups` cluster.

    Ties between rows with the same id and text are broken by a hash of their other columns.
    """
    members_df = _members(_compute_fingerprints(docs, shingle_words), radius)
    canonical_df = (
        members_df.groupBy("component")
        .agg(F.min("earliest").alias("earliest"))
        .select("earliest.*")
    )
    keyed_df = docs.select(struct("*").alias("row"), *doc_key())
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    distinct_df = keyed_df.groupBy(DOC_KEY).agg(min_by("row", tiebreaker).alias("row"))
    return join_large(distinct_df, canonical_df, DOC_KEY, "left_semi").select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters are lowercased.
    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    bounds = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")),
            [len(normalized)],
        ]
    )
    width = min(shingle_words, len(bounds) - 1)
    starts, ends = bounds[:-width] + 1, bounds[width:]
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(starts), _SHINGLES_PER_STEP):
        chunk = slice(offset, offset + _SHINGLES_PER_STEP)
        shingles = zip(starts[chunk].tolist(), ends[chunk].tolist(), strict=True)
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(normalized[start:end], SEED)
                for start, end in shingles
            ],
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)).tobytes(), "little", signed=True
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE
) -> DataFrame:
    """Return edges that connect, directly or transitively, all distinct `fingerprint` values within `radius` bits."""
    if not 0 <= radius < 64:
        raise ValueError(f"The radius must be from 0 to 63 bits, not {radius}")
    ship_package_to_workers(fingerprints.sparkSession)
    total = fingerprints.count()
    masks = _bucket_masks(total, radius)
    keys = [
        xxhash64(lit(table_id), col("fingerprint").bitwiseAND(mask))
        for table_id, mask in enumerate(masks)
    ]
    bucketed_df = fingerprints.select(
        "fingerprint", explode(array(*keys)).alias("bucket")
    )

    hot_buckets_df = (
        bucketed_df.groupBy("bucket")
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    hot_buckets_df = materialize(hot_buckets_df)
    tiled_rows = hot_buckets_df.selectExpr(
        f"coalesce(sum(tiles * tiles), 0) * {tile_size}"
    ).first()[0]
    if tiled_rows:
        bucketed_df = (
            join_dimension(bucketed_df, hot_buckets_df, "bucket", "left")
            .fillna({"tiles": 1})
            .selectExpr(
                "*",
                "pmod(xxhash64(fingerprint), tiles) AS own",
                "explode(sequence(0, tiles - 1)) AS other",
            )
            .selectExpr(
                "fingerprint",
                "xxhash64(bucket, least(own, other), greatest(own, other)) AS bucket",
            )
        )
    num_calls = max(
        ceil((total * len(masks) + tiled_rows) / _ROWS_PER_CALL),
        4 * shuffle_partitions(bucketed_df.sparkSession),
    )

    def build_forest(rows: pa.Table) -> pa.Table:
        return _spanning_forest(rows.sort_by("bucket"), radius)

    grouped = bucketed_df.withColumn("call", pmod("bucket", lit(num_calls))).groupBy(
        "call"
    )
    return grouped.applyInArrow(build_forest, "fingerprint long, linked long")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    ship_package_to_workers(docs.sparkSession)

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return materialize(
        docs.select(
            *doc_key(),
            "doc_id",
            simhash(sanitize_text().cast("binary")).alias("fingerprint"),
        )
    )


def _members(rows: DataFrame, radius: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `earliest` document and its connected `component` label."""
    distinct_df = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY, "doc_id")).alias("earliest")
        )
    )
    labels_df = connected_components(
        find_hamming_edges(distinct_df, radius)
    ).withColumnRenamed("node", "fingerprint")
    return distinct_df.join(labels_df, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _bucket_masks(total: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` bits are equal under at least one mask.

    The bits are split into blocks, and each mask clears `radius` of them. More blocks mean more masks and smaller
    buckets, so the block count grows with the number of fingerprints. It does not affect which matches are found.
    """

    def has_enough_blocks(num_blocks: int) -> bool:
        buckets_are_small = total <= _TYPICAL_BUCKET * 2 ** (
            64 * (num_blocks - radius) / num_blocks
        )
        return (
            buckets_are_small
            or num_blocks == 64
            or comb(num_blocks + 1, radius) > _MAX_TABLES
        )

    num_blocks = next(filter(has_enough_blocks, count(radius + 1)))
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(selected) for selected in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _spanning_forest(rows: pa.Table, radius: int) -> pa.Table:
    """Link each fingerprint to the smallest one it is connected to within these buckets, using union-find.

    `rows` must be sorted by bucket.
    """
    fingerprints = rows["fingerprint"].to_numpy()
    buckets = rows["bucket"].to_numpy()
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in find_close_pairs(
        fingerprints, np.searchsorted(buckets, buckets, "right"), radius
    ):
        left, right = node_ids[left], node_ids[right]
        while (needs_union := roots[left] != roots[right]).any():
            left = roots[left[needs_union]]
            right = roots[right[needs_union]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots[roots], roots):
                roots = roots[roots]
    has_parent = roots != np.arange(len(distinct))
    return pa.table(
        {"fingerprint": distinct[has_parent], "linked": distinct[roots[has_parent]]}
    )
