"""Deduplicate long byte substrings using run-length Burrows-Wheeler indexes.

Stretches (runs of consecutive windows) are hash-partitioned into blocks by `family`. This co-locates identical
windows and fills each block with passages and their duplicates, the repetitive input this index is designed for.
Each block is indexed by a single task, which flags its long matches.

A family too large for one block is salted across several. Its unflagged windows are regrouped by longer anchors,
which produces smaller families, and indexed again. In the final pass the anchor is the full window.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from joblake.llm.arrays import (
    byte_symbols,
    find_segment_indices,
    concat_ranges,
    find_runs,
)
from joblake.llm.corpus import DOC_KEY, shuffle_partitions, materialize, unwrap_columns
from joblake.llm.run_index import RunIndex
from joblake.llm.stretches import (
    POSITION_KEY,
    RUN_COLUMNS,
    STRETCH_SCHEMA,
    find_anchored_runs,
    remove_repeated_runs,
    find_stretches,
    deduplicate_stretches,
    build_stretch_batch,
)
from joblake.operators.frames import union_all
from joblake.operators.joins import join_dimension

# Lower bound on the block size when blocks are shrunk below the memory limit to use all partitions.
_MIN_BLOCK_BYTES = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, family_bytes: int = 1 << 19
) -> DataFrame:
    """Add `kept`: the UTF-8 bytes of `text` after removing every `min_bytes` window that also occurs earlier.

    An earlier occurrence starts in a preceding document or at a lower offset in the same one. Occurrences may overlap
    and are matched against the original input. Also adds `n_bytes` (the original length), `n_removed` and the maximal
    removed `spans` (end-exclusive). `kept` is binary because a span may end inside a multi-byte character.
    `family_bytes` limits how much one family contributes to a block.

    Null or empty text has no bytes, and long text is not truncated. Null ids sort last, and ties on id are broken by
    text hash. Rows with the same id and text are treated as one document and get the same result. Empty input gives
    empty output. Other columns are preserved unless an output column has the same name.
    """
    distinct_df, duplicates_df = find_stretches(docs, byte_symbols, min_bytes)
    repeated_run_dfs = [duplicates_df]
    for next_anchor_width in (ceil(3 * min_bytes / 4), min_bytes):
        results_df = materialize(
            _search_blocks(distinct_df, min_bytes, next_anchor_width, family_bytes)
        )
        repeated_run_dfs.append(
            results_df.filter("content IS NULL").select(RUN_COLUMNS)
        )
        unresolved_df = results_df.filter("content IS NOT NULL")
        if unresolved_df.isEmpty():
            break
        distinct_df, duplicates_df = deduplicate_stretches(unresolved_df)
        repeated_run_dfs.append(duplicates_df)

    fields = {
        "n_bytes": "n_symbols",
        "n_removed": "n_removed",
        "spans": "spans",
        "kept": "kept",
    }
    deduplicated_df = remove_repeated_runs(
        docs, union_all(repeated_run_dfs), byte_symbols, min_bytes
    )
    return unwrap_columns(
        deduplicated_df, {name: col(field) for name, field in fields.items()}
    )


def _search_blocks(
    stretches: DataFrame, window: int, next_anchor_width: int, family_bytes: int
) -> DataFrame:
    """Partition stretches into blocks and search each block for duplicate windows.

    Returns the repeated runs (with null `content`) and new stretches for the unresolved windows of salted families.
    """
    size_bytes = F.sum(col("windows") + window)
    total_bytes = stretches.agg(size_bytes).first()[0] or 0
    target_block_bytes = total_bytes // (4 * shuffle_partitions(stretches.sparkSession))
    num_blocks = max(
        1,
        ceil(
            total_bytes
            / min(family_bytes / 2, max(target_block_bytes, _MIN_BLOCK_BYTES))
        ),
    )

    salt_counts_df = stretches.groupBy("family").agg(
        F.ceil(size_bytes / family_bytes).alias("parts")
    )
    joined_df = join_dimension(
        stretches, materialize(salt_counts_df.filter("parts > 1")), "family", "left"
    )
    salt = pmod(xxhash64(*POSITION_KEY), col("parts"))

    def search_block(block: pa.Table) -> pa.Table:
        sorted_block = block.sort_by(
            [(name, "ascending") for name in POSITION_KEY]
        ).combine_chunks()
        return _search(sorted_block.to_batches()[0], window, next_anchor_width)

    by_block = joined_df.withColumn(
        "block", pmod(xxhash64("family", salt), lit(num_blocks))
    ).groupBy("block")
    return by_block.applyInArrow(search_block, STRETCH_SCHEMA)


def _search(block: pa.RecordBatch, window: int, next_anchor_width: int) -> pa.Table:
    symbols = byte_symbols(block["content"])
    is_repeat = RunIndex.build(symbols.data, symbols.first).starts_earlier(window)
    starts, ends = find_runs(is_repeat, symbols.first)
    text_idx = find_segment_indices(starts, symbols.first)
    repeats = {name: block[name].take(text_idx) for name in DOC_KEY}
    repeats |= {
        "start": block["start"].to_numpy()[text_idx] + starts - symbols.first[text_idx],
        "windows": ends - starts,
    }

    is_salted = block["parts"].is_valid().to_numpy(zero_copy_only=False)
    salted_byte_mask = np.repeat(is_salted, np.diff(symbols.first))
    unresolved = _reanchor_stretches(
        block.filter(is_salted), is_repeat[salted_byte_mask], window, next_anchor_width
    )
    return pa.concat_tables(
        [pa.table(repeats), pa.table(unresolved)], promote_options="default"
    )


def _reanchor_stretches(
    stretches: pa.RecordBatch, is_repeat: np.ndarray, window: int, anchor_width: int
) -> pa.RecordBatch:
    """Regroup the windows not flagged as repeats into stretches, using their anchor as the `family` key."""
    symbols = byte_symbols(stretches["content"])
    runs = find_anchored_runs(symbols, window, anchor_width)
    run_numbers = np.zeros(len(is_repeat), np.int64)
    window_starts = concat_ranges(symbols.first[runs.text] + runs.start, runs.windows)
    run_numbers[window_starts] = np.repeat(np.arange(len(runs.text)) + 1, runs.windows)
    run_numbers[is_repeat] = 0

    starts, ends = find_runs(run_numbers, symbols.first)
    run_idx = run_numbers[starts] - 1
    text_idx = runs.text[run_idx]
    columns = {
        "start": starts - symbols.first[text_idx],
        "windows": ends - starts,
        "family": runs.anchor[run_idx],
    }
    reanchored = build_stretch_batch(stretches, symbols, window, text_idx, **columns)
    doc_offsets = pa.array(columns["start"] + stretches["start"].to_numpy()[text_idx])
    return reanchored.set_column(
        reanchored.schema.get_field_index("start"), "start", doc_offsets
    )
