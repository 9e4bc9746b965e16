"""Remove repeated word sequences using a prefix-partitioned suffix tree (Mansour et al., 2011).

The suffix tree of a corpus is too large for one machine, but the subtree under each prefix is independent. Prefixes
are extended until each covers few enough suffixes, and each subtree is built by a single task. Every internal node
at or beyond the minimum length is a repeat, and all its leaves except the earliest are removed. Adjacent matches are
then merged into maximal repeated spans.

Deeper nodes do not affect the result, so suffixes are truncated to the minimum length. To keep them compact, each
word is encoded as one letter: a single byte of its hash. An eight-byte checksum of all the words is appended to
distinguish suffixes whose letters collide.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from joblake.llm.arrays import (
    binary_array,
    byte_view,
    chain,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    sliding_reduce,
    word_symbols,
)
from joblake.llm.corpus import DOC_KEY, shuffle_partitions, unwrap_columns
from joblake.llm.stretches import (
    POSITION_KEY,
    RUN_SCHEMA,
    remove_repeated_runs,
    find_stretches,
)

_POSITION_SCHEMA = "doc_order long, doc_variant long, start long"
_ALPHABET_SIZE = 256
_CHECK_LETTERS = 8
# Lower bound on the group size when it is reduced below the memory limit to make use of all partitions.
_MIN_GROUP_SUFFIXES = 20_000


class Subtree(NamedTuple):
    """A suffix subtree, stored as its sorted leaves and the branch depth (LCP) of each adjacent pair."""

    leaves: pa.Table
    branch_depths: np.ndarray

    @classmethod
    def build(cls, suffixes: pa.Table) -> "Subtree":
        """Build a subtree from suffixes of equal `content` length. Duplicates become sibling leaves, earliest first."""
        leaves = suffixes.sort_by(
            [(name, "ascending") for name in ("content", *POSITION_KEY)]
        )
        letters = byte_view(leaves["content"].combine_chunks())[0].reshape(
            len(leaves), -1
        )
        mismatches = np.pad(
            letters[1:] != letters[:-1], ((0, 0), (0, 1)), constant_values=True
        )
        return cls(leaves, mismatches.argmax(axis=1))

    def deep_nodes(self, min_depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last leaf index under each topmost internal node of depth `min_depth` or more."""
        return find_runs(self.branch_depths >= min_depth, np.zeros(0, int))


class Prefixes(NamedTuple):
    """A partitioning scheme that assigns each suffix to its shortest prefix, among `lengths`, that is not hot.

    A prefix is hot if more suffixes start with it than the group size limit allows.
    """

    window: int
    lengths: list[int]
    crowded: tuple[
        np.ndarray, ...
    ] = ()  # Hash codes of the hot prefixes, one array per prefix length.

    @classmethod
    def uncounted(cls, window: int, num_suffixes: int, limit: int) -> "Prefixes":
        """Create the initial scheme, before any prefixes are counted.

        Lengths start where the average prefix has at most `limit` suffixes; shorter prefixes need not be counted.
        A prefix that is still hot a few letters later is boilerplate, so the last steps are larger.
        """
        min_length = next(
            length
            for length in count(1)
            if num_suffixes <= limit * _ALPHABET_SIZE**length
        )
        max_length = window + _CHECK_LETTERS
        return cls(
            window,
            [
                min_length + extra
                for extra in (0, 1, 2, 3, 7)
                if min_length + extra < max_length
            ]
            + [max_length],
        )

    def codes(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash and the indices of the suffixes under the longest known hot prefixes."""
        codes = np.zeros(len(letters), np.uint64)
        hot_rows = np.arange(len(letters))
        prev_length = 0
        for level, length in enumerate(self.lengths):
            for letter in letters[hot_rows, prev_length:length].T:
                codes[hot_rows] = chain(codes[hot_rows], letter)
            if level == len(self.crowded):
                break
            hot_rows = hot_rows[
                np.isin(codes[hot_rows].view(np.int64), self.crowded[level])
            ]
            prev_length = length
        return codes.view(np.int64), hot_rows

    @property
    def is_crowded_at_full_length(self) -> bool:
        return len(self.crowded) == len(self.lengths)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, max_suffixes: int = 250_000
) -> DataFrame:
    """Remove from `text` every sequence of `min_words` consecutive words that also occurs earlier in the corpus.

    An earlier occurrence starts in an earlier document or at a lower offset in the same one, based on the original
    input. Returns every row, adding `n_words` (before removal), `n_removed` and the removed `spans` (word offsets,
    end-exclusive). Whitespace between remaining words is preserved. `max_suffixes` caps the subtree size per prefix.

    Null or empty texts have no words and are unchanged; long texts are searched in full. Null ids sort last, and
    texts that share an id are ordered by hash. Rows with the same id and text count as one document and get the same
    result. Empty input produces empty output. Other columns are preserved unless a result column has the same name.
    """
    stretches = find_stretches(docs, word_symbols, min_words)
    repeats = _find_repeated_runs(
        stretches.distinct, min_words, max_suffixes
    ).unionByName(stretches.copies)
    result_columns = {
        "text": expr("if(n_removed = 0, row_text, CAST(kept AS STRING))"),
        "n_words": col("n_symbols"),
        "n_removed": col("n_removed"),
        "spans": col("spans"),
    }
    return unwrap_columns(
        remove_repeated_runs(docs, repeats, word_symbols, min_words), result_columns
    )


def _find_repeated_runs(
    stretches: DataFrame, window: int, max_suffixes: int
) -> DataFrame:
    """Return the runs of repeated windows, excluding the first occurrence of each window."""
    total = stretches.selectExpr("coalesce(sum(windows), 0)").first()[0]
    limit = min(
        max_suffixes,
        max(total // shuffle_partitions(stretches.sparkSession), _MIN_GROUP_SUFFIXES),
    )
    prefixes = Prefixes.uncounted(window, total, limit)
    nodes = None
    if total > limit:
        prefixes, nodes = _extend_prefixes(stretches, prefixes, limit)
    # Most prefixes are far below the limit, so several share a group.
    num_groups = max(1, ceil(8 * total / limit))

    def find_repeats(suffixes: pa.Table) -> pa.Table:
        tree = Subtree.build(suffixes)
        first_leaf, last_leaf = tree.deep_nodes(window + _CHECK_LETTERS)
        return tree.leaves.select(POSITION_KEY).take(
            concat_ranges(first_leaf + 1, last_leaf - first_leaf)
        )

    assign_groups = partial(_partition_suffixes, prefixes=prefixes, groups=num_groups)
    suffixes = stretches.mapInArrow(
        assign_groups, f"{_POSITION_SCHEMA}, content binary, group int"
    )
    runs_df = (
        suffixes.groupBy("group")
        .applyInArrow(find_repeats, _POSITION_SCHEMA)
        .selectExpr("*", "1L AS windows")
    )
    if nodes is None:
        return runs_df
    hot_runs_df = stretches.mapInArrow(
        partial(_find_repeats_in_hot_prefixes, prefixes=prefixes, nodes=nodes),
        RUN_SCHEMA,
    )
    return runs_df.unionByName(hot_runs_df)


def _extend_prefixes(
    stretches: DataFrame, prefixes: Prefixes, limit: int
) -> tuple[Prefixes, pa.Table | None]:
    """Iteratively find and extend the hot prefixes, which have more than `limit` suffixes.

    Returns the updated scheme and a table with the hash code and earliest position of each prefix that is still hot
    at full length, or None if there are none. Each length has fewer hot prefixes than there are groups, so the
    collected results stay small relative to the job.
    """
    while True:
        count_fn = partial(_count_prefixes, prefixes=prefixes)
        grouped = stretches.mapInArrow(
            count_fn, f"{_POSITION_SCHEMA}, code long, size long"
        ).groupBy("code")
        totals_df = grouped.agg(
            F.sum("size").alias("size"), F.min(struct(*POSITION_KEY)).alias("earliest")
        )
        is_full_length = len(prefixes.crowded) + 1 == len(prefixes.lengths)
        columns = ["code", "earliest.*"] if is_full_length else ["code"]
        hot_prefixes = (
            totals_df.filter(col("size") > limit)
            .select(columns)
            .toArrow()
            .sort_by("code")
        )
        if not len(hot_prefixes):
            return prefixes, None
        prefixes = prefixes._replace(
            crowded=(*prefixes.crowded, hot_prefixes["code"].to_numpy())
        )
        if is_full_length:
            return prefixes, hot_prefixes


def _count_prefixes(
    batches: Iterator[pa.RecordBatch], prefixes: Prefixes
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "content"):
        sorted_batch = batch.sort_by([(name, "ascending") for name in POSITION_KEY])
        codes, hot_rows = prefixes.codes(
            _build_suffix_matrix(sorted_batch, prefixes.window)
        )
        distinct_codes, first_idx, counts = np.unique(
            codes[hot_rows], return_index=True, return_counts=True
        )
        positions = {
            name: values[hot_rows[first_idx]]
            for name, values in _suffix_positions(sorted_batch).items()
        }
        yield pa.record_batch(positions | {"code": distinct_codes, "size": counts})


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch], prefixes: Prefixes, groups: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "content"):
        letters = _build_suffix_matrix(batch, prefixes.window)
        codes, hot_rows = prefixes.codes(letters)
        content = binary_array(
            letters.ravel(), np.arange(len(letters) + 1) * letters.shape[1]
        )
        suffixes = pa.record_batch(
            _suffix_positions(batch)
            | {"content": content, "group": np.int32((codes >> 32) % groups)}
        )
        if prefixes.is_crowded_at_full_length:
            suffixes = suffixes.take(np.delete(np.arange(len(codes)), hot_rows))
        yield suffixes


def _find_repeats_in_hot_prefixes(
    batches: Iterator[pa.RecordBatch], prefixes: Prefixes, nodes: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated runs under prefixes that are still hot at full length.

    Each such prefix is itself a full-depth node whose earliest leaf is already known, so no shuffle is needed.
    """
    for batch in split_batches(batches, "content"):
        codes, leaves = prefixes.codes(_build_suffix_matrix(batch, prefixes.window))
        positions, node = _suffix_positions(batch), np.searchsorted(
            nodes["code"], codes[leaves]
        )
        is_repeat = np.zeros(len(codes), bool)
        is_repeat[leaves] = np.any(
            [
                positions[name][leaves] != nodes[name].to_numpy()[node]
                for name in POSITION_KEY
            ],
            axis=0,
        )
        start, end = find_runs(
            is_repeat, lengths_to_offsets(batch["windows"].to_numpy())
        )
        yield pa.record_batch(
            {name: values[start] for name, values in positions.items()}
            | {"windows": end - start}
        )


def _suffix_positions(stretches: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return the document key and start offset of every suffix."""
    counts = stretches["windows"].to_numpy()
    doc_keys = {name: np.repeat(stretches[name].to_numpy(), counts) for name in DOC_KEY}
    return doc_keys | {"start": concat_ranges(stretches["start"].to_numpy(), counts)}


def _build_suffix_matrix(stretches: pa.RecordBatch, window: int) -> np.ndarray:
    """Encode each suffix as a row with one hash byte per word, followed by the checksum bytes."""
    words = word_symbols(stretches["content"])
    starts = concat_ranges(words.first[:-1], stretches["windows"].to_numpy())
    checksums = (
        sliding_reduce(words.values, window, chain)[starts]
        .view(np.uint8)
        .reshape(-1, _CHECK_LETTERS)
    )
    return np.hstack(
        [sliding_window_view(words.values.astype(np.uint8), window)[starts], checksums]
    )
