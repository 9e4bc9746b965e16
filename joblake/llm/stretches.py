"""Prefilter a corpus to the stretches of text that may contain repeated windows, and remove confirmed repeats.

A window is a fixed number of consecutive symbols (words or bytes) in one document. Its anchor, or minimizer, is the
shorter n-gram within it that has the smallest hash (winnowing; Schleimer et al., 2003). Equal windows have equal
anchors, so a window whose anchor is unique in the corpus cannot be repeated. Adjacent windows usually share an
anchor, and only the anchors are shuffled for counting. The prefilter has no false negatives, but its candidates
still need to be verified.

A stretch is a run of candidate windows, with their text as `content`. Its `family` is a grouping key identifying one
location where its anchors occur. Equal windows always share a family; a passage and its edited copies usually do.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_set,
    expr,
    inline,
    sort_array,
    struct,
)

from joblake.llm.arrays import (
    Symbols,
    binary_array,
    byte_view,
    chain,
    split_batches,
    list_array,
    map_slices,
    lengths_to_offsets,
    find_segment_indices,
    concat_ranges,
    find_runs,
    sliding_reduce,
)
from joblake.llm.corpus import (
    DOC_KEY,
    doc_key,
    ship_package_to_workers,
    materialize,
    sanitize_text,
    wrap_columns,
)
from joblake.operators.joins import join_dimension, join_large

Splitter = Callable[[pa.Array], Symbols]

# The start position of a window, also used as its sort key.
POSITION_KEY = [*DOC_KEY, "start"]
# A run of consecutive windows in one document.
RUN_COLUMNS = [*POSITION_KEY, "windows"]
RUN_SCHEMA = "doc_order long, doc_variant long, start long, windows long"
STRETCH_SCHEMA = f"{RUN_SCHEMA}, family long, content binary"
# Longer runs are split into several stretches, which overlap so that every window is fully contained in one of them.
STRETCH_WINDOWS = 900

_LOW_HALF = np.uint64(2**32 - 1)
_ANCHOR_SLICE_BYTES = 1 << 18


class Stretches(NamedTuple):
    distinct: DataFrame  # The earliest stretch for each distinct content.
    copies: DataFrame  # Runs of the duplicate stretches. All their windows are repeats, so they need no indexing.


class AnchoredRuns(NamedTuple):
    """Maximal runs of consecutive windows that share an anchor."""

    text: np.ndarray
    start: np.ndarray  # Offset within the text.
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: (
        np.ndarray
    )  # Anchor occurrences in the run; above 1, the run may contain repeats of its own windows.


def find_stretches(docs: DataFrame, split: Splitter, window: int) -> Stretches:
    """Find candidate stretches that together cover each occurrence of every repeated window exactly once."""
    if window < 1:
        raise ValueError(f"A window needs at least one symbol, not {window}")
    ship_package_to_workers(docs.sparkSession)
    texts = docs.select(*doc_key(), sanitize_text().cast("binary").alias("text"))
    runs_df = materialize(_find_candidate_runs(texts, split, window))
    extract = partial(_extract_candidate_stretches, split=split, window=window)
    return deduplicate_stretches(
        materialize(
            join_large(texts, runs_df, DOC_KEY).mapInArrow(extract, STRETCH_SCHEMA)
        )
    )


def deduplicate_stretches(df: DataFrame) -> Stretches:
    """Deduplicate stretches by `content`, returning the earliest occurrences and the runs of their duplicates.

    Partial aggregation runs before the shuffle, so this handles any number of copies of a text.
    """
    metadata_columns = [
        *RUN_COLUMNS,
        *(name for name in df.columns if name not in (*RUN_COLUMNS, "content")),
    ]
    earliest_df = df.groupBy("content").agg(
        F.min(struct(*metadata_columns)).alias("earliest")
    )
    distinct_df = materialize(earliest_df.select("earliest.*", "content"))
    return Stretches(
        distinct_df,
        df.select(RUN_COLUMNS).join(
            distinct_df.select(POSITION_KEY), POSITION_KEY, "left_anti"
        ),
    )


def remove_repeated_runs(
    docs: DataFrame, repeats: DataFrame, split: Splitter, window: int
) -> DataFrame:
    """Remove the runs in `repeats` from each text and return the wrapped documents with the results.

    Adds `n_symbols`, `n_removed`, the maximal removed `spans` (as symbol offsets) and the remaining bytes as `kept`.
    """

    @arrow_udf(
        "n_symbols long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    )
    def remove_runs(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        return map_slices(
            partial(_remove_spans, split=split, window=window), texts, repeated
        )

    runs_df = materialize(
        repeats.groupBy(DOC_KEY).agg(
            collect_set(struct("start", "windows")).alias("repeated")
        )
    )
    joined_df = join_large(wrap_columns(docs, *doc_key()), runs_df, DOC_KEY, "left")
    result_df = joined_df.withColumn(
        "cut", remove_runs(sanitize_text("row_text").cast("binary"), "repeated")
    )
    return result_df.select("*", inline(array("cut")))


def find_anchored_runs(
    symbols: Symbols, window: int, anchor_width: int
) -> AnchoredRuns:
    hashes = sliding_reduce(symbols.values, anchor_width, chain)
    # Pack the position into the low 32 bits so ties resolve to the leftmost and anchor occurrences stay distinct.
    minima = sliding_reduce(
        hashes & ~_LOW_HALF | np.arange(len(hashes), dtype=np.uint64),
        window - anchor_width + 1,
        np.minimum,
    )
    start_limits = np.maximum(symbols.first[1:] - window + 1, symbols.first[:-1])
    anchor_pos = (minima & _LOW_HALF).view(np.int64)
    start, end = find_runs(
        anchor_pos + 1,
        np.minimum(np.concatenate([symbols.first, start_limits]), len(anchor_pos)),
    )
    text_idx = find_segment_indices(start, symbols.first)
    valid = start < start_limits[text_idx]
    text_idx, start, windows, anchor = (
        text_idx[valid],
        start[valid],
        (end - start)[valid],
        hashes[anchor_pos[start[valid]]],
    )

    group_starts = np.flatnonzero(_changes(text_idx) | _changes(anchor))
    return AnchoredRuns(
        text_idx[group_starts],
        start[group_starts] - symbols.first[text_idx[group_starts]],
        np.add.reduceat(windows, group_starts),
        anchor[group_starts].view(np.int64),
        np.diff(group_starts, append=len(text_idx)),
    )


def build_stretch_batch(
    keys: pa.RecordBatch,
    symbols: Symbols,
    window: int,
    text: np.ndarray,
    **columns: np.ndarray,
) -> pa.RecordBatch:
    """Build stretch rows from the `start`, `windows` and `family` of runs in the texts identified by `keys`."""
    first_symbols = symbols.first[text] + columns["start"]
    byte_starts = symbols.starts[first_symbols]
    lengths = (
        symbols.ends[first_symbols + columns["windows"] + window - 2] - byte_starts
    )
    content = binary_array(
        symbols.data[concat_ranges(byte_starts, lengths)], lengths_to_offsets(lengths)
    )
    return pa.record_batch(
        {name: keys[name].take(text) for name in DOC_KEY}
        | columns
        | {"content": content}
    )


def _find_candidate_runs(texts: DataFrame, split: Splitter, window: int) -> DataFrame:
    """Return, per document, the sorted runs of windows whose anchor occurs more than once in the corpus."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _ANCHOR_SLICE_BYTES):
            runs = find_anchored_runs(
                split(batch["text"]), window, window // 3 + 1
            )._asdict()
            text_idx = runs.pop("text")
            yield pa.record_batch(
                {name: batch[name].take(text_idx) for name in DOC_KEY} | runs
            )

    runs_df = texts.mapInArrow(
        extract_anchors, f"{RUN_SCHEMA}, anchor long, occurrences long"
    )
    # The text hash in the high bits makes a passage's anchors select the same document. The low bits index
    # sections of 4,096 symbols, which keeps the families of long documents small.
    section = expr("doc_variant & -65536L | shiftright(start, 12) & 65535L")
    totals_df = runs_df.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"), F.min(section).alias("family")
    )
    repeated_anchors_df = totals_df.filter("total > 1").select("anchor", "family")
    runs_by_doc = join_dimension(
        runs_df, repeated_anchors_df.hint("merge"), "anchor"
    ).groupBy(DOC_KEY)
    return runs_by_doc.agg(
        sort_array(collect_set(struct("start", "windows", "family"))).alias("suspects")
    )


def _extract_candidate_stretches(
    batches: Iterator[pa.RecordBatch], split: Splitter, window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        text_idx = np.repeat(
            np.arange(len(batch)), batch["suspects"].value_lengths().to_numpy()
        )
        start, windows, family = (
            field.to_numpy() for field in batch["suspects"].flatten().flatten()
        )
        group_starts = np.flatnonzero(
            _changes(text_idx)
            | _changes(family)
            | (start != np.roll(start + windows, 1))
        )
        merged_windows = np.add.reduceat(windows, group_starts)

        chunk_counts = (merged_windows - 1) // STRETCH_WINDOWS + 1
        run_idx = np.repeat(group_starts, chunk_counts)
        chunk_offsets = concat_ranges(0, chunk_counts) * STRETCH_WINDOWS
        windows = np.minimum(
            np.repeat(merged_windows, chunk_counts) - chunk_offsets, STRETCH_WINDOWS
        )
        columns = {
            "start": start[run_idx] + chunk_offsets,
            "windows": windows,
            "family": family[run_idx],
        }
        yield build_stretch_batch(
            batch, split(batch["text"]), window, text_idx[run_idx], **columns
        )


def _remove_spans(
    texts: pa.Array, repeated: pa.Array, split: Splitter, window: int
) -> pa.Array:
    symbols = split(texts)
    text_offsets = byte_view(texts)[1]
    text_idx = np.repeat(
        np.arange(len(texts)), repeated.value_lengths().fill_null(0).to_numpy()
    )
    start, windows = (field.to_numpy() for field in repeated.flatten().flatten())
    start = start + symbols.first[text_idx]
    start, end = find_runs(
        _coverage_mask(start, start + windows + window - 1, len(symbols.values)),
        symbols.first,
    )
    text_idx = find_segment_indices(start, symbols.first)
    span_offsets = np.searchsorted(start, symbols.first)
    spans = pa.StructArray.from_arrays(
        [start - symbols.first[text_idx], end - symbols.first[text_idx]],
        ["start", "end"],
    )

    # Also remove the whitespace before each span, or after it if the span starts the text.
    at_text_start = start == symbols.first[text_idx]
    at_text_end = end == symbols.first[text_idx + 1]
    next_start = np.where(
        at_text_end, text_offsets[text_idx + 1], symbols.starts[end - at_text_end]
    )
    byte_starts = np.where(
        at_text_start, text_offsets[text_idx], symbols.ends[start - 1]
    )
    byte_ends = np.where(at_text_start, next_start, symbols.ends[end - 1])
    remaining_bytes = np.delete(
        symbols.data, concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    fields = {
        "n_symbols": np.diff(symbols.first),
        "n_removed": np.diff(lengths_to_offsets(end - start)[span_offsets]),
        "spans": list_array(spans, span_offsets),
        "kept": binary_array(
            remaining_bytes,
            text_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    depth_changes = np.zeros(size + 1, np.int32)
    np.add.at(depth_changes, starts, np.int32(1))
    np.add.at(depth_changes, ends, np.int32(-1))
    return np.cumsum(depth_changes[:-1], dtype=np.int32) > 0


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always True."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed
