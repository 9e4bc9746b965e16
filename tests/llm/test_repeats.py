"""Tests for deduplicating word passages with suffix trees and byte strings with run-length indexes."""

import os
from itertools import compress

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from joblake.llm import queries
from joblake.llm.arrays import byte_symbols, byte_view
from joblake.llm.byte_repeats import remove_repeated_bytes
from joblake.llm.run_index import RunIndex
from joblake.llm.stretches import find_anchored_runs
from joblake.llm.suffix_trees import Prefixes, remove_repeated_passages
from tests.llm.brute_force import removed_symbols, flags_to_spans, split_words
from tests.llm.support import (
    make_documents,
    clashing_columns_preserved,
    generate_text,
    repetitive_corpus,
    sha256,
    read_parquet_rows,
    sorted_tuples,
    with_clashing_columns,
)

small_alphabet_documents = st.lists(
    st.text("aab", max_size=40).map(str.encode), min_size=1, max_size=5
)
deterministic_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def expected_span_removals(rows, to_symbols, window):
    """Yield (ID, symbol count, removed count, removed spans, remaining symbols) for each row."""
    removal_masks = removed_symbols(rows, to_symbols, window)
    for row in rows:
        remaining = list(
            compress(
                to_symbols(row[1]),
                (not is_removed for is_removed in removal_masks[row]),
            )
        )
        yield row[0], len(removal_masks[row]), sum(removal_masks[row]), flags_to_spans(
            removal_masks[row]
        ), remaining


def as_words(text):
    return tuple(split_words(text))


def as_bytes(text):
    return (text or "").encode()


@deterministic_settings
@given(small_alphabet_documents, st.integers(1, 9), st.integers(0, 8))
def test_duplicate_windows_share_an_anchor_counted_more_than_once(
    texts, window, length_delta
):
    anchors_by_window = {}
    anchor_counts = {}
    window_positions = []
    for doc_index, start, count, anchor, occurrences in zip(
        *find_anchored_runs(
            byte_symbols(pa.array(texts)), window, max(1, window - length_delta)
        )
    ):
        anchor_counts[anchor] = anchor_counts.get(anchor, 0) + occurrences
        for offset in range(start, start + count):
            anchors_by_window.setdefault(
                texts[doc_index][offset : offset + window], []
            ).append(anchor)
            window_positions.append((doc_index, offset))
    assert window_positions == [
        (doc_index, offset)
        for doc_index, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]
    assert all(
        len(set(anchors)) == 1 and anchor_counts[anchors[0]] >= min(len(anchors), 2)
        for anchors in anchors_by_window.values()
    )


@deterministic_settings
@given(small_alphabet_documents)
def test_matching_statistics_equal_suffix_and_lcp_arrays(texts):
    suffixes = [text[offset:] for text in texts for offset in range(len(text) + 1)]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp_lengths = [
        len(os.path.commonprefix([suffixes[a], suffixes[b]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    positions, lengths = RunIndex.build(
        *byte_view(pa.array(texts))
    ).matching_statistics()
    assert positions.tolist() == suffix_array and lengths.tolist() == [0, *lcp_lengths]


def test_duplicate_documents_add_few_index_runs():
    single_doc_index, duplicated_index = (
        RunIndex.build(*byte_view(pa.array([generate_text(1, 200)] * copies)))
        for copies in (1, 50)
    )
    assert len(duplicated_index.heads) <= len(single_doc_index.heads) + 50


def test_initial_prefix_length_scales_with_corpus_size():
    assert Prefixes.uncounted(20, 0, 1000).lengths == [1, 2, 3, 4, 8, 28]
    assert [
        Prefixes.uncounted(20, n_suffixes, 1000).lengths[0]
        for n_suffixes in (256_000, 256_001)
    ] == [1, 2]
    assert Prefixes.uncounted(20, 10**13, 250_000).lengths == [4, 5, 6, 7, 11, 28]
    assert Prefixes.uncounted(1, 10**13, 250_000).lengths == [4, 5, 6, 7, 9]


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(20, 250_000), (20, 25), (3, 5), (1, 2000)]
)
def test_passage_dedup_matches_brute_force_across_prefix_lengths(
    spark, window, group_suffixes
):
    rows = repetitive_corpus()
    result = remove_repeated_passages(
        with_clashing_columns(make_documents(spark, rows)), window, group_suffixes
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [*map(tuple, row.spans)],
            split_words(row.text),
        )
        for row in result
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        expected_span_removals(rows, as_words, window)
    ) and clashing_columns_preserved(result)


def test_preserves_whitespace_around_remaining_words(spark):
    texts = [
        " a b c ",
        "x\ny a b c\n\nz ",
        " a  b c\tq\n",
        "p\ta b\nc",
        "a b c\n",
        None,
    ]
    result = (
        remove_repeated_passages(make_documents(spark, list(enumerate(texts))), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        " a b c ",
        "x\ny\n\nz ",
        "q\n",
        "p",
        "",
        None,
    ]


@pytest.mark.parametrize(
    ("window", "family_bytes"), [(100, 1 << 19), (100, 600), (7, 3000)]
)
def test_byte_dedup_matches_brute_force_across_group_sizes(spark, window, family_bytes):
    rows = repetitive_corpus()
    result = remove_repeated_bytes(
        with_clashing_columns(make_documents(spark, rows)), window, family_bytes
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            [*map(tuple, row.spans)],
            list(row.kept),
        )
        for row in result
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        expected_span_removals(rows, as_bytes, window)
    ) and clashing_columns_preserved(result)


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = make_documents(spark, [(1, "abc"), (2, "def"), (3, "bcde")])
    assert [row.n_removed for row in remove_repeated_bytes(docs_df, 3).collect()] == [
        0,
        0,
        0,
    ]


def test_substring_dedup_report_matches_brute_force(spark, sample_dir):
    removals = expected_span_removals(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text"), as_words, 20
    )
    expected = [
        (doc_id, n_words, n_removed, sha256(" ".join(remaining)))
        for doc_id, n_words, n_removed, _, remaining in removals
    ]
    assert sorted_tuples(
        queries.substring_dedup(spark, sample_dir).collect()
    ) == sorted_tuples(expected)


def test_suffix_array_dedup_report_matches_brute_force(spark, sample_dir):
    removals = expected_span_removals(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text"), as_bytes, 100
    )
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), sha256(bytes(remaining)))
        for doc_id, n_bytes, n_removed, spans, remaining in removals
    ]
    assert sorted_tuples(
        queries.suffix_array_dedup(spark, sample_dir).collect()
    ) == sorted_tuples(expected)
