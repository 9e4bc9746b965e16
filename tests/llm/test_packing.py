import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from joblake.llm import queries
from joblake.llm.pack_plan import enumerate_exact_recipes, plan_sequences, solve_repeats
from joblake.llm.packing import build_sequences, tokenize_and_chunk, pack_pieces
from joblake.operators.frames import create_local_df
from tests.llm.support import (
    make_documents,
    clashing_columns_preserved,
    generate_text,
    read_parquet_rows,
    sorted_tuples,
    vocabulary_path,
    with_clashing_columns,
)


def expected_chunks(rows, file_name, window):
    tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids[start : start + window]), len(ids), ids[
                start : start + window
            ].tobytes()


def pack_without_padding(chunks, window):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        *offsets, end = 0, *accumulate(chunk.length for chunk in sequence_chunks)
        assert [chunk.offset for chunk in sequence_chunks] == offsets and end <= window
    return sequences


def test_enumerates_all_exact_recipes_up_to_max_depth():
    candidates = (
        sizes
        for depth in (1, 2, 3)
        for sizes in combinations_with_replacement(range(20, 0, -1), depth)
    )
    assert sorted(enumerate_exact_recipes(20, 3, 20)) == sorted(
        sizes for sizes in candidates if sum(sizes) == 20
    )


@pytest.mark.parametrize("scale", [3, 1000, 10**10])
def test_repeat_counts_are_optimal_and_plan_has_one_slot_per_chunk(scale):
    histogram = np.append(0, np.random.default_rng(scale).integers(0, scale, 40))
    slots = np.array(
        [
            recipe + (0,) * (3 - len(recipe))
            for recipe in enumerate_exact_recipes(40, 3, 40)
        ]
    )
    weights = np.arange(41) / 40
    repeat_counts = solve_repeats(slots, histogram, weights)
    matrix = np.array(
        [weights * np.bincount(recipe, minlength=41) for recipe in slots]
    ).T
    gradient = matrix.T @ (weights * histogram - matrix @ repeat_counts) / scale
    assert (
        repeat_counts.min() >= 0
        and gradient.max() < 1e-7
        and np.abs(gradient[repeat_counts > 0]).max() < 1e-7
    )

    plan = plan_sequences(histogram, 3)
    slot_counts = Counter()
    for recipe, repeat_count in plan.items():
        assert sum(recipe) <= 40 and repeat_count > 0
        slot_counts.update(
            {size: count * repeat_count for size, count in Counter(recipe).items()}
        )
    assert [slot_counts[size] for size in range(41)] == histogram.tolist()


def test_least_squares_finds_exact_packing_missed_by_best_fit():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert plan_sequences(histogram, 3) == {(4, 3, 3): 600}


@pytest.mark.parametrize(
    ("file_name", "by_word"),
    [(queries.WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_packs_each_token_exactly_once_on_edge_cases(spark, file_name, by_word):
    texts = [
        None,
        "",
        " \n",
        "ΟΔΟΣ Σ İ e ́ it's 12\x1c<|endoftext|>",
        "a " * 63,
        "a " * 64,
        "b" * 3000,
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (4, texts[4]),
        (9, generate_text(1, 20_000)),
    ]
    rows += [(doc_id, generate_text(doc_id, doc_id % 17)) for doc_id in range(10, 200)]
    chunks_df = tokenize_and_chunk(
        with_clashing_columns(make_documents(spark, rows)),
        vocabulary_path(file_name),
        64,
        2,
        by_word,
    )
    packed_df = pack_pieces(chunks_df, 64)
    packed_chunks = packed_df.collect()

    assert sorted_tuples(chunk[:5] for chunk in packed_chunks) == sorted_tuples(
        expected_chunks(rows, file_name, 64)
    )
    expected = [
        (
            sequence_id,
            b"".join(chunk.ids for chunk in sequence_chunks).ljust(256, b"\0"),
            [chunk.length for chunk in sequence_chunks],
        )
        for sequence_id, sequence_chunks in pack_without_padding(
            packed_chunks, 64
        ).items()
    ]
    assert sorted_tuples(
        build_sequences(packed_df, 64, pad_id=0).collect()
    ) == sorted_tuples(expected)


def test_equal_length_chunks_fill_sequences_and_preserve_columns(spark):
    chunks_df = with_clashing_columns(
        spark.range(1000).selectExpr("25 AS length", "'replaced' AS offset")
    )
    packed_chunks = pack_pieces(chunks_df, 100).collect()
    assert len(
        pack_without_padding(packed_chunks, 100)
    ) == 250 and clashing_columns_preserved(packed_chunks)


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_local_df(spark, [(None,), (0,), (8,), (9,)], "length int"), 8
        )


def test_sequence_packing_report_covers_all_tokens_with_low_padding(spark, sample_dir):
    packed_chunks = queries.sequence_packing(spark, sample_dir).collect()
    chunks = expected_chunks(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text"),
        queries.WORD_TOKENIZER_FILE,
        4096,
    )
    expected = [
        (doc_id, start, length, zlib.crc32(ids), total_tokens)
        for doc_id, start, length, total_tokens, ids in chunks
    ]
    assert sorted_tuples(chunk[:5] for chunk in packed_chunks) == sorted_tuples(
        expected
    )
    assert sum(chunk.length for chunk in packed_chunks) >= 0.99 * 4096 * len(
        pack_without_padding(packed_chunks, 4096)
    )
