import base64
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from joblake.llm import bpe, queries
from joblake.llm.arrays import byte_view
from joblake.llm.pretokenize import piece_offsets
from joblake.operators.frames import create_local_df
from tests.llm.support import (
    make_documents,
    clashing_columns_preserved,
    generate_text,
    sha256,
    read_parquet_rows,
    sorted_tuples,
    vocabulary_path,
    with_clashing_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks_file():
    return vocabulary_path(queries.BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks_file):
    entries = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("'''strevmlldS é語7½!.  \n\t 　́😀", max_size=14), max_size=4))
def test_pretokenization_matches_split_regex(texts):
    data, offsets = byte_view(pa.array(texts, pa.string()))
    pieces = [
        bytes(data[start:end]).decode()
        for start, end in pairwise(piece_offsets(data, offsets))
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


def test_encode_matches_tiktoken_and_round_trips_on_edge_cases(
    spark, ranks_file, library
):
    characters = [
        chr(code)
        for code in [
            *range(0x3100),
            *range(0x3100, 0xD800, 17),
            *range(0xE000, 0x110000, 53),
        ]
    ]
    texts = [
        None,
        "",
        " ",
        "we'll've  'd\n\n x ",
        "a" * 30_001,
        " " * 5000,
        generate_text(1, 250_000),
        "a1".join(characters),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs = with_clashing_columns(make_documents(spark, rows)).selectExpr(
        "*", "'replaced' AS ids"
    )
    encoded = bpe.encode(docs, ranks_file, round_trip=True).collect()

    assert sorted_tuples(row[:2] for row in encoded) == sorted_tuples(
        rows
    ) and clashing_columns_preserved(encoded)
    for row in encoded:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert (
            row.offsets
            == [0, *accumulate(map(len, library.decode_tokens_bytes(row.ids)))][:-1]
        )
        assert row.decoded == (row.text or "").encode()


def test_decode_skips_invalid_token_ids(spark, ranks_file, library):
    ids = library.encode_ordinary("déjà vu")
    ids_df = create_local_df(
        spark, [(ids,), (None,), ([],), ([None, -1, *ids, 10**6],)], "ids array<int>"
    ).coalesce(1)
    expected = ["déjà vu".encode(), b"", b"", "déjà vu".encode()]
    assert [row.decoded for row in bpe.decode(ids_df, ranks_file).collect()] == expected


def test_report_hashes_token_ids_and_decoded_bytes(spark, sample_dir, library):
    expected = [
        (
            doc_id,
            len(ids := library.encode_ordinary(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert sorted_tuples(
        queries.byte_bpe(spark, sample_dir).collect()
    ) == sorted_tuples(expected)
