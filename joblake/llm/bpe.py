"""Byte-level BPE tokenization using a tiktoken-format ranks file. Requires no shuffle."""

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from joblake.llm.arrays import (
    binary_array,
    byte_view,
    split_batches,
    list_array,
    lengths_to_offsets,
)
from joblake.llm.corpus import (
    ship_package_to_workers,
    unwrap_columns,
    sanitize_text,
    wrap_columns,
)
from joblake.llm.pretokenize import piece_offsets
from joblake.llm.token_cache import Encoder, worker_cache


def encode(docs: DataFrame, ranks_file: str, round_trip: bool = False) -> DataFrame:
    """Tokenize `text`, adding the token `ids` and their starting byte `offsets`.

    No special tokens are used. With `round_trip`, a `decoded` column holds the ids decoded back to bytes. Null or
    empty text produces no tokens, and long text is not truncated. Rows are processed independently, so null or
    duplicate ids and duplicate rows pass through, and empty input gives empty output. Other columns are preserved
    unless an output column has the same name.
    """
    ship_package_to_workers(docs.sparkSession)
    ranks = Path(ranks_file).read_bytes()
    fields = {"ids": "array<int>", "offsets": "array<int>"} | (
        {"decoded": "binary"} if round_trip else {}
    )

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            (pa.record_batch({"text": texts}) for texts in batches), "text"
        ):
            yield _encode(batch["text"], ranks, round_trip)

    encoded_df = wrap_columns(docs, tokenize(sanitize_text()).alias("tokens"))
    return unwrap_columns(encoded_df, {name: col("tokens")[name] for name in fields})


def decode(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode `ids` into a binary `decoded` column. Null lists, null ids and unknown ids decode to empty bytes."""
    ship_package_to_workers(encoded_df.sparkSession)
    ranks = Path(ranks_file).read_bytes()

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _decode(ids, _build_vocabulary(ranks))

    return encoded_df.withColumn("decoded", decode_ids("ids"))


def merge_pairs(piece: bytes, token_to_rank: dict[bytes, int]) -> list[int]:
    """Encode a piece as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Merging starts from single bytes. A heap of candidate pairs and a linked list of tokens keep the running time
    near linear for pieces of any length.
    """
    if piece in token_to_rank:
        return [token_to_rank[piece]]
    size = len(piece)
    end_by_start = list(
        range(1, size + 1)
    )  # Set to 0 once a token is merged into its predecessor.
    start_by_end = list(range(-1, size))  # Indexed by a token's exclusive end offset.
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := token_to_rank.get(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_by_start[start]
        if not start < middle < end or end_by_start[middle] != end:
            continue
        end_by_start[start], end_by_start[middle], start_by_end[end] = end, 0, start
        if (
            start
            and (rank := token_to_rank.get(piece[start_by_end[start] : end]))
            is not None
        ):
            heapq.heappush(heap, (rank, start_by_end[start], end))
        if (
            end < size
            and (rank := token_to_rank.get(piece[start : end_by_start[end]]))
            is not None
        ):
            heapq.heappush(heap, (rank, start, end_by_start[end]))
    return [
        token_to_rank[piece[start:end]] for start, end in enumerate(end_by_start) if end
    ]


def _encode(texts: pa.Array, ranks: bytes, round_trip: bool) -> pa.Array:
    data, text_offsets = byte_view(texts)
    piece_boundaries = piece_offsets(data, text_offsets)
    ids, piece_id_offsets = worker_cache(_make_bpe_encoder, ranks).encode(
        binary_array(data, piece_boundaries)
    )
    id_offsets = piece_id_offsets[np.searchsorted(piece_boundaries, text_offsets)]

    vocabulary = _build_vocabulary(ranks)
    token_starts = lengths_to_offsets(pc.binary_length(vocabulary).to_numpy()[ids])[:-1]
    token_starts -= np.repeat(text_offsets[:-1], np.diff(id_offsets))
    fields = {
        "ids": list_array(ids, id_offsets),
        "offsets": list_array(token_starts.astype(np.int32), id_offsets),
    }
    if round_trip:
        fields["decoded"] = _decode(fields["ids"], vocabulary)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _decode(id_lists: pa.Array, vocabulary: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(vocabulary) - 1
    data, token_offsets = byte_view(
        vocabulary.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    return binary_array(
        data,
        token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )


def _make_bpe_encoder(ranks: bytes) -> Encoder:
    token_to_rank = _parse_ranks(ranks)
    return lambda pieces: (merge_pairs(piece, token_to_rank) for piece in pieces)


@lru_cache(maxsize=1)
def _build_vocabulary(ranks: bytes) -> pa.Array:
    """Build an array of token bytes indexed by id, with a trailing empty entry for unknown ids."""
    rank_to_token = {rank: token for token, rank in _parse_ranks(ranks).items()}
    return pa.array(
        [rank_to_token.get(rank, b"") for rank in range(max(rank_to_token) + 2)],
        pa.large_binary(),
    )


def _parse_ranks(ranks: bytes) -> dict[bytes, int]:
    entries = (line.split() for line in ranks.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}
