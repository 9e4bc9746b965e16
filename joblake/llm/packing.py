"""Pack tokenized documents into fixed-length training sequences with little padding.

`tokenize_and_chunk` splits documents into token chunks, `pack_pieces` assigns each chunk a sequence and offset, and
`build_sequences` concatenates the token ids. Ids are serialized as 4-byte little-endian integers to match the
training shard format.
"""

import os
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from tokenizers import Tokenizer

from joblake.llm.arrays import (
    binary_array,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from joblake.llm.corpus import (
    ship_package_to_workers,
    shuffle_partitions,
    materialize,
    unwrap_columns,
    sanitize_text,
    wrap_columns,
)
from joblake.llm.pack_plan import Recipe, plan_sequences
from joblake.llm.token_cache import Encoder, worker_cache
from joblake.operators.frames import create_local_df

ID_BYTES = 4

_TEXTS_PER_CALL = 2000


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_file: str,
    window: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the result into chunks of at most `window` tokens.

    Each chunk has `doc_id`, `start`, `length`, `ids` and `doc_tokens` (the document's total token count).

    `tokenizer_file` is a `tokenizers` JSON file. The tokenizer adds no special tokens and treats special-token
    strings in the input as plain text. Set `by_word` if the tokenizer discards whitespace and encodes words
    independently; each distinct word is then encoded only once, which is much faster.

    Null or empty text produces only `eos_id`; long text produces multiple chunks. Null or duplicate document ids and
    duplicate rows pass through, and each row is chunked separately. Empty input produces empty output. Other
    columns are ignored.
    """
    ship_package_to_workers(docs_df.sparkSession)
    definition = Path(tokenizer_file).read_bytes()

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            segments, doc_segment_offsets = (
                split_words(batch["text"])
                if by_word
                else (batch["text"], np.arange(len(batch) + 1))
            )
            ids, segment_token_offsets = worker_cache(
                _make_library_encoder, definition
            ).encode(segments)
            doc_offsets = segment_token_offsets[doc_segment_offsets]
            ids = np.insert(ids, doc_offsets[1:], eos_id).astype("<u4")
            doc_tokens = np.diff(doc_offsets) + 1

            chunk_counts = (doc_tokens - 1) // window + 1
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = concat_ranges(0, chunk_counts) * window
            lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
            chunk_token_ids = binary_array(
                ids.view(np.uint8), lengths_to_offsets(lengths) * ID_BYTES
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                doc_tokens[doc_indices],
                chunk_token_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    texts_df = docs_df.select(
        col("doc_id").cast("long"), sanitize_text().cast("binary").alias("text")
    )
    return texts_df.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    chunks_df: DataFrame,
    window: int,
    max_depth: int = 3,
    n_buckets: int = 512,
    key: Sequence[str] = ("*",),
) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and `offset` so that sequences are contiguous and fit `window`.

    Only the `length` column is required; a null or a value outside 1 to `window` raises ValueError. Lengths are
    rounded up into `n_buckets` size buckets, and `plan_sequences` plans from their histogram alone. Chunks in each
    bucket are assigned to its slots in order of a hash of their `key` columns (all columns by default), so the
    result is independent of input order. Duplicate rows each get a slot, and empty input produces empty output.
    Other columns are preserved unless an output column has the same name.
    """
    spark = chunks_df.sparkSession
    n_buckets = min(n_buckets, window)
    size_bucket = expr(
        f"if(length BETWEEN 1 AND {window}, (length * {n_buckets}L - 1) DIV {window} + 1, 0)"
    )
    bucketed_df = materialize(
        wrap_columns(
            chunks_df,
            size_bucket.alias("size"),
            xxhash64(to_json(struct(*key))).alias("lot"),
        )
    )

    histogram = np.zeros(n_buckets + 1, np.int64)
    for row in bucketed_df.groupBy("size").count().collect():
        histogram[row["size"]] = row["count"]
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")
    slots_df = _build_slot_table(spark, plan_sequences(histogram, max_depth))

    join_condition = expr("size = slot_size AND turn >= first_turn AND turn < end_turn")
    assigned_df = _index_within_size(bucketed_df).join(
        broadcast(slots_df), join_condition
    )
    assigned_df = assigned_df.withColumn(
        "sequence_id", expr("first_sequence + (turn - first_turn) DIV per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "turn")
    offset = F.sum("row_length").over(sequence_window) - col("row_length")
    return unwrap_columns(
        assigned_df, {"sequence_id": col("sequence_id"), "offset": offset}
    )


def build_sequences(packed_df: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `window` and chunk `lengths` for attention masking."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(ids, window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def _index_within_size(bucketed_df: DataFrame) -> DataFrame:
    """Add `turn`, a zero-based row index within each size bucket. Buckets are sharded to handle data skew."""
    sharded_df = bucketed_df.withColumn(
        "shard", pmod("lot", lit(shuffle_partitions(bucketed_df.sparkSession)))
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("size").orderBy("shard"))
    shard_offsets_df = (
        sharded_df.groupBy("size", "shard")
        .count()
        .select("size", "shard", (cumulative_count - col("count")).alias("ahead"))
    )
    row_number = F.row_number().over(Window.partitionBy("size", "shard").orderBy("lot"))
    return sharded_df.join(shard_offsets_df, ["size", "shard"]).withColumn(
        "turn", col("ahead") + row_number - 1
    )


def _build_slot_table(spark: SparkSession, plan: Counter[Recipe]) -> DataFrame:
    """Build a lookup table from `turn` ranges to sequences, with one row per recipe and size regardless of chunk count."""
    rows, next_sequence_id = [], 0
    next_index: Counter[int] = Counter()
    for recipe, n_sequences in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(recipe).items():
            rows.append(
                (
                    size,
                    next_index[size],
                    next_index[size] + n_sequences * per_sequence,
                    next_sequence_id,
                    per_sequence,
                )
            )
            next_index[size] += n_sequences * per_sequence
        next_sequence_id += n_sequences
    schema = "slot_size long, first_turn long, end_turn long, first_sequence long, per_sequence long"
    return create_local_df(spark, rows, schema)


def _make_library_encoder(definition: bytes) -> Encoder:
    # Each Spark task has one core, but by default the library starts a thread per machine core, each using extra memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(segments: list[bytes]) -> Iterator[list[int]]:
        for start in range(0, len(segments), _TEXTS_PER_CALL):
            texts = [
                segment.decode()
                for segment in segments[start : start + _TEXTS_PER_CALL]
            ]
            yield from (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            )

    return encode
