"""Corpus operators with production settings, each exposed as a function of `(spark, data_dir)`.

These queries produce audit reports: they replace large texts and token lists with counts and digests, which are
enough to compare two runs. Vocabulary files are loaded from the directory set in `TOKENIZER_DIR`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from joblake.llm import bpe
from joblake.llm.byte_repeats import remove_repeated_bytes
from joblake.llm.corpus import sanitize_text, extract_words
from joblake.llm.importance import score_documents
from joblake.llm.line_rules import clean_lines
from joblake.llm.main_text import extract_main_text
from joblake.llm.packing import build_sequences, tokenize_and_chunk, pack_pieces
from joblake.llm.secret_scan import BASE_RULES, find_secrets
from joblake.llm.simhash import near_duplicate_groups
from joblake.llm.suffix_trees import remove_repeated_passages
from joblake.llm.vector_search import fixed_point, top_inner_products
from joblake.operators.frames import ensure_parallelism
from joblake.sources.inputs import input_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2

_PIECE_KEY = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `pages` or `embeddings` with enough partitions for expensive per-row processing."""
    df = spark.read.parquet(input_path(data_dir, table_name))
    return ensure_parallelism(
        df,
        {"documents": "doc_id", "pages": "page_id", "embeddings": "vec_id"}[table_name],
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, "labels"))


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"),
        _tokenizer_path(BYTE_RANKS_FILE),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, whether line cleaning keeps it, and removal counts."""
    return clean_lines(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "lost_chars",
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
        ),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by similarity to those labeled good, and flag whether importance resampling selects it."""
    return score_documents(
        read_table(spark, data_dir, "documents"), read_labels(spark, data_dir)
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence, offset and token id checksum for each document chunk."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs_df: DataFrame) -> DataFrame:
    """Build the `sequence_packing` report for `docs_df`. Token ids are checksummed map-side to avoid shuffling them."""
    return pack_pieces(
        _pieces_with_checksums(docs_df).select(*_PIECE_KEY), SEQUENCE_TOKENS
    )


def packed_sequences(docs_df: DataFrame, pad_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Build the exact sequences described by `packing_manifest`, with token ids, in the `build_sequences` schema."""
    return build_sequences(
        pack_pieces(_pieces_with_checksums(docs_df), SEQUENCE_TOKENS, key=_PIECE_KEY),
        SEQUENCE_TOKENS,
        pad_id,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in previously seen 20-word passages and a digest of the remaining words."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(concat_ws(" ", extract_words(sanitize_text())), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding, with vectors quantized to 1/1024."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", fixed_point("embedding", 1024).alias("vector")
    )
    return top_inner_products(vectors_df, vectors_df.filter("vec_id % 100 = 0"), k=10)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes in previously seen 100-byte substrings and a digest of the remaining bytes."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base-rule match counts and digest, plus all matches formatted as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return concat_ws(
            ",",
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def _pieces_with_checksums(docs_df: DataFrame) -> DataFrame:
    chunks_df = tokenize_and_chunk(
        docs_df,
        _tokenizer_path(WORD_TOKENIZER_FILE),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        by_word=True,
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def _tokenizer_path(file_name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)
