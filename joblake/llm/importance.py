"""Select documents by importance resampling (DSIR; Xie et al., 2023).

Two bag-of-n-gram models are fitted over hashed features: one to examples of the target text and one to the full raw
corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from joblake.llm.arrays import (
    WORD_BYTES,
    chain,
    split_batches,
    map_slices,
    lengths_to_offsets,
    word_symbols,
)
from joblake.llm.corpus import ship_package_to_workers, materialize, sanitize_text

# Tokens are alphanumeric runs (kind 1, including all non-ASCII bytes) or punctuation runs (kind 2).
_TOKEN_BYTES = WORD_BYTES * np.uint8(
    [1 if value > 127 or chr(value).isalnum() else 2 for value in range(256)]
)
# Log values are fixed-point in units of 1 / _SCALE, so sums are deterministic across batching and retries.
_SCALE = 2**24
_SELECTION_BINS = 4096
_MAX_PRIORITY = 2**63 - 1


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for importance resampling."""

    keep_share: float | None = (
        None  # k as a fraction of all rows. By default k is calibrated on the labels.
    )
    buckets: int = 10_000
    max_labels: int = (
        500_000  # Labels are broadcast, so larger sets are downsampled to this size by id hash.
    )
    seed: int = 42


class _ResamplingResult(NamedTuple):
    scores: DataFrame  # Columns: doc_id, weight and priority.
    priority: Column  # Expression that computes the priority of a document row.
    cut: int  # Minimum priority for a row to be kept.


def score_documents(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return `doc_id`, `log_weight`, `priority` (log weight plus noise) and `kept` for every row.

    `labels` has a `doc_id` and a `quality` of 1 for target text and 0 otherwise. Labels with a null or without a
    matching document are ignored, and conflicting labels resolve to the minimum. With no labels, all rows are kept.

    Null or empty text has log weight 0, and long text is not truncated. The noise is determined by seed, id and text,
    so null or duplicate ids need no special handling. Duplicate rows tie, and all rows tied with the k-th are kept.
    Empty input gives empty output. Other columns are ignored.
    """
    scores_df, _, threshold = _resample(docs, labels, config)
    return scores_df.select(
        "doc_id",
        (col("weight") / _SCALE).alias("log_weight"),
        (col("priority") / _SCALE).alias("priority"),
        (col("priority") >= threshold).alias("kept"),
    )


def select_documents(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows that `score_documents` keeps, with all columns. Texts are rescored to avoid a shuffle."""
    _, priority, threshold = _resample(docs, labels, config)
    return docs.filter(priority >= threshold)


def kth_largest(df: DataFrame, k: int) -> int:
    """Return the k-th largest value of a single integer column, using histogram refinement to avoid a sort."""
    df = df.toDF("value")
    low, high = df.agg(F.min("value"), F.max("value")).first()
    while low < high:
        bin_width = (high - low) // _SELECTION_BINS + 1
        bins = df.filter(col("value").between(low, high)).groupBy(
            expr(f"(value - {low}L) DIV {bin_width}L")
        )
        histogram = bins.agg(F.count("*"), F.min("value"), F.max("value")).collect()
        for _, count, low, high in sorted(histogram, reverse=True):
            if count >= k:
                break
            k -= count
    return low


def _resample(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig
) -> _ResamplingResult:
    ship_package_to_workers(docs.sparkSession)
    labels = _sample_labels(labels, config)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    log_ratios = _compute_log_ratios(
        texts.join(labels, "doc_id", "left"), config.buckets
    )

    @arrow_udf("long")
    def compute_log_weight(texts: pa.Array) -> pa.Array:
        return map_slices(partial(_sum_log_ratios, log_ratios=log_ratios), texts)

    weight = compute_log_weight(sanitize_text())
    noise = _gumbel_noise(config.seed)
    weights_df = materialize(
        docs.select("doc_id", weight.alias("weight"), noise.alias("noise"))
    )
    scores_df = weights_df.selectExpr("doc_id", "weight", "weight + noise AS priority")
    if config.keep_share is None:
        threshold = _calibrate_threshold(scores_df.join(labels, "doc_id"))
    else:
        k = round(config.keep_share * scores_df.count())
        threshold = kth_largest(scores_df.select("priority"), k) if k else _MAX_PRIORITY
    return _ResamplingResult(scores_df, weight + noise, threshold)


def _calibrate_threshold(labeled_df: DataFrame) -> int:
    """Return the lowest threshold that selects no more labeled documents than there are positive examples."""
    num_labeled, num_positive = labeled_df.selectExpr(
        "count(*)", "count_if(is_target)"
    ).first()
    return (
        kth_largest(labeled_df.select("priority"), num_positive + 1) + 1
        if num_positive < num_labeled
        else -_MAX_PRIORITY
    )


def _sample_labels(labels: DataFrame, config: ResamplingConfig) -> DataFrame:
    labels_by_doc = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    resolved_df = labels_by_doc.agg(
        (F.min("quality").cast("double") > 0).alias("is_target")
    )
    return broadcast(
        materialize(
            resolved_df.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_labels)
        )
    )


def _compute_log_ratios(labeled_df: DataFrame, num_buckets: int) -> np.ndarray:
    """Compute log(target probability / raw probability) for every bucket in a single pass over the corpus."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, num_buckets), np.int64)
        for batch in split_batches(batches, "text"):
            features, offsets = _hash_ngram_features(batch["text"], num_buckets)
            in_target = np.repeat(
                batch["is_target"].fill_null(False).to_numpy(zero_copy_only=False),
                np.diff(offsets),
            )
            raw_counts += np.bincount(features.ravel(), minlength=num_buckets)
            target_counts += np.bincount(
                features[:, in_target].ravel(), minlength=num_buckets
            )
        buckets = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": buckets,
                "raw": raw_counts[buckets],
                "target": target_counts[buckets],
            }
        )

    counts_df = labeled_df.select("text", "is_target").mapInArrow(
        count_features, "bucket long, raw long, target long"
    )
    totals = (
        counts_df.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    log_ratios = np.zeros(num_buckets, np.int64)
    if totals.num_rows:
        buckets, raw_counts, target_counts = (
            column.to_numpy() for column in totals.columns
        )
        raw_probs = raw_counts / raw_counts.sum()
        # Smooth toward the raw distribution so that features without evidence are neutral.
        target_probs = (target_counts + num_buckets * raw_probs) / (
            target_counts.sum() + num_buckets
        )
        log_ratios[buckets] = np.rint(np.log(target_probs / raw_probs) * _SCALE)
    return log_ratios


def _hash_ngram_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram and bigram ending at each token, and each text's token offset.

    Bucket 0 pools all bigrams of two identical tokens, since each is too rare to carry a signal on its own.
    """
    symbols = word_symbols(texts, _TOKEN_BYTES)
    prev_tokens = np.concatenate([np.zeros(1, np.uint64), symbols.values])
    prev_tokens[symbols.first] = 0
    tokens = symbols.values
    prev_tokens = prev_tokens[:-1]
    features = 1 + (
        np.stack([tokens, chain(prev_tokens, tokens)]) >> np.uint64(32)
    ).astype(np.int64) % (num_buckets - 1)
    features[1, tokens == prev_tokens] = 0
    return features, symbols.first


def _sum_log_ratios(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    features, offsets = _hash_ngram_features(texts, len(log_ratios))
    return pa.array(
        np.diff(lengths_to_offsets(log_ratios[features].sum(axis=0))[offsets])
    )


def _gumbel_noise(seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", sanitize_text()), 12) + 0.5
    ) / 2**52
    return F.round(-log(-log(uniform)) * _SCALE).cast("long")
