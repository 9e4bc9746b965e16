"""Join-based phrase matching that scales to dictionaries of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, split

from joblake.operators.frames import eval_once
from joblake.operators.joins import join_dimension, join_large
from joblake.storage.scratch import materialize

# Cap the number and length of broadcast words, so the broadcast stays bounded for any corpus or dictionary size.
COMMON_WORDS = 10_000
_MAX_COMMON_WORD_LENGTH = 40


def count_phrases(texts_df: DataFrame, phrases_df: DataFrame) -> DataFrame:
    """Count phrase occurrences in each text, including overlaps, and return `id`, `phrase` and `count`.

    `texts_df` has a unique `id` and a `text`; `phrases_df` has distinct `phrase` values. Words in both must be
    separated by single spaces. Each token is joined to the lengths of the phrases that start with it, and only those
    n-grams are extracted and compared. Texts are never duplicated per token, so cost is linear in text length.

    A few thousand words account for most tokens. These use a broadcast join, and only the rest are shuffled.
    """
    texts_df = materialize(texts_df)
    words_col = eval_once(split("text", " ")).alias("words")
    lengths_df = (
        phrases_df.selectExpr(
            "substring_index(phrase, ' ', 1) AS word",
            "size(split(phrase, ' ')) AS length",
        )
        .groupBy("word")
        .agg(expr("collect_set(length) AS lengths"))
    )
    tokenized_df = texts_df.select("id", words_col)
    tokens_df = tokenized_df.selectExpr(
        "id", "size(words) AS word_count", "posexplode(words) AS (start, word)"
    )
    spans_df = (
        _with_lengths(tokens_df, lengths_df)
        .selectExpr(
            "id", "word_count", "start", "explode(coalesce(lengths, array())) AS length"
        )
        .filter("start + length <= word_count")
        # Repartition before aggregating so that no task has to sort the spans of an entire input file.
        .select("id", "start", "length")
        .repartition("id")
        .groupBy("id")
        .agg(expr("collect_list(struct(start, length)) AS spans"))
    )
    ngrams_df = (
        join_large(texts_df, spans_df, "id")
        .select("id", "spans", words_col)
        .selectExpr("id", "words", "inline(spans)")
        .select(
            "id",
            eval_once(expr("array_join(slice(words, start + 1, length), ' ')")).alias(
                "phrase"
            ),
        )
    )
    return join_dimension(
        ngrams_df.groupBy("id", "phrase").count(), phrases_df, "phrase", "left_semi"
    )


def _with_lengths(tokens_df: DataFrame, lengths_df: DataFrame) -> DataFrame:
    """Left join phrase lengths on `word`, using a broadcast for the most frequent words and a shuffle for the rest."""
    word_counts_df = (
        tokens_df.filter(f"length(word) <= {_MAX_COMMON_WORD_LENGTH}")
        .groupBy("word")
        .count()
    )
    top_words_df = materialize(
        word_counts_df.orderBy(desc("count"), "word").limit(COMMON_WORDS).select("word")
    )
    common_tokens_df = tokens_df.join(
        broadcast(join_dimension(top_words_df, lengths_df, "word", "left")), "word"
    )
    rare_tokens_df = tokens_df.join(broadcast(top_words_df), "word", "left_anti")
    return common_tokens_df.unionByName(
        join_dimension(rare_tokens_df, lengths_df, "word", "left")
    )
