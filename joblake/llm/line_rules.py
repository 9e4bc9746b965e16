"""Line-level quality filtering: drop non-prose lines, then reject documents that lose too much text as a result.

All rules are row-level Spark SQL expressions, so there is no shuffle and no Python runs on the executors.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from joblake.llm.corpus import (
    WHITESPACE,
    WORD,
    unwrap_columns,
    sanitize_text,
    extract_words,
    wrap_columns,
)
from joblake.operators.frames import eval_once

SYMBOLS = "[#*$%&|<>]"
# Terminal punctuation at the end of a line, optionally followed by closing quotes or brackets.
SENTENCE_END = r"""[.!?:;…。！？؟।]["'”’»)\]]*+\s*+$"""
# Delimiters between menu or breadcrumb entries.
MENU_SEPARATORS = "[|›•·]|(?<= )[>/](?= )"
# Lines consisting only of a button label, pagination control or counter.
MENU_LINES = (
    r"(?i)^\W*+(home|menu|search|next|previous|back to top|skip to (main )?content|read more|share( this)?"
    r"|(log|sign) ?(in|out|up)|page \d+( of \d+)?|\d+ (likes?|comments?|shares?|views?))\W*+$"
)
# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE = (
    r"(?i)all rights reserved|©|licensed under|released under the|privacy policy|terms of (use|service)"
    r"|cookie policy|uses? cookies|enable javascript|subscribe to our newsletter|lorem ipsum"
)
REJECT_REASONS = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """Line and document quality thresholds. Ratios are integer percentages so that boundary comparisons are exact."""

    max_notice_chars: int = 200  # Longer lines are exempt from the boilerplate rule.
    min_unpunctuated_words: int = (
        12  # Lines with at least this many words need no terminal punctuation.
    )
    max_symbol_percent: int = (
        15  # Percentage of a line's characters that are symbols or runs of ! or ?.
    )
    max_separator_percent: int = (
        20  # Menu separators as a percentage of a line's word count.
    )
    max_lost_percent: int = (
        30  # Percentage of a document's non-whitespace characters that are removed.
    )
    min_words: int = 50
    max_repeat_percent: int = (
        50  # Percentage of a document's words that are in duplicate trigrams.
    )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add `clean_text`, a `kept` flag and the underlying quality metrics to every row.

    A line is rejected as navigation (a menu, button or counter), as boilerplate (a short notice) or for punctuation
    (a short line without terminal punctuation, or too many symbols). `n_<reason>_lines` counts it under the first
    matching reason. `clean_text` omits rejected lines, and `lost_chars` counts their non-whitespace code points.

    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words in a duplicate trigram) are computed on the original text. `base_failed` flags documents
    with too few words or too many repeated words. A document is kept unless it fails those checks or loses too much
    text. Values exactly at a threshold pass.

    Null or empty text has no words and is not kept, and long text is not truncated. Rows are processed independently,
    so null or duplicate ids and duplicate rows pass through, and empty input gives empty output. Other columns are
    preserved unless an output column has the same name.
    """
    classified_lines = transform(
        split("text", "\n"), lambda line: _classify_line(line, rules)
    )
    metrics = _quality_metrics()
    metrics_df = (
        wrap_columns(docs, sanitize_text().alias("text"))
        .withColumn("lines", eval_once(classified_lines))
        .withColumn("words", eval_once(extract_words("text")))
        .withColumn("windows", eval_once(_sorted_windows(col("words"))))
        .select(
            "*",
            inline(
                array(
                    struct(
                        *(
                            metric.cast("long").alias(name)
                            for name, metric in metrics.items()
                        )
                    )
                )
            ),
        )
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * col("lost_chars") <= rules.max_lost_percent * col("word_chars")),
        "clean_text": array_join(
            F.filter("lines", lambda line: line.fault.isNull())["text"], "\n"
        ),
    }
    return unwrap_columns(
        metrics_df, {name: col(name) for name in metrics} | result_columns
    )


def _classify_line(line: Column, rules: LineRules) -> Column:
    """Return a struct of the line's `text` and rejection reason (`fault`), which is null for prose and blank lines.

    Each rule starts with a cheap check that short-circuits for most prose, so the expensive regexes rarely run.
    """
    num_separators = _count(line, MENU_SEPARATORS)
    too_many_separators = (num_separators >= 2) & (
        100 * num_separators > rules.max_separator_percent * _count(line, WORD)
    )
    is_menu = _contains_any(line, "|›•·>/") & too_many_separators
    is_boilerplate = (length(line) <= rules.max_notice_chars) & line.rlike(BOILERPLATE)
    is_short = ~line.rlike(rf"^(?:\s*+\S++){{{rules.min_unpunctuated_words}}}")
    num_symbols = _char_count(line) - _char_count(
        regexp_replace(line, f"{SYMBOLS}+|[!?]{{2,}}", "")
    )
    has_symbols = _contains_any(line, "!?") | line.rlike(SYMBOLS)
    too_many_symbols = has_symbols & (
        100 * num_symbols > rules.max_symbol_percent * _char_count(line)
    )
    reject_reason = (
        when(~line.rlike(WORD), None)
        .when(is_menu | line.rlike(MENU_LINES), "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_short & ~line.rlike(SENTENCE_END) | too_many_symbols, "punctuation")
    )
    return struct(line.alias("text"), reject_reason.alias("fault"))


def _quality_metrics() -> dict[str, Column]:
    non_blank_lines = F.filter("lines.text", lambda line: line.rlike(WORD))
    rejected_lines = F.filter("lines", lambda line: line.fault.isNotNull())["text"]
    return {
        "n_words": size("words"),
        "word_chars": _char_count(concat_ws("", "words")),
        "n_symbols": _count(col("text"), SYMBOLS),
        "n_dup_lines": size(non_blank_lines) - size(array_distinct(non_blank_lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "lost_chars": _char_count(
            regexp_replace(concat_ws("", rejected_lines), WHITESPACE, "")
        ),
    } | {
        f"n_{reason}_lines": _count_rejected_lines(reason) for reason in REJECT_REASONS
    }


def _sorted_windows(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""

    def build_trigram(word: Column, pos: Column) -> Column:
        return struct(
            concat_ws(" ", word, words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        )

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), build_trigram)
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def has_duplicate(trigram: Column, idx: Column) -> Column:
        return (get(trigrams, idx - 1).words == trigram.words) | (
            get(trigrams, idx + 1).words == trigram.words
        )

    word_positions = transform(
        F.filter(trigrams, has_duplicate)["at"],
        lambda pos: array(pos, pos + 1, pos + 2),
    )
    return size(array_distinct(flatten(word_positions)))


def _count_rejected_lines(reason: str) -> Column:
    return size(F.filter("lines.fault", lambda line_reason: line_reason == reason))


def _contains_any(text: Column, characters: str) -> Column:
    return reduce(or_, map(text.contains, characters))


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _char_count(text: Column) -> Column:
    return length(text).cast("long")
