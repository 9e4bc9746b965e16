"""Detect and redact credentials using only built-in DataFrame functions.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on those. A rule with
no required trigram runs on every document.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    col,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from joblake.llm.corpus import (
    DOC_KEY,
    doc_key,
    unwrap_columns,
    sanitize_text,
    wrap_columns,
)
from joblake.llm.trigrams import MATCH_ALL, find_candidates, postings, trigram_query
from joblake.operators.frames import eval_once
from joblake.operators.joins import join_dimension


class Rule(NamedTuple):
    """A secret detection rule.

    `pattern` is a Java regex that must not match the empty string. A match is reported only if its capture `group`
    has at least `min_chars` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    Rule("url_login", r"://[^\s:/@]{1,100}:[^\s/@]{3,200}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and exclusive `end` (in code points) of each match in `text`.

    Each rule yields its leftmost non-overlapping matches; matches from different rules may overlap. Matches are
    sorted by start, then by rule order. `index` optionally supplies precomputed `trigrams.postings` for `docs`.

    Null or empty texts have no secrets, and long texts are scanned in full. Each row is evaluated on its own text, so
    null ids, duplicate ids and duplicate rows are preserved. Empty input produces empty output. Other columns are
    preserved, except that an existing `secrets` column is replaced.
    """
    return unwrap_columns(
        _scan_documents(docs, rules, index), {"secrets": col("secrets")}
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous span of `text` covered by `find_secrets` matches with `placeholder`.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    has_secrets = size("secrets") > 0
    # Access by position takes linear time in a UTF-8 string but constant time in a character array.
    prepared_df = (
        _scan_documents(docs, rules, None)
        .withColumn("characters", eval_once(when(has_secrets, split("text", ""))))
        .withColumn(
            "covered",
            eval_once(_prefix_scan(concat(array(lit(0)), "secrets.end"), greatest)),
        )
    )

    def slice_text(start: Column, end: Column) -> Column:
        return array_join(F.slice("characters", start + 1, end - start), "")

    def redact_segment(secret: Column, i: Column) -> Column:
        cursor = col("covered")[i]
        return when(
            (i == 0) | (secret.start > cursor),
            concat(slice_text(cursor, secret.start), lit(placeholder)),
        )

    tail = slice_text(element_at("covered", -1), size("characters"))
    redacted = concat(array_join(transform("secrets", redact_segment), ""), tail)
    return unwrap_columns(
        prepared_df, {"text": when(has_secrets, redacted).otherwise(col("row_text"))}
    )


def _scan_documents(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return the wrapped documents with their full sanitized `text` and the `secrets` detected in it."""
    queries = {
        str(rule_id): trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    prefilters = {name: query for name, query in queries.items() if query != MATCH_ALL}
    if index is None:
        index = postings(
            docs, set().union(*(query.trigrams() for query in prefilters.values()))
        )
    joined_df = join_dimension(
        wrap_columns(docs, *doc_key()),
        find_candidates(index, prefilters),
        DOC_KEY,
        "left",
    )

    rule_matches = [
        when(
            array_contains("names", name) if name in prefilters else lit(True),
            _match_rule(rule, int(name)),
        )
        for name, rule in zip(queries, rules, strict=True)
    ]
    kinds = lit([rule.kind for rule in rules])
    sorted_spans = sort_array(flatten(transform("matches", _matches_to_spans)))

    def span_to_secret(span: Column) -> Column:
        return struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return (
        joined_df.withColumn("text", eval_once(sanitize_text("row_text")))
        .withColumn("matches", eval_once(array_compact(array(*rule_matches))))
        .withColumn("secrets", eval_once(transform(sorted_spans, span_to_secret)))
    )


def _match_rule(rule: Rule, rule_id: int) -> Column:
    """Return a struct with the `lengths`, `ends` and `valid` flags of a rule's matches, or null if there are none."""

    def match_lengths(group: int) -> Column:
        return transform(
            regexp_extract_all("text", lit(rule.pattern), group),
            lambda match: F.length(match),
        )

    # Splitting yields the text before each match, plus one trailing element after the last match.
    deltas = zip_with(
        split("text", rule.pattern),
        match_lengths(0),
        lambda gap, length: F.length(gap) + length,
    )
    matches = struct(
        lit(rule_id).alias("rule"),
        match_lengths(0).alias("lengths"),
        _prefix_scan(deltas, lambda left, right: left + right).alias("ends"),
        transform(
            match_lengths(rule.group), lambda length: length >= rule.min_chars
        ).alias("valid"),
    )
    return when(col("text").rlike(rule.pattern), matches)


def _matches_to_spans(matches: Column) -> Column:
    def build_span(length: Column, i: Column) -> Column:
        end = matches.ends[i]
        fields = (
            (end - length).alias("start"),
            matches.rule.alias("rule"),
            end.alias("end"),
        )
        return when(matches.valid[i], struct(*fields))

    return array_compact(transform(matches.lengths, build_span))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array.

    Doubling the stride keeps the cost near linear; appending one element at a time would be quadratic.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_element(value: Column, i: Column) -> Column:
            return when(i >= stride, combine(acc[i - stride], value)).otherwise(value)

        return when(stride < size(acc), transform(acc, combine_element)).otherwise(acc)

    return aggregate(
        lit([2**power for power in range(31)]), values.cast("array<int>"), scan_step
    )
