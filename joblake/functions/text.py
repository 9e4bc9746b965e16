"""Text cleaning. Patterns are Unicode aware, since postings are written in Vietnamese and English.

The tag regexes have a second alternative that captures the text after an unclosed '<' so the replacement can restore
it. Without it, every unclosed '<' would rescan the rest of the string, making matching quadratic.
"""

import html
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    regexp_replace,
    when,
)

_TAG_WITHIN_LINE = r"<(?:[^>\n]*+>|(?<=(<))([^>\n]*+))"
_TAG = r"<(?:[^>]++>|([^>]*+))"
_LINE_BREAKS = r"[\n\r]+"
_NON_WORD = r"[^\p{L}\p{N}_]+"
# The characters with the Unicode property White_Space.
_WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def trim_white_space(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends. Unlike `trim`, this includes tabs, line breaks and no-break spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def flatten_lines(text: Column | str) -> Column:
    """Replace each run of line breaks with a space and trim the result."""
    return trim_white_space(regexp_replace(text, _LINE_BREAKS, " "))


def strip_tags(text: Column | str) -> Column:
    """Remove tags, from '<' to the next '>' on the same line. No separator is inserted: 'a<br>b' becomes 'ab'."""
    return regexp_replace(text, _TAG_WITHIN_LINE, "$1$2")


def decode_entities(text: Column | str) -> Column:
    """Decode HTML entities in one pass. Numeric references to control characters and noncharacters are dropped.

    Spark has no built-in for this, so strings containing an ampersand are decoded by an Arrow UDF.
    """

    # Defined locally so that it is pickled by value and executors don't need this package installed.
    @arrow_udf("string")
    def decode(texts: pa.Array) -> pa.Array:
        # Python raises on integers with thousands of digits; eight digits already exceed the largest code point.
        long_entity_re = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
        decoded = [
            value and html.unescape(long_entity_re.sub(r"&#\1", value))
            for value in texts.to_pylist()
        ]
        return pa.array(decoded, texts.type)

    text = col(text) if isinstance(text, str) else text
    return coalesce(decode(when(text.contains("&"), text)), text)


def normalize_nfc(text: Column | str) -> Column:
    """Apply Unicode NFC normalization to compose letters and combining accents. Spark has no built-in for this."""

    @arrow_udf("string")
    def compose(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value and unicodedata.normalize("NFC", value)
                for value in texts.to_pylist()
            ],
            texts.type,
        )

    return compose(text)


def clean_html(text: Column | str) -> Column:
    """Convert HTML to a single line of plain text, preserving nulls.

    Entities are decoded first, so escaped tags are also removed.
    """
    return flatten_lines(strip_tags(decode_entities(text)))


def clean_text(column: str) -> Column:
    """Normalize `column` to lowercase, single-spaced words without tags or punctuation. Null becomes ''."""
    strip_tags_sql = f"if(contains({column}, '>'), regexp_replace({column}, r'{_TAG}', ' $1'), {column})"
    return expr(
        f"coalesce(lower(trim(regexp_replace({strip_tags_sql}, r'{_NON_WORD}', ' '))), '')"
    )


def first_non_empty(preferred: Column | str, fallback: Column | str) -> Column:
    """Return `preferred`, or `fallback` if `preferred` is null or empty."""
    return coalesce(nullif(preferred, lit("")), fallback)
