"""Parse numbers from dirty strings. Non-numeric values become null, even in ANSI mode.

Each parser takes the name of a string column or nested field, such as `job_function.job_function_id`.
Values are validated with regexes before casting: Spark's casts are too permissive ('12d', 'inf'), and a
failing `try_cast` costs an exception per row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Fast path: nearly all ids match this pattern and need no further validation.
_PLAIN_DIGITS = r"r'\A[0-9]{1,18}\z'"
_SIGNED_DIGITS = r"r'(?U)\A\s*+([+-]?[0-9]++)\s*+\z'"
_DECIMAL = r"r'\A *+[+-]?(?=\.?[0-9])[0-9]*+\.?[0-9]*+(?:[eE][+-]?[0-9]++)? *+\z'"
_ZERO = r"r'\A[^1-9eE]*+(?:[eE]|\z)'"
# No 64-bit integer has 20 significant digits or needs a five-digit exponent.
_TOO_PRECISE = r"r'\A[^1-9]*+(?:[0-9]\.?){19}[0.]*+[1-9]|[eE][+-]?0*+[0-9]{5}'"


def to_integer(column: str) -> Column:
    """Parse optionally signed digits as a BIGINT, ignoring surrounding whitespace: '007' is 7, '7.0' is null."""
    return expr(f"""
        CASE WHEN {column} RLIKE {_PLAIN_DIGITS} THEN CAST({column} AS BIGINT)
             WHEN {column} RLIKE {_SIGNED_DIGITS} THEN try_cast(regexp_extract({column}, {_SIGNED_DIGITS}) AS BIGINT)
        END""")


def to_id(column: str) -> Column:
    """Parse a 64-bit integer in any decimal notation: ' 12 ', '012', '12.0' and '1.2e1' are all 12.

    The value is first cast to DECIMAL(38, 19), which represents every candidate exactly, so ids beyond 2^53 lose
    no precision. Only an all-zero fractional part is stripped; any other fails the final cast and yields null.
    """
    decimal_sql = f"CAST(try_cast({column} AS DECIMAL(38, 19)) AS STRING)"
    return expr(f"""
        CASE WHEN {column} RLIKE {_PLAIN_DIGITS} THEN CAST({column} AS BIGINT)
             WHEN {column} NOT RLIKE {_DECIMAL} THEN NULL
             WHEN {column} RLIKE {_ZERO} THEN 0
             WHEN {column} RLIKE {_TOO_PRECISE} THEN NULL
             ELSE try_cast(regexp_replace({decimal_sql}, r'([1-9][0-9]*)[.]0+$', '$1') AS BIGINT)
        END""")


def to_amount(column: str) -> Column:
    """Parse a finite DOUBLE. A sign, an exponent and surrounding spaces are allowed; thousands separators are not."""
    amount_sql = f"CAST({column} AS DOUBLE)"
    return expr(
        f"CASE WHEN {column} NOT RLIKE {_DECIMAL} THEN NULL WHEN abs({amount_sql}) < 'inf' THEN {amount_sql} END"
    )


def null_if_below(value: Column, min_value: float) -> Column:
    """Replace values below `min_value` with null (unknown)."""
    return when(value >= min_value, value)


def null_if_above(value: Column, max_value: float) -> Column:
    """Replace values above `max_value` with null (unknown)."""
    return when(value <= max_value, value)
