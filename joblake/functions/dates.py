"""Column functions for dates, date keys (YYYYMMDD) and month keys (YYYYMM).

Each function takes a column name. Values are never cast to timestamps, so the session time zone cannot shift a date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EIGHT_DIGITS = r"r'\A(?!0000)[0-9]{8}\z'"
_ISO_DAY = r"r'\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?=T|\z)'"


def iso_to_date_key(column: str) -> Column:
    """Parse an ISO 8601 string into a date key, or null if invalid.

    The time and offset are ignored; the month and day may be unpadded.
    """
    date_sql = f"try_cast(regexp_substr({column}, {_ISO_DAY}) AS DATE)"
    return expr(f"CAST(replace(CAST({date_sql} AS STRING), '-', '') AS INT)")


def date_key_to_date(column: str) -> Column:
    """Parse a string of exactly eight digits (YYYYMMDD) into a date, or null if invalid."""
    iso_date_sql = f"concat_ws('-', substr({column}, 1, 4), substr({column}, 5, 2), substr({column}, 7, 2))"
    return expr(
        f"CASE WHEN {column} RLIKE {_EIGHT_DIGITS} THEN try_cast({iso_date_sql} AS DATE) END"
    )


def date_key(column: str) -> Column:
    """Convert a date to a YYYYMMDD integer."""
    return expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def month_key(column: str) -> Column:
    """Convert a date to a YYYYMM integer."""
    return expr(f"year({column}) * 100 + month({column})")


def split_month_key(column: str) -> dict[str, Column]:
    """Split a month key into `calendar_year` and `month_number` columns."""
    return {
        "calendar_year": expr(f"CAST({column} DIV 100 AS INT)"),
        "month_number": expr(f"{column} % 100"),
    }


def week_start(column: str) -> Column:
    """Truncate a date to the Monday of its week."""
    return expr(f"date_sub({column}, weekday({column}))")
