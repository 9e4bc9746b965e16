"""Normalize monthly salaries to USD. Employers quote them in VND or USD, sometimes with the wrong currency label."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when, zeroifnull

from joblake.functions.numbers import to_amount

VND_PER_USD = 25_000
# USD amounts above this threshold are treated as mislabelled VND.
MISLABELLED_USD_THRESHOLD = 1_000_000
# USD amounts below this threshold are placeholders for undisclosed salaries.
SALARY_FLOOR = 250


def _is_vnd(currency_col: str) -> Column:
    return expr(rf"{currency_col} RLIKE r'(?i)\AVND\z'")


def convert_to_usd(amount_col: str, currency_col: str) -> Column:
    """Convert an amount to USD, assuming its currency label is correct. Non-numeric amounts become 0."""
    return zeroifnull(to_amount(amount_col)) / when(
        _is_vnd(currency_col), VND_PER_USD
    ).otherwise(1)


def is_mislabelled(amount_usd: Column) -> Column:
    """Return whether an amount is too large to be a plausible USD salary."""
    return amount_usd > MISLABELLED_USD_THRESHOLD


def convert_mislabelled_vnd(amount_usd: Column) -> Column:
    """Convert mislabelled VND amounts to USD, leaving other amounts unchanged."""
    return amount_usd / when(is_mislabelled(amount_usd), VND_PER_USD).otherwise(1)


def normalize_salary_usd(
    amount_col: str, currency_col: str = "salary_currency"
) -> Column:
    """Convert a salary to USD by its currency label, then correct amounts whose magnitude indicates VND."""
    return convert_mislabelled_vnd(convert_to_usd(amount_col, currency_col))


def normalize_currency_label(currency_col: str = "salary_currency") -> Column:
    """Return the currency label after conversion: VND becomes 'USD' and other labels are unchanged."""
    return when(_is_vnd(currency_col), "USD").otherwise(col(currency_col))
