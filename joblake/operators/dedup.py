"""Deduplication and top-N selection per key, using an explicit sort order.

These functions filter on `row_number`, which Spark plans as a window group limit on both sides of the shuffle: each
map task emits only its top rows per key, so a hot key never overloads one task. Unlike `max_by` over a struct, this
also lets Catalyst prune columns that are unused downstream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. `order_by` takes SQL sort expressions such as 'total DESC'.

    All rows for a key are shuffled to one task, so use this on data that is already aggregated or otherwise bounded.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.withColumn(output_col, expr(f"row_number() OVER ({window})"))


def top_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based position in `rank_col`."""
    return with_row_number(df, keys, order_by, rank_col).filter(
        f"{rank_col} <= {limit}"
    )


def first_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order."""
    return top_by_key(df, keys, order_by, 1, "_rank").drop("_rank")


def last_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row in sort order."""
    return first_by_key(df, keys, [f"{column} DESC" for column in order_by])
