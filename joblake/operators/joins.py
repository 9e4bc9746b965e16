"""Join strategies and referential integrity helpers for parent and child tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from joblake.operators.frames import eval_once

# Tens of megabytes for a table with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension that grows with the data, on keys that may be skewed (e.g. a popular skill).

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime and otherwise splits skewed
    partitions. Skew handling requires both sides to come directly from a shuffle, which a dimension just grouped
    by its join key would skip. Recomputing the key forces that shuffle and also gives AQE exact size statistics.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return fact_df.join(
        dim_df.withColumn(join_keys[0], eval_once(join_keys[0])), join_keys, how
    )


def join_large(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast.

    Use for inputs with long text or exploded rows, whose size the planner badly underestimates from compressed files.
    """
    return left.join(right.hint("merge"), on if isinstance(on, str) else list(on), how)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the limit. Assumes `df` has only a few numeric columns."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def filter_with_parent(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the child rows whose foreign key exists in the parent table."""
    return join_dimension(child_df, parent_df.select(key), key, "left_semi")


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the child rows with no matching parent. Rows with a null foreign key are not considered orphans."""
    non_null_df = child_df.dropna(subset=list(keys))
    return join_dimension(
        non_null_df, parent_df.select(*keys), keys, "left_anti"
    ).select(child_df.columns)


def nullify_deleted_references(
    child_df: DataFrame, deleted_parents_df: DataFrame, key: str
) -> DataFrame:
    """Apply ON DELETE SET NULL: keep all child rows and null out foreign keys that reference a deleted parent."""
    flagged_df = join_dimension(
        child_df, deleted_parents_df.selectExpr(key, "true AS _deleted"), key, "left"
    )
    return flagged_df.withColumn(key, expr(f"if(_deleted, NULL, {key})")).select(
        child_df.columns
    )
