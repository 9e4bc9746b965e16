"""Reusable DataFrame and column helpers."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import array, explode, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from joblake.tables import Tables

# Blocks with fewer entries do not justify the overhead of a separate task.
_MIN_BLOCK_SIZE = 50_000


def eval_once(column: Column | str) -> Column:
    """Evaluate an expression only once per row. Must be a top-level column in `select` or `withColumn`.

    Catalyst inlines a column's expression into every filter on it, including the not-null filters inferred from
    joins, which multiplies the cost of parsing. Wrapping the expression in a generator prevents this.
    """
    return explode(array(column))


def select_once(df: DataFrame, *exprs: str, keep: Sequence[str] = ()) -> DataFrame:
    """Like `selectExpr`, but prevent re-evaluation in filters or for each join match (see `eval_once`).

    The `keep` columns pass through unchanged, which preserves any partitioning on them.
    """
    return df.selectExpr(*keep, f"inline(array(struct({', '.join(exprs)})))")


def with_non_null_column(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add or replace a column and drop the rows where it is null."""
    return df.withColumn(name, eval_once(column)).where(f"{name} IS NOT NULL")


def look_up(values: Iterable[int], index_col: str) -> Column:
    """Look up a value in a short list of integers by the zero-based index in `index_col`."""
    return expr(
        f"array({', '.join(f'{value}L' for value in values)})[CAST({index_col} AS INT)]"
    )


def range_bucket(df: DataFrame, key: str, bits: int) -> Column:
    """Map an integer key to one of 2^`bits` zero-based range buckets, preserving key order.

    Bucket boundaries are approximate quantiles of the keys in `df`, so buckets are roughly balanced even when the
    keys are unevenly distributed. Computing the quantiles triggers an eager scan of the key column.
    """
    probabilities = [i / 2**bits for i in range(1, 2**bits)]
    quantiles_sql = (
        f"approx_percentile({key}, array({', '.join(f'{p}D' for p in probabilities)}))"
    )
    bounds = df.selectExpr(quantiles_sql).first()[0] or [0] * len(probabilities)
    steps = ", ".join(str(2**bit) for bit in reversed(range(bits)))
    bound_sql = (
        f"array({', '.join(f'{value}L' for value in bounds)})[passed + step - 1]"
    )
    return expr(
        f"aggregate(array({steps}), 0, (passed, step) -> if({key} > {bound_sql}, passed + step, passed))"
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `fill_missing` is set, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before a fan-out, using one partition per core or per input file, whichever is more.

    Adaptive query execution (AQE) sizes partitions by input bytes and would use too few tasks for the expanded rows.
    """
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, len(df.inputFiles())),
        *keys,
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file-backed DataFrame for expensive per-row work, but only if it has fewer files than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, key) if len(df.inputFiles()) < num_cores else df


def block_count(spark: SparkSession, num_entries: int, entries_per_block: int) -> int:
    """Choose a block count that caps blocks at about `entries_per_block` and uses all cores given enough data."""
    useful_cores = min(
        spark.sparkContext.defaultParallelism, num_entries // _MIN_BLOCK_SIZE
    )
    return max(1, math.ceil(num_entries / entries_per_block), useful_cores)


def hash_block_id(key: str, num_blocks: int) -> Column:
    """Assign each row a zero-based `block` ID by hashing the key column."""
    return expr(f"CAST(pmod(xxhash64({key}), {num_blocks}) AS INT)").alias("block")


def group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group rows by `block`, with one partition per block.

    The columns are re-aliased because `cogroup` rejects inputs that share a column from the same source table.
    """
    return df.toDF(*df.columns).repartitionById(num_blocks, "block").groupBy("block")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows. Using Arrow yields a local relation that needs no Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def row_counts(tables: Tables) -> dict[str, int]:
    """Count the rows of each table in a single Spark job."""
    if not tables:
        return {}
    tagged_df = union_all(
        df.selectExpr(f"{i} AS table_no") for i, df in enumerate(tables.values())
    )
    counts = dict(tagged_df.groupBy("table_no").count().collect())
    return {name: counts.get(i, 0) for i, name in enumerate(tables)}
