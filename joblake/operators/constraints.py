"""Validate key constraints across a set of tables in a single pass.

Running one query per check would scan the largest table once per key and join it to each parent. Instead, each
table is scanned once and emits its key values. A parent key and all foreign keys that reference it are counted
together, so one aggregation evaluates every check, and map-side partial aggregation handles hot keys.

Keys take a few bytes in a file or shuffle but over a hundred during aggregation, so large tables are first split
into more partitions than Spark would use by default. This also co-locates equal keys, so an unreferenced key is
validated within those partitions, and only its duplicate and null values are shuffled again.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from joblake.operators.frames import union_all
from joblake.storage.files import HadoopFileSystem
from joblake.tables import Tables

logger = logging.getLogger(__name__)

# Target input file size per key-counting task.
FILE_BYTES_PER_TASK = 8 * 1024 * 1024
# Composite keys that differ only in their last column are co-located, in blocks of this many consecutive values.
_KEY_BLOCK_SIZE = 2**16


class Key(NamedTuple):
    """Integer columns of a table that identify or reference a row."""

    table: str
    columns: tuple[str, ...]


class Check(NamedTuple):
    """A constraint on a key.

    `violations` is a SQL template for the violation count of one key value. It may use `{rows}` and `{parent_rows}`,
    the value's row counts in the checked and parent tables, and `has_null`. It must evaluate to 0 for a value that
    has no nulls and occurs exactly once in both the key and its parent.
    """

    kind: str
    key: Key
    parent: Key
    violations: str


def primary_key(table: str, *columns: str) -> Check:
    """Build a check that counts rows whose key contains a null or is duplicated."""
    key = Key(table, columns)
    return Check("primary_key", key, key, "if(has_null OR {rows} > 1, {rows}, 0)")


def unique(table: str, column: str) -> Check:
    """Build a check that counts non-null values occurring more than once."""
    key = Key(table, (column,))
    return Check("unique", key, key, "if(NOT has_null AND {rows} > 1, 1, 0)")


def not_null(table: str, column: str) -> Check:
    """Build a check that counts rows where the column is null."""
    key = Key(table, (column,))
    return Check("not_null", key, key, "if(has_null, {rows}, 0)")


def foreign_key(
    table: str, column: str, parent_table: str, parent_column: str | None = None
) -> Check:
    """Build a check that counts orphaned rows, whose non-null value is missing from the parent table."""
    key = Key(table, (column,))
    parent = Key(parent_table, (parent_column or column,))
    return Check(
        "foreign_key", key, parent, "if(NOT has_null AND {parent_rows} = 0, {rows}, 0)"
    )


def relationship(
    table: str, column: str, parent_table: str, parent_column: str | None = None
) -> Check:
    """Build a foreign key check reported under its schema test name, `relationships`."""
    return foreign_key(table, column, parent_table, parent_column)._replace(
        kind="relationships"
    )


def run_checks(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with table_name, check_kind, column_names, violations and passed.

    Checks that depend on a missing table are skipped with a warning and have null `violations` and `passed`.
    """
    required_tables = {
        key.table for check in checks for key in (check.key, check.parent)
    }
    missing_tables = {
        table for table in required_tables if not _table_exists(tables, table)
    }
    for table in sorted(missing_tables):
        logger.warning(
            "Table %s is missing; the checks that need it are skipped", table
        )
    runnable_checks = [
        check
        for check in checks
        if missing_tables.isdisjoint((check.key.table, check.parent.table))
    ]

    # A key group (the `family` column) is a parent key, as member 0, followed by the keys that reference it.
    parent_keys = list(dict.fromkeys(check.parent for check in runnable_checks))
    key_groups = [
        list(
            dict.fromkeys(
                [
                    parent,
                    *(check.key for check in runnable_checks if check.parent == parent),
                ]
            )
        )
        for parent in parent_keys
    ]

    def build_result_sql(check: Check) -> str:
        total_expr = "CAST(NULL AS BIGINT)"
        if check in runnable_checks:
            group_idx = parent_keys.index(check.parent)
            violations_expr = check.violations.format(
                rows=f"rows_{key_groups[group_idx].index(check.key)}",
                parent_rows="rows_0",
            )
            total_expr = f"coalesce(sum({violations_expr}) FILTER (WHERE family = {group_idx}), 0)"
        return f"'{check.key.table}', '{check.kind}', '{','.join(check.key.columns)}', {total_expr}"

    key_counts = (
        _count_key_values(tables, key_groups) if runnable_checks else spark.range(1)
    )
    results_sql = ", ".join(build_result_sql(check) for check in checks)
    report = key_counts.selectExpr(
        f"stack({len(checks)}, {results_sql}) AS (table_name, check_kind, column_names, violations)"
    )
    return report.selectExpr("*", "violations = 0 AS passed")


def _table_exists(tables: Tables, name: str) -> bool:
    """Return whether a table is registered and, if it is loaded lazily, its path exists."""
    try:
        return tables.get(name) is not None
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def _count_key_values(tables: Tables, key_groups: Sequence[Sequence[Key]]) -> DataFrame:
    """Return one row per key group and value, with `has_null` and its count in the n-th member as `rows_<n>`.

    For single-key groups, values that are unique and have no nulls may be omitted.
    """
    part_cols = [
        f"part_{position}"
        for position in range(max(len(group[0].columns) for group in key_groups))
    ]
    unreferenced_keys = {
        key.table: key for key, *foreign_keys in key_groups if not foreign_keys
    }
    stack_rows_by_table = defaultdict(list)
    keys_by_table = defaultdict(list)
    for group_idx, group in enumerate(key_groups):
        for member_idx, key in enumerate(group):
            padded_exprs = [f"CAST({column} AS BIGINT)" for column in key.columns] + [
                "0L"
            ] * (len(part_cols) - len(key.columns))
            is_valid_expr = (
                "is_sound" if group == [unreferenced_keys.get(key.table)] else "false"
            )
            stack_rows_by_table[key.table].append(
                f"{group_idx}, {member_idx}, {is_valid_expr}, {', '.join(padded_exprs)}"
            )
            keys_by_table[key.table].append(key)
    repartitioned_dfs = {
        table: _repartition_keys(tables[table], keys, unreferenced_keys.get(table))
        for table, keys in keys_by_table.items()
    }
    key_values = union_all(
        repartitioned_dfs[table].selectExpr(
            f"stack({len(rows)}, {', '.join(rows)}) AS (family, member, sound, {', '.join(part_cols)})"
        )
        for table, rows in stack_rows_by_table.items()
    ).filter("NOT sound")
    count_exprs = [
        expr(f"count_if(member = {member}) AS rows_{member}")
        for member in range(max(map(len, key_groups)))
    ]
    has_null = expr(" OR ".join(f"{part} IS NULL" for part in part_cols))
    return (
        key_values.groupBy("family", *part_cols)
        .agg(*count_exprs)
        .withColumn("has_null", has_null)
    )


def _repartition_keys(
    table: DataFrame, keys: Sequence[Key], unreferenced_key: Key | None
) -> DataFrame:
    """Select a table's key columns and repartition them according to the size of its input files.

    `is_sound` flags rows whose `unreferenced_key` was verified within these partitions to be unique and non-null.
    """
    columns = list(dict.fromkeys(column for key in keys for column in key.columns))
    keys_df = table.select(*columns)
    paths = map(unquote, table.inputFiles())
    num_partitions = math.ceil(
        sum(HadoopFileSystem(table.sparkSession, path).size(path) for path in paths)
        / FILE_BYTES_PER_TASK
    )
    if (
        num_partitions <= 1
        or unreferenced_key is None
        or set(unreferenced_key.columns) != set(columns)
    ):
        return (
            keys_df.repartition(num_partitions, *columns)
            if num_partitions > 1
            else keys_df
        ).withColumn("is_sound", lit(False))
    # Co-locating a job's links yields one partial count for its id instead of one per link. Hot jobs are still split.
    *leading_cols, last_col = unreferenced_key.columns
    partition_exprs = [
        *leading_cols,
        f"{last_col} DIV {_KEY_BLOCK_SIZE}" if leading_cols else last_col,
    ]
    is_unique_expr = f"count(*) OVER (PARTITION BY {', '.join(dict.fromkeys([*partition_exprs, last_col]))}) = 1"
    is_valid_expr = " AND ".join(
        [is_unique_expr, *(f"{column} IS NOT NULL" for column in columns)]
    )
    return keys_df.repartition(num_partitions, *map(expr, partition_exprs)).withColumn(
        "is_sound", expr(is_valid_expr)
    )
