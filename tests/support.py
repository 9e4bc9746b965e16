"""Helpers for building inputs and comparing results."""

import math
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from joblake.jobs.land import set_path
from joblake.operators.frames import create_local_df
from joblake.queries.duckdb_sql import sql_for
from joblake.schemas import (
    INPUT_SCHEMAS,
    LANDING_HEADERS,
    LAYER_TABLES,
    LINKS,
    text_schema,
)

DEFAULT_LOAD_DATE = date(2025, 10, 1)


def _ddl_to_arrow_schema(ddl):
    """Convert a Spark DDL string to an Arrow schema via DuckDB DDL."""
    columns = (
        ddl.replace("array<struct<", "struct(")
        .replace(">>", ")[]")
        .replace("struct<", "struct(")
    )
    columns = columns.replace("timestamp_ntz", "timestamp")
    connection = duckdb.connect()
    connection.execute(
        f"CREATE TABLE declared ({columns.replace('>', ')').replace(':', '')})"
    )
    return connection.sql("FROM declared").to_arrow_table().schema


def write_inputs(data_dir, tables):
    """Write the input tables as Parquet from lists of dicts. Missing keys are null and missing tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in INPUT_SCHEMAS:
        write_rows(f"{data_dir}/{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def write_rows(path, table, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, _ddl_to_arrow_schema(INPUT_SCHEMAS[table])), path
    )


def write_landing_day(root, day, **records):
    """Write a day's twelve required landing files from lists of CSV records. Omitted tables get only a header."""
    for table in LAYER_TABLES:
        path = Path(set_path(root, day, table))
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "\n".join(
                [",".join(LANDING_HEADERS[table].values()), *records.get(table, [])]
            )
        )


def duck(data_dir):
    """Return a DuckDB connection loaded with the input tables in `data_dir`."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.from_arrow(pq.read_table(f"{data_dir}/{table}.parquet")).create(
            table
        )
    return connection


def fetch_sql_rows(connection, query_name, columns="*"):
    return connection.execute(
        f"SELECT {columns} FROM ({sql_for(query_name)})"
    ).fetchall()


def _lists_to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_lists_to_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row):
    non_float_key = [repr(0.0 if isinstance(value, float) else value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, tolerating floating-point error from summation order."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted(map(_lists_to_tuples, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"Only on one side: {list(set(actual) ^ set(expected))[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def evaluate_column_function(spark, function, texts):
    """Apply a column function to each string and return the results in input order."""
    df = create_local_df(
        spark, enumerate(texts), "position int, text string"
    ).repartition(2)
    return [
        value for _, value in sorted(df.select("position", function("text")).collect())
    ]


def create_bronze_table(spark, table, rows):
    """Create a bronze DataFrame from dicts, defaulting to sequential row IDs and DEFAULT_LOAD_DATE."""
    order_columns = [] if table in LINKS else ["row_id"]
    columns = [*order_columns, *LANDING_HEADERS[table], "load_date"]
    filled_rows = [
        {"row_id": row_id, "load_date": DEFAULT_LOAD_DATE} | row
        for row_id, row in enumerate(rows, 1)
    ]
    schema = (
        f"{'row_id bigint, ' * len(order_columns)}{text_schema(table)}, load_date date"
    )
    return create_local_df(
        spark, [[row.get(column) for column in columns] for row in filled_rows], schema
    )


def create_bronze_tables(spark, **tables):
    """Create all twelve bronze DataFrames. Omitted tables are empty."""
    return {
        table: create_bronze_table(spark, table, tables.get(table, []))
        for table in LAYER_TABLES
    }


def get_file_mtimes(directory):
    """Map every file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df):
    """Return the physical plan as a string. This is the final AQE plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Count the shuffle records written in the final plan of an already collected DataFrame."""

    def count_records_written(node):
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type.endswith("QueryStageExec"):
            return count_records_written(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return written + sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )

    return count_records_written(df._jdf.queryExecution().executedPlan().executedPlan())


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def stop(*_, **__):
    raise SimulatedCrash
