"""Spark helpers shared by the corpus operators: document ordering, materialization and safe column handling.

A document table has an integer `doc_id` and a string `text`; all other columns belong to the caller. Documents are
ordered by id (nulls last), with ties broken by text hash. Rows with the same id and text are treated as duplicates
of a single document.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    xxhash64,
)

from joblake.storage.scratch import scratch_path

# Java regexes match only ASCII whitespace: space and the characters from tab to carriage return.
WORD = r"\S+"
WHITESPACE = r"\s+"

DOC_KEY = ["doc_order", "doc_variant"]

_MAX_LONG = 2**63 - 1
_WRAPPED_PREFIX = "row_"


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def doc_key() -> list[Column]:
    """Return the non-null `DOC_KEY` columns that identify and order documents."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_LONG)).alias("doc_order"),
        xxhash64(coalesce(col("text").cast("string"), lit(""))).alias("doc_variant"),
    ]


def wrap_columns(df: DataFrame, *columns: Column) -> DataFrame:
    """Rename input columns to `row_<name>` to avoid collisions with intermediate columns, and append `columns`."""
    return df.select(
        *(quoted_col(name).alias(_WRAPPED_PREFIX + name) for name in df.columns),
        *columns
    )


def unwrap_columns(wrapped_df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Restore the input columns and append `results`. A result replaces any input column with the same name."""
    names = [
        name.removeprefix(_WRAPPED_PREFIX)
        for name in wrapped_df.columns
        if name.startswith(_WRAPPED_PREFIX)
    ]
    columns = {
        name.lower(): quoted_col(_WRAPPED_PREFIX + name).alias(name) for name in names
    }
    return wrapped_df.select(
        *(
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots are not parsed as field access."""
    return col("`" + name.replace("`", "``") + "`")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage, which survives executor loss, and read it back.

    The upstream shuffle files are then no longer needed and may be as large as the corpus. Spark cleans them up only
    after a garbage collection (every 30 minutes by default), so one is requested immediately.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "corpus")
    df.write.parquet(path, compression="zstd")
    materialized_df = spark.read.schema(df.schema).parquet(path)
    materialized_df.isEmpty()  # Spark's listeners retain the last query and its shuffles until another query runs.
    spark._jvm.System.gc()
    return materialized_df


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. On a cluster it is distributed with --py-files."""
    context = spark.sparkContext
    if context.master == "local" or context.master.startswith("local["):
        root = str(Path(__file__).resolve().parents[2])
        paths = [
            path
            for path in context.environment.get("PYTHONPATH", "").split(os.pathsep)
            if path
        ]
        if root not in paths:
            context.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
