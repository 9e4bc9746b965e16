"""Readers for the Parquet tables in an input directory."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from joblake.operators.frames import ensure_parallelism
from joblake.schemas import (
    BENEFITS,
    HISTORY_INPUTS,
    INPUT_SCHEMAS,
    LAYER_TABLES,
    LOOKUPS,
)
from joblake.storage.files import HadoopFileSystem
from joblake.tables import LazyTables, Tables

# Below this size per core, a table has too few Parquet row groups to use every core.
_SMALL_BYTES_PER_CORE = 32 * 1024 * 1024


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_input_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table that is expensive to parse, repartitioning it across all cores if it is small."""
    df = read_input(spark, data_dir, name)
    threshold_bytes = spark.sparkContext.defaultParallelism * _SMALL_BYTES_PER_CORE
    is_small = (
        HadoopFileSystem(spark, data_dir).size(input_path(data_dir, name))
        < threshold_bytes
    )
    return ensure_parallelism(df, df.columns[0]) if is_small else df


def history_fingerprint(spark: SparkSession, data_dir: str) -> str | None:
    """Hash the names, sizes and modification times of the bronze history files. Return None if there are none."""
    fs = HadoopFileSystem(spark, data_dir)
    listings = [fs.listing(input_path(data_dir, name)) for name in HISTORY_INPUTS]
    return (
        hashlib.sha256(repr(listings).encode()).hexdigest() if any(listings) else None
    )


def read_bronze(spark: SparkSession, data_dir: str) -> Tables:
    """Read an input directory's bronze history as twelve tables, five of them filtered from bronze_lookups."""
    lookups = {dimension.table: dimension for dimension in LOOKUPS}
    inputs = LazyTables(INPUT_SCHEMAS, lambda name: read_input(spark, data_dir, name))

    def build_table(table: str) -> DataFrame:
        if table not in lookups:
            return inputs[f"bronze_{table}"]
        dimension = lookups[table]
        lookup_df = inputs["bronze_lookups"].filter(f"lookup_kind = '{dimension.kind}'")
        extra_columns = ["benefit_value"] if dimension == BENEFITS else []
        return lookup_df.selectExpr(
            "row_id",
            f"entry_id AS {dimension.key}",
            f"entry_name AS {dimension.name}",
            *extra_columns,
            "load_date",
        )

    return LazyTables(LAYER_TABLES, build_table)
