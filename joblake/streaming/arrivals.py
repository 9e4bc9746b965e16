"""Streaming readers for input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from joblake.schemas import INPUT_SCHEMAS
from joblake.sources.inputs import input_path, read_input
from joblake.storage.scratch import scratch_path


def read_input_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files as they arrive in a directory, using its declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored input table in roughly `num_batches` micro-batches to backfill a streaming job.

    The file source cannot split a file across batches. A table with enough files is read in place; otherwise its
    rows are first copied, unchanged, into more files.
    """
    df = read_input(spark, data_dir, name)
    path = input_path(data_dir, name)
    if len(df.inputFiles()) < num_batches:
        path = scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_input_stream(
        spark, path, name, max(1, len(df.inputFiles()) // num_batches)
    )
