"""Working space for one application, in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from joblake.storage.files import HadoopFileSystem, TempFolder

_application_folders: dict[tuple[str, str], str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    parent = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = HadoopFileSystem(
            spark, parent
        ).create_temporary_folder(parent, "joblake")
    return f"{_application_folders[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Eagerly write a DataFrame to scratch space as Parquet and read it back.

    This truncates the lineage and is resilient to executor loss. Downstream steps benefit from column and
    partition pruning, and the planner knows the actual size when choosing between broadcast and shuffle joins.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for one loop iteration, deleting the copy when the `with` block exits."""
    spark = rows.sparkSession
    folder = TempFolder(spark, scratch_path(spark, "step"), "temporary")
    try:
        rows.write.parquet(f"{folder.root}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder.root}/rows")
    finally:
        folder.remove("rows")


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver, since Spark only cleans up unused shuffle files after a GC."""
    spark._jvm.System.gc()
