"""Manifest-based atomic commits: write new data directories first, then list them in a small manifest file.

Readers use the latest manifest, so they never see partial output, and a failed job leaves the previous snapshot
readable. Published files are never modified or deleted. Each root supports only one writer at a time.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from joblake.operators.frames import create_local_df
from joblake.storage.files import HadoopFileSystem


@dataclass(frozen=True)
class Manifest:
    """A published snapshot: the directories of each table or partition, and the job's progress."""

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    key_ranges: dict[str, list[int]] = field(default_factory=dict)


class ManifestFolder:
    """A storage root with Parquet directories under `data/` and versioned manifests under `manifests/`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = HadoopFileSystem(spark, root)
        self._newest: Manifest | None = None

    @property
    def manifest(self) -> Manifest:
        """The latest manifest, or version 0 if nothing has been published."""
        if self._newest is None or self._files.exists(
            self._manifest_path(self._newest.version + 1)
        ):
            names = [
                name
                for name in self._files.names(f"{self.root}/manifests")
                if name.endswith(".json")
            ]
            text = (
                self._files.read_text(f"{self.root}/manifests/{names[-1]}")
                if names
                else "{}"
            )
            self._newest = Manifest(**json.loads(text))
        return self._newest

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata that the job committed with its data."""
        return self.manifest.progress

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from past or unfinished runs, for cleanup once no job or reader needs them."""
        referenced = {
            "/".join(path.split("/")[:3])
            for folders in self.manifest.folders.values()
            for path in folders
        }
        all_folders = [
            f"data/{write_id}/{name}"
            for write_id in self._files.names(f"{self.root}/data")
            for name in self._files.names(f"{self.root}/data/{write_id}")
            if not name.startswith("_")
        ]
        return [
            f"{self.root}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"

    def _new_folder(self) -> str:
        return f"data/{uuid.uuid4().hex}"

    def _write_parts(
        self, df: DataFrame, partition_col: Column, folder: str, rebalance: bool
    ) -> dict[str, str]:
        """Write `df` partitioned by `partition_col` and return the directory for each partition value.

        `rebalance` adds a shuffle to prevent every task from writing a small file to every partition.
        """
        output_df = df.withColumn("part", partition_col.cast("string"))
        output_df = output_df.hint("rebalance", "part") if rebalance else output_df
        output_df.write.partitionBy("part").parquet(f"{self.root}/{folder}")
        names = self._files.names(f"{self.root}/{folder}")
        return {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in names
            if name.startswith("part=")
        }

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )

    def _publish(self, manifest: Manifest) -> None:
        self._files.create_text(
            self._manifest_path(manifest.version),
            json.dumps(asdict(manifest), indent=1),
        )
        self._newest = manifest
