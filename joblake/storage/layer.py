"""Write-audit-publish for a warehouse layer: tables are staged, optionally validated, then published atomically."""

from collections.abc import Collection
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame

from joblake.concurrency import run_concurrently
from joblake.storage.manifest import Manifest, ManifestFolder
from joblake.tables import LazyTables, Tables


class StagedTable(NamedTuple):
    """A table that has been written but is not yet visible to readers of the layer."""

    folders: list[str]
    schema: str


StagedTables = dict[str, StagedTable]


class Layer(ManifestFolder):
    """The Parquet tables of one warehouse layer."""

    def tables(self) -> Tables:
        """Return a snapshot of the published tables, unaffected by later commits."""
        manifest = self.manifest
        return LazyTables(
            manifest.folders,
            lambda name: self._read(manifest.folders[name], manifest.schemas[name]),
        )

    def stage(self, tables: Tables) -> StagedTables:
        """Write tables concurrently without publishing them."""
        folder = self._new_folder()

        def stage_table(name: str) -> StagedTable:
            df = tables[name]
            df.write.parquet(f"{self.root}/{folder}/{name}")
            return StagedTable([f"{folder}/{name}"], df.schema.toDDL())

        return run_concurrently(self.spark, stage_table, tables)

    def stage_parts(
        self, name: str, df: DataFrame, partition_col: Column, rebalance: bool = False
    ) -> dict[str, str]:
        """Stage `df` partitioned by `partition_col` (e.g. a date) and return the partition paths for a StagedTable."""
        return self._write_parts(
            df, partition_col, f"{self._new_folder()}/{name}", rebalance
        )

    def staged_tables(self, staged: StagedTables) -> Tables:
        """Read staged tables back."""
        return LazyTables(
            staged, lambda name: self._read(staged[name].folders, staged[name].schema)
        )

    def split(
        self, name: str, partitions: Collection[str]
    ) -> tuple[DataFrame, StagedTable]:
        """Split a published table into rows from paths that may contain `partitions` and a StagedTable of the rest."""
        folders = self.manifest.folders[name]
        schema = self.manifest.schemas[name]
        unaffected = [
            path
            for path in folders
            if "/part=" in path and path.rpartition("=")[2] not in partitions
        ]
        return self._read(
            [path for path in folders if path not in unaffected], schema
        ), StagedTable(unaffected, schema)

    def replace_all(self, staged: StagedTables, **progress: Any) -> None:
        """Publish the staged tables, replacing the entire layer."""
        self._add(Manifest(self.manifest.version), staged, progress, keep_rows=False)

    def replace(self, staged: StagedTables, **progress: Any) -> None:
        """Publish the staged tables, replacing tables of the same name and leaving the rest unchanged."""
        self._add(self.manifest, staged, progress, keep_rows=False)

    def append(self, staged: StagedTables, **progress: Any) -> None:
        """Publish the staged rows, appending them to tables of the same name."""
        self._add(self.manifest, staged, progress, keep_rows=True)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write and publish a single table, then return a DataFrame backed by the stored data."""
        self.replace(self.stage({name: df}))
        return self.tables()[name]

    def _add(
        self,
        base: Manifest,
        staged: StagedTables,
        progress: dict[str, Any],
        keep_rows: bool,
    ) -> None:
        retained_folders = base.folders if keep_rows else {}
        folders = {
            name: [*retained_folders.get(name, []), *table.folders]
            for name, table in staged.items()
        }
        schemas = {name: table.schema for name, table in staged.items()}
        self._publish(
            Manifest(
                base.version + 1,
                base.folders | folders,
                base.schemas | schemas,
                base.progress | progress,
            )
        )
