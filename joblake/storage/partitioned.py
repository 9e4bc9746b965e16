"""A partitioned table for incremental jobs, where each batch rewrites only the affected partitions."""

import json
from collections.abc import Callable, Collection
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    lit,
    transform,
    when,
)

from joblake.storage.manifest import Manifest, ManifestFolder
from joblake.storage.scratch import materialize

_FULL_KEY_RANGE = [-(2**63), 2**63 - 1]


class PartitionedTable(ManifestFolder):
    """A Parquet table partitioned by time period, such as month. Data and job progress are committed atomically.

    `period` is a date or numeric expression over a row's columns. The partition value is that expression cast to
    string, or NO_PERIOD if null. The partition count is bounded by the time span, regardless of table size.

    If an update can move a row to another period, pass its integer ID column as `key`. Min/max keys are then
    recorded per directory for data skipping. IDs increase over time, so a batch rarely scans old directories.
    """

    NO_PERIOD = "none"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        period: Column,
        key: str | None = None,
    ):
        super().__init__(spark, root)
        self.schema = schema
        self._key = key
        self._partition = coalesce(period.cast("string"), lit(self.NO_PERIOD))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read published rows from the given partitions, or from all partitions by default."""
        partition_folders = self.manifest.folders
        selected = [
            name
            for name in partition_folders
            if partitions is None or name in partitions
        ]
        return self._read(
            [folder for name in selected for folder in partition_folders[name]],
            self.schema,
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of `rows`."""
        return {name for (name,) in rows.select(self._partition).distinct().collect()}

    def within(self, rows: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter `rows` to the given partitions."""
        return rows.filter(self._partition.isin(sorted(partitions)))

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read stored rows that may share a key with `rows`, pruning directories by key range."""
        manifest, key = self.manifest, col(self._key)
        min_key, max_key = rows.agg(F.min(key), F.max(key)).fillna(0).first()
        ranges = {
            path: manifest.key_ranges.get(path, _FULL_KEY_RANGE)
            for path in chain(*manifest.folders.values())
        }
        folders = [
            path
            for path, (low, high) in ranges.items()
            if low <= max_key and min_key <= high
        ]
        if len(folders) > 1:
            bounds = from_json(
                lit(json.dumps([ranges[path] for path in folders])),
                "array<array<bigint>>",
            )
            match_indices = transform(
                bounds, lambda bound, i: when(key.between(bound[0], bound[1]), i)
            )
            folders = [
                folders[i]
                for (i,) in rows.select(explode(match_indices))
                .dropna()
                .distinct()
                .collect()
            ]
        # Predicate pushdown lets Parquet skip row groups within the remaining directories.
        return self._read(folders, self.schema).filter(key.between(min_key, max_key))

    def write(
        self,
        rows: DataFrame,
        overwrite_partitions: Collection[str] = (),
        **progress: Any
    ) -> set[str]:
        """Atomically append `rows` and drop existing data in `overwrite_partitions`. Return the partitions written."""
        base = self.manifest
        written = self._write_parts(
            rows, self._partition, self._new_folder(), rebalance=True
        )
        folders = {
            name: paths
            for name, paths in base.folders.items()
            if name not in overwrite_partitions
        }
        retained_folders = {folder for paths in folders.values() for folder in paths}
        ranges = {
            folder: bounds
            for folder, bounds in base.key_ranges.items()
            if folder in retained_folders
        }
        for name, folder in written.items():
            folders[name] = [*folders.get(name, []), folder]
        if self._key and written:
            by_partition = self._read(list(written.values()), self.schema).groupBy(
                self._partition
            )
            key_stats = by_partition.agg(F.min(self._key), F.max(self._key)).collect()
            ranges |= {written[name]: bounds for name, *bounds in key_stats}
        self._publish(
            Manifest(
                base.version + 1,
                folders,
                progress=base.progress | progress,
                key_ranges=ranges,
            )
        )
        return set(written)

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        **progress: Any
    ) -> set[str]:
        """Upsert `updates` and return the partitions written.

        `combine` reduces the union of existing rows and updates to the rows to store. Only the partitions targeted
        by the updates are rewritten, plus, if the table has a key, those that currently contain the updated keys.
        """
        affected_partitions: set[str] = set()
        if self.manifest.folders:
            affected_rows = updates = materialize(updates)
            if self._key:
                keys = updates.select(self._key).distinct()
                affected_rows = updates.unionByName(
                    self.read_near(updates).join(keys, self._key, "left_semi")
                )
            affected_partitions = self.partitions_of(affected_rows)
            updates = updates.unionByName(self.read(affected_partitions))
        return self.write(combine(updates), affected_partitions, **progress)

    def rewritten_since(self, previous: dict[str, list[str]]) -> set[str]:
        """Return the partitions that changed since `previous`, an earlier value of `manifest.folders`."""
        current = self.manifest.folders
        return {
            name
            for name in current | previous
            if current.get(name) != previous.get(name)
        }
