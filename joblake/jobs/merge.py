"""Incrementally merge newly loaded days into the silver tables and marts, without rereading the bronze history.

Silver rows are partitioned by the month of their last update, and a daily merge rewrites only the partitions that its
keys move from or to. Link tables are append-only. Orphaned date and link rows are held in pending tables until their
posting arrives. The marts are fully recomputed from silver's narrow columns, because renaming a single dimension
entry can affect any month.

Each step is committed together with its progress, so an interrupted run resumes where it stopped.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, expr, sha2, struct, to_json, when

from joblake.concurrency import run_concurrently
from joblake.functions.dates import month_key
from joblake.jobs import bronze, silver
from joblake.jobs.daily import full_history, read_base_history
from joblake.jobs.gold import open_star
from joblake.jobs.silver import stage_child_rows, pending_table_name
from joblake.operators.dedup import last_by_key
from joblake.operators.frames import row_counts, create_local_df, union_all
from joblake.operators.joins import broadcast_if_small, find_orphans
from joblake.plans.gold import MARTS, gold_models
from joblake.plans.silver import CHILD_TABLES, current_tables
from joblake.schemas import LAYER_TABLES, LINKS
from joblake.storage.layer import Layer, StagedTables, StagedTable
from joblake.storage.scratch import materialize
from joblake.warehouse import Warehouse

_REPORT_SCHEMA = """
    load_date date, table_name string, row_count bigint,
    rows_inserted bigint, rows_updated bigint, rows_deleted bigint"""
_MEASURES = ("job_postings_count", "avg_salary_max", "avg_lifespan_days")


class _MergeResult(NamedTuple):
    staged: StagedTables
    changes: tuple[int, int, int]  # Counts of inserted, updated and deleted keys.


def load_and_merge(warehouse: Warehouse, records_df: DataFrame) -> DataFrame:
    """Load and merge each complete day of CSV records in date order, and return the `merge_report`."""
    merge_loaded_days(warehouse)
    records_df, days = _stage_new_records(warehouse.bronze, records_df)
    for day in days:
        bronze.load_landing_records(
            warehouse.bronze, records_df.filter(col("crawl_date") == day)
        )
        merge_loaded_days(warehouse)
    return merge_report(warehouse)


def merge_loaded_days(warehouse: Warehouse, input_dir: str | None = None) -> None:
    """Merge loaded days missing from silver in date order. Run a full build first if silver does not exist yet.

    `input_dir` points to the base history, unless the warehouse has adopted it. Key checks, schema tests and the
    training table are handled only by full builds.
    """
    if "days" not in warehouse.silver.progress:
        if (
            not read_base_history(warehouse, input_dir)
            and not warehouse.bronze.tables()
        ):
            return
        silver.rebuild_silver(
            warehouse, full_history(warehouse, input_dir), keep_orphans=True
        )
    _update_marts(warehouse)
    for day in sorted(bronze.loaded_days(warehouse.bronze)):
        if str(day) not in warehouse.silver.progress["days"]:
            _backfill_orphan_rows(warehouse, input_dir)
            _merge_day(warehouse, day)
            _update_marts(warehouse)


def merge_report(warehouse: Warehouse) -> DataFrame:
    """Report the post-merge row count and the inserted, updated and deleted key counts per day and table."""
    merges = warehouse.gold.progress.get("merges", {})
    rows = [
        (date.fromisoformat(day), table, *counts)
        for day in merges
        for table, counts in merges[day].items()
    ]
    return create_local_df(warehouse.spark, rows, _REPORT_SCHEMA)


def _stage_new_records(
    layer: Layer, records_df: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Stage the records of days not yet in bronze, and return them with the sorted list of those days.

    Records are partitioned by day and required file, so loading a file reads one partition and avoids a full scan.
    """
    required_name = when(
        col("file_name").isin([f"{table}.csv" for table in LAYER_TABLES]),
        col("file_name"),
    )
    new_df = records_df.filter(
        ~col("crawl_date").isin(bronze.loaded_days(layer))
    ).withColumn("file_name", required_name)
    stats = Observation()
    staged_df = materialize(
        new_df.observe(stats, expr("collect_set(crawl_date) AS days")),
        ["crawl_date", "file_name"],
    )
    return staged_df, sorted(stats.get["days"])


def _backfill_orphan_rows(warehouse: Warehouse, input_dir: str | None) -> None:
    """Backfill orphaned date and link rows from the history. Runs once after a full build that dropped them."""
    layer = warehouse.silver
    if pending_table_name(CHILD_TABLES[0]) in layer.tables():
        return
    days = [date.fromisoformat(day) for day in layer.progress["days"]]
    current = current_tables(full_history(warehouse, input_dir, days))
    jobs_df = layer.tables()["job_postings"]
    pending = {
        pending_table_name(table): find_orphans(current[table], jobs_df, ["job_id"])
        for table in CHILD_TABLES
    }
    layer.replace(layer.stage(pending))


def _merge_day(warehouse: Warehouse, day: date) -> None:
    layer = warehouse.silver
    updates = current_tables(bronze.read_loaded_tables(warehouse.bronze, [day]))
    counts = _get_row_counts(layer)
    parent_tables = [table for table in LAYER_TABLES if table not in CHILD_TABLES]
    merged = run_concurrently(
        warehouse.spark,
        lambda table: _upsert(layer, table, updates[table]),
        parent_tables,
    )
    jobs_df = layer.staged_tables(merged["job_postings"].staged)["job_postings"]

    def merge_child(table: str) -> _MergeResult:
        pending_df = layer.tables()[pending_table_name(table)]
        df = (
            pending_df.unionByName(updates[table]).distinct()
            if table in LINKS
            else _newest(pending_df, updates[table])
        )
        child_parts = stage_child_rows(layer, table, df, jobs_df)
        matched_df = layer.staged_tables(child_parts)[table]
        staged, changes = (_append_links if table in LINKS else _upsert)(
            layer, table, matched_df
        )
        return _MergeResult(child_parts | staged, changes)

    merged |= run_concurrently(warehouse.spark, merge_child, CHILD_TABLES)
    staged = {
        name: table
        for result in merged.values()
        for name, table in result.staged.items()
    }
    changes = {
        table: [counts[table] + merged[table].changes[0], *merged[table].changes]
        for table in LAYER_TABLES
    }
    days = [*layer.progress["days"], str(day)]
    layer.replace(
        staged,
        days=days,
        last_merge={str(day): changes},
        last_merge_version=layer.manifest.version + 1,
    )


def _get_row_counts(layer: Layer) -> dict[str, int]:
    """Return silver row counts from the last merge, or recount if another job has written the layer since."""
    if layer.progress.get("last_merge_version") != layer.manifest.version:
        return row_counts({table: layer.tables()[table] for table in LAYER_TABLES})
    (changes,) = layer.progress["last_merge"].values()
    return {table: row_count for table, (row_count, *_) in changes.items()}


def _newest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the latest row per key (the first column). Ties on the update date go to `updates_df`."""
    combined_df = existing_df.selectExpr("*", "0 AS turn").unionByName(
        updates_df.selectExpr("*", "1 AS turn")
    )
    return last_by_key(
        combined_df, existing_df.columns[:1], ["last_updated_date", "turn"]
    ).drop("turn")


def _upsert(layer: Layer, table: str, updates: DataFrame) -> _MergeResult:
    """Stage an upsert. Only rows with updated keys are ranked and compared; the rest of their partitions is copied."""
    key = updates.columns[0]
    month = month_key("last_updated_date")
    source_stats = Observation()
    target_stats = Observation()
    months = collect_set(month.cast("string")).alias("months")
    updates = materialize(
        updates.observe(source_stats, months, expr("count(*) AS rows"))
    )
    keys_df = broadcast_if_small(updates.select(key), source_stats.get["rows"])
    matched_df = materialize(
        layer.tables()[table]
        .join(keys_df, key, "left_semi")
        .observe(target_stats, months)
    )
    latest_df = materialize(_newest(matched_df, updates))
    affected_df, unaffected = layer.split(
        table, {*source_stats.get["months"], *target_stats.get["months"]}
    )
    new_folders = list(
        layer.stage_parts(
            table,
            affected_df.join(keys_df, key, "left_anti").unionByName(latest_df),
            month,
        ).values()
    )
    changes = _changes(
        matched_df, latest_df, [key], sha2(to_json(struct(*updates.columns[1:])), 256)
    )[1:]
    return _MergeResult(
        {table: StagedTable(unaffected.folders + new_folders, unaffected.schema)},
        changes,
    )


def _append_links(layer: Layer, table: str, links: DataFrame) -> _MergeResult:
    existing_df = layer.tables()[table].join(
        links.select("job_id").distinct(), "job_id", "left_semi"
    )
    insert_stats = Observation()
    staged = layer.stage(
        {
            table: links.subtract(existing_df).observe(
                insert_stats, expr("count(*) AS rows")
            )
        }
    )
    folders = layer.manifest.folders[table] + staged[table].folders
    return _MergeResult(
        {table: StagedTable(folders, staged[table].schema)},
        (insert_stats.get["rows"], 0, 0),
    )


def _update_marts(warehouse: Warehouse) -> None:
    """Publish the marts for the current silver version. If a merge produced it, add mart changes to its report."""
    gold = warehouse.gold
    version = warehouse.silver.manifest.version
    if version in (
        gold.progress.get("silver_version"),
        gold.progress.get("marts_silver_version"),
    ):
        return
    staged = gold.stage(gold_models(open_star(warehouse).with_stored_facts(), MARTS))
    before = gold.tables()
    after = gold.staged_tables(staged)

    def count_mart_changes(mart: str) -> list[int]:
        keys = [column for column in after[mart].columns if column not in _MEASURES]
        previous_df = before[mart] if mart in before else after[mart].limit(0)
        return list(_changes(previous_df, after[mart], keys, col("job_postings_count")))

    merges = dict(gold.progress.get("merges", {}))
    for day, changes in warehouse.silver.progress.get("last_merge", {}).items():
        if day not in merges:
            merges[day] = changes | run_concurrently(
                warehouse.spark, count_mart_changes, MARTS
            )
    gold.replace(staged, marts_silver_version=version, merges=merges)


def _changes(
    before: DataFrame, after: DataFrame, keys: list[str], value: Column
) -> tuple[int, int, int, int]:
    """Count the keys in `after` and the keys inserted, updated and deleted, comparing on the non-null `value`."""
    snapshots = [
        before.select(*keys, value.alias("old")),
        after.select(*keys, value.alias("new")),
    ]
    paired_df = (
        union_all(snapshots, fill_missing=True)
        .groupBy(keys)
        .agg(expr("max(old) AS old"), expr("max(new) AS new"))
    )
    counts_df = paired_df.selectExpr(
        "count(new)",
        "count_if(old IS NULL)",
        "count_if(old <> new)",
        "count_if(new IS NULL)",
    )
    return tuple(counts_df.first())
