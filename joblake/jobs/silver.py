"""Rebuild the silver layer from the full bronze history: stage, validate, publish."""

import logging
from collections import Counter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from joblake.concurrency import run_concurrently
from joblake.errors import ChecksFailed
from joblake.functions.dates import month_key
from joblake.jobs.bronze import loaded_days
from joblake.operators.constraints import run_checks
from joblake.operators.frames import row_counts, create_local_df
from joblake.operators.joins import join_dimension
from joblake.plans import audits
from joblake.plans.silver import (
    CHILD_TABLES,
    KEY_CHECKS,
    current_tables,
    job_ids,
    silver_tables,
)
from joblake.schemas import LAYER_TABLES, LINKS
from joblake.storage.layer import Layer, StagedTables, StagedTable
from joblake.storage.scratch import materialize
from joblake.tables import Tables
from joblake.warehouse import Warehouse

logger = logging.getLogger(__name__)

KEY_CHECKS_TABLE = "silver_key_checks"
LOST_ROWS_TABLE = "lost_bronze_rows"


def rebuild_silver(
    warehouse: Warehouse,
    bronze: Tables,
    strict: bool = False,
    keep_orphans: bool = False,
    **progress: Any,
) -> None:
    """Replace the entire silver layer. Key check results are always saved to the quality layer.

    In strict mode, a failed check raises ChecksFailed and the previous layer stays published. With `keep_orphans`,
    date and link rows without a posting are stored in pending tables (see `pending_table_name`) for later merges.
    """
    job_ids_df = materialize(job_ids(bronze["job_postings"]))
    tables, staged = silver_tables(bronze, job_ids_df), {}
    if keep_orphans:
        layer = warehouse.silver
        current = current_tables(bronze)
        child_parts = run_concurrently(
            layer.spark,
            lambda table: stage_child_rows(layer, table, current[table], job_ids_df),
            CHILD_TABLES,
        )
        staged = {
            name: part for parts in child_parts.values() for name, part in parts.items()
        }
    staged = (
        warehouse.silver.stage(
            {table: tables[table] for table in tables if table not in staged}
        )
        | staged
    )
    checks_df = run_checks(
        warehouse.spark, warehouse.silver.staged_tables(staged), KEY_CHECKS
    )
    failures = (
        warehouse.quality.save(KEY_CHECKS_TABLE, checks_df)
        .filter("NOT passed")
        .collect()
    )
    if failures:
        summary = "; ".join(
            f"{kind} {table}({columns}): {count}"
            for table, kind, columns, count, _ in failures
        )
        if strict:
            raise ChecksFailed(
                f"Silver was not published. Rows that break a key: {summary}"
            )
        logger.warning("Publishing silver with rows that break a key: %s", summary)
    failed_checks = dict(Counter(row.table_name for row in failures))
    days = sorted(map(str, loaded_days(warehouse.bronze)))
    warehouse.silver.replace_all(
        staged, failed_checks=failed_checks, days=days, **progress
    )


def pending_table_name(table: str) -> str:
    """Return the name of the table that holds orphaned child rows until their posting arrives."""
    return f"waiting_{table}"


def stage_child_rows(
    layer: Layer, table: str, rows: DataFrame, jobs: DataFrame
) -> StagedTables:
    """Stage child rows in one write, split into matched and pending by the distinct job ids in `jobs`."""
    # The write already sorts by folder. A shuffle hash join avoids two more sorts, and the join key has no skew.
    job_ids_df = jobs.selectExpr("job_id", "true AS has_posting").hint("shuffle_hash")
    joined_df = join_dimension(rows, job_ids_df, "job_id", "left")
    # Merges look up existing date rows by month partition; link tables are append-only.
    matched_partition = (
        lit("ready")
        if table in LINKS
        else month_key("last_updated_date").cast("string")
    )
    tagged_df = joined_df.select(
        *rows.columns,
        when(col("has_posting"), matched_partition).otherwise("waiting").alias("part"),
    )
    folders = layer.stage_parts(table, tagged_df, col("part"))
    schema = rows.schema.toDDL()
    pending = [folders.pop("waiting")] if "waiting" in folders else []
    return {
        table: StagedTable([*folders.values()], schema),
        pending_table_name(table): StagedTable(pending, schema),
    }


def silver_report(warehouse: Warehouse, bronze: Tables) -> DataFrame:
    """Report the bronze rows read, rows written and failed check count for each published silver table."""
    sources = {f"bronze_{table}": bronze[table] for table in LAYER_TABLES}
    counts = row_counts({**sources, **warehouse.silver.tables()})
    failures = warehouse.silver.progress["failed_checks"]
    report = [
        (table, counts[f"bronze_{table}"], counts[table], failures.get(table, 0))
        for table in LAYER_TABLES
    ]
    return create_local_df(
        warehouse.spark,
        report,
        "table_name string, rows_read bigint, rows_written bigint, failed_checks bigint",
    )


def quarantine_lost_rows(warehouse: Warehouse, bronze: Tables) -> DataFrame:
    """Save bronze rows dropped from silver to the quality layer so they can be repaired."""
    return warehouse.quality.save(LOST_ROWS_TABLE, audits.find_dropped_rows(bronze))
