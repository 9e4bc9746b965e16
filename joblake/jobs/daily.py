"""Daily pipeline that processes search pages through the landing, bronze, silver and gold layers."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import SparkSession

from joblake.errors import JobFailed
from joblake.jobs import bronze, gold, land, silver
from joblake.sources.inputs import (
    history_fingerprint,
    read_bronze,
    read_input,
    read_input_for_parsing,
)
from joblake.tables import Tables
from joblake.warehouse import Warehouse

logger = logging.getLogger(__name__)


def adopt_history(warehouse: Warehouse, input_dir: str) -> None:
    """Copy the bronze history from `input_dir` into the warehouse, so it no longer depends on that directory."""
    fingerprint = history_fingerprint(warehouse.spark, input_dir)
    if fingerprint and warehouse.history.progress.get("stamp") != fingerprint:
        warehouse.history.replace_all(
            warehouse.history.stage(read_bronze(warehouse.spark, input_dir)),
            stamp=fingerprint,
        )


def read_base_history(warehouse: Warehouse, input_dir: str | None) -> Tables:
    """Read the bronze history from `input_dir`, falling back to the warehouse's copy. Empty if neither exists."""
    if input_dir and history_fingerprint(warehouse.spark, input_dir):
        return read_bronze(warehouse.spark, input_dir)
    return warehouse.history.tables()


def full_history(
    warehouse: Warehouse,
    input_dir: str | None = None,
    days: Collection[date] | None = None,
) -> Tables:
    """Union the warehouse's bronze tables, optionally filtered to `days`, with the base history if there is one."""
    base_history = read_base_history(warehouse, input_dir)
    loaded_tables = bronze.read_loaded_tables(warehouse.bronze, days)
    if not base_history and not loaded_tables:
        raise JobFailed("There is no bronze history to build on; load a day first")
    return (
        bronze.union_history(base_history, loaded_tables)
        if base_history
        else loaded_tables
    )


def run_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    days: Collection[date] | None = None,
    strict: bool = False,
    stable_city_ids: bool = False,
) -> Warehouse:
    """Process the given crawl dates (default: all with pages) through every layer. `input_dir` is never modified.

    Each layer records the inputs it was built from, so a rerun or resumed run skips completed work. A failing stage
    raises and downstream stages don't run. Failed checks are recorded, and abort the run in strict mode.
    """
    warehouse = Warehouse(spark, output_dir)
    pages = read_input_for_parsing(spark, input_dir, "search_pages")
    page_counts = dict(pages.groupBy("crawl_date").count().collect())
    loaded_counts = warehouse.bronze.progress.get("pages", {})
    for day in sorted(page_counts):
        if (
            late_count := page_counts[day]
            - loaded_counts.get(str(day), page_counts[day])
        ) > 0:
            logger.warning(
                "%d page(s) of %s came after that day was loaded and are left out",
                late_count,
                day,
            )
    new_days = set(page_counts if days is None else days) - bronze.loaded_days(
        warehouse.bronze
    )
    if new_days:
        logger.info("Landing and loading %s", ", ".join(map(str, sorted(new_days))))
        taxonomy = read_input(spark, input_dir, "group_taxonomy")
        land.land_crawl(pages, taxonomy, warehouse.landing, new_days, stable_city_ids)
        loaded_counts = loaded_counts | {
            str(day): page_counts[day] for day in new_days & page_counts.keys()
        }
        bronze.load_landing_folders(
            warehouse.bronze, warehouse.landing, new_days, pages=loaded_counts
        )

    source_state = {
        "input_dir": input_dir,
        "history_stamp": history_fingerprint(spark, input_dir),
        "bronze_version": warehouse.bronze.manifest.version,
    }
    progress = warehouse.silver.progress
    if progress.get("source") != source_state or (strict and progress["failed_checks"]):
        logger.info("Rebuilding silver")
        silver.rebuild_silver(
            warehouse, full_history(warehouse, input_dir), strict, source=source_state
        )

    progress = warehouse.gold.progress
    silver_version = warehouse.silver.manifest.version
    if (
        progress.get("silver_version") != silver_version
        or progress["withheld"]
        or (strict and progress["failed_tests"])
    ):
        logger.info("Building gold")
        gold.build_gold(warehouse, strict, silver_version=silver_version)
    return warehouse
