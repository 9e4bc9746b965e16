"""Queries that run a batch job in an empty scratch directory and return its output or report."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from joblake.jobs import (
    bronze,
    catalog,
    daily,
    export,
    gold,
    land,
    merge,
    purge,
    refresh,
    retention,
    silver,
    upsert,
)
from joblake.plans.gold import MARTS, gold_models
from joblake.plans.silver import silver_tables
from joblake.queries.gold import read_star
from joblake.sources.csv_files import parse_landing_records
from joblake.sources.inputs import read_bronze, read_input, read_input_for_parsing
from joblake.storage.scratch import scratch_path
from joblake.warehouse import Warehouse


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end on all saved pages and return the resulting skills mart."""
    return daily.run_daily(
        spark, data_dir, scratch_path(spark, "warehouse")
    ).gold.tables()["mart_skills_deep_dive"]


def crawl_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every crawl date to the landing area and return the record count of each CSV dataset."""
    root = scratch_path(spark, "landing")
    pages = read_input_for_parsing(spark, data_dir, "search_pages")
    crawl_dates = land.land_crawl(
        pages, read_input(spark, data_dir, "group_taxonomy"), root
    )
    return land.count_landed(spark, root, crawl_dates)


def read_landing_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed postings into string-typed bronze rows, quarantining records with too many fields."""
    records = parse_landing_records(
        read_input(spark, data_dir, "landing_records"), "job_postings"
    )
    rejected = records.filter("rejected_record IS NOT NULL").select(
        "record_id", "crawl_date", "rejected_record"
    )
    _new_warehouse(spark).quality.save(bronze.REJECTED_TABLE, rejected)
    return (
        records.filter("rejected_record IS NULL")
        .drop("rejected_record")
        .withColumnRenamed("crawl_date", "load_date")
    )


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing records into an empty bronze layer and return a report per date and file."""
    return bronze.load_landing_records(
        _new_warehouse(spark).bronze, read_input(spark, data_dir, "landing_records")
    )


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the silver layer and return a report per table."""
    warehouse = _new_warehouse(spark)
    bronze_tables = read_bronze(spark, data_dir)
    silver.rebuild_silver(warehouse, bronze_tables)
    return silver.silver_report(warehouse, bronze_tables)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer, then build and test the gold layer and return a report per model."""
    warehouse = _new_warehouse(spark)
    silver.rebuild_silver(warehouse, read_bronze(spark, data_dir))
    return gold.gold_report(warehouse, gold.build_gold(warehouse))


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export the six marts, then read the export back and return a report per tab."""
    warehouse = _new_warehouse(spark)
    export_path = scratch_path(spark, "export")
    marts = gold_models(read_star(spark, data_dir).with_stored_facts(), MARTS)
    warehouse.gold.replace(warehouse.gold.stage(marts))
    export.export_marts(warehouse, export_path)
    return export.export_report(warehouse, export_path)


def silver_postings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the posting history into an empty table in three batches and return the result."""
    table = upsert.PostingsTable(spark, scratch_path(spark, "postings"))
    table.catch_up(read_input(spark, data_dir, "bronze_job_postings"), batches=3)
    return table.read()


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the industries mart without the latest load, apply that load incrementally and return the result."""
    history = read_bronze(spark, data_dir)
    (latest_load,) = history["job_postings"].agg(F.max("load_date")).first()
    mart = refresh.IndustriesMart(spark, scratch_path(spark, "industries"))
    mart.refresh(
        {
            table: history[table].filter(col("load_date") < lit(latest_load))
            for table in refresh.SOURCES
        }
    )
    mart.refresh(history)
    return mart.read()


def purge_stale_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write companies and postings, purge stale companies and return each posting's company after the purge."""
    layer = _new_warehouse(spark).silver
    tables = silver_tables(read_bronze(spark, data_dir))
    layer.replace(
        layer.stage({name: tables[name] for name in ("companies", "job_postings")})
    )
    tables_before_purge = layer.tables()
    purge.purge_stale_companies(layer)
    return purge.purge_report(tables_before_purge, layer.tables())


def merge_loads_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze history, silver tables and marts, then merge each daily load and report its changes."""
    warehouse = _new_warehouse(spark)
    daily.adopt_history(warehouse, data_dir)
    return merge.load_and_merge(
        warehouse, read_input(spark, data_dir, "landing_records")
    )


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all three layers, then reopen the warehouse by path and count rows by catalog table name."""
    warehouse = _new_warehouse(spark)
    daily.adopt_history(warehouse, data_dir)
    silver.rebuild_silver(warehouse, daily.full_history(warehouse))
    gold.build_gold(warehouse)
    catalog.publish(warehouse)
    # Use a unique prefix to avoid name collisions with a real warehouse in the same session.
    return catalog.catalog_report(
        Warehouse(spark, warehouse.root), prefix=f"scratch_{uuid.uuid4().hex}_"
    )


def landing_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing files, load them into bronze, delete the loaded dates and return a reconciliation report."""
    area = retention.LandingArea(read_input(spark, data_dir, "landing_records"))
    layer = _new_warehouse(spark).bronze
    area.load_into(layer)
    area.clean_up(layer)
    return area.report(layer)
