"""Silver tables and data quality audits, computed directly from the bronze history."""

from pyspark.sql import DataFrame, SparkSession

from joblake.jobs.silver import quarantine_lost_rows
from joblake.operators.constraints import run_checks
from joblake.operators.frames import union_all
from joblake.plans import audits, silver
from joblake.schemas import LINKS
from joblake.sources.inputs import read_bronze, read_input
from joblake.storage.scratch import scratch_path
from joblake.tables import Tables
from joblake.warehouse import Warehouse


def _build_silver_tables(spark: SparkSession, data_dir: str) -> Tables:
    return silver.silver_tables(read_bronze(spark, data_dir))


def silver_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each job, typed and cleaned, with salaries in USD."""
    return _build_silver_tables(spark, data_dir)["job_postings"]


def silver_job_timelife(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest posted and expiry dates for each posting."""
    return _build_silver_tables(spark, data_dir)["job_timelife"]


def silver_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each company."""
    return _build_silver_tables(spark, data_dir)["companies"]


def silver_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each skill, with a cleaned name."""
    return _build_silver_tables(spark, data_dir)["skills"]


def silver_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of current cities, benefits, industries, job functions and job groups, tagged by kind."""
    return silver.current_lookups(read_input(spark, data_dir, "bronze_lookups"))


def silver_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the skill, benefit and city bridge tables for existing jobs, tagged by kind."""
    tables = _build_silver_tables(spark, data_dir)
    return union_all(
        tables[bridge].selectExpr(
            f"'{dimension.kind}' AS link_kind",
            "job_id",
            f"{dimension.key} AS linked_id",
        )
        for bridge, dimension in LINKS.items()
    )


def silver_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each primary and foreign key constraint in the silver layer."""
    return run_checks(spark, _build_silver_tables(spark, data_dir), silver.KEY_CHECKS)


def silver_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphan IDs that violate foreign key constraints."""
    return audits.orphan_keys(_build_silver_tables(spark, data_dir))


def bronze_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from bronze to silver and quarantine rejected rows."""
    bronze = read_bronze(spark, data_dir)
    quarantine_lost_rows(Warehouse(spark, scratch_path(spark, "warehouse")), bronze)
    return audits.reconcile_row_counts(bronze)


def bronze_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, invalid keys and duplicates per table and load to detect duplicated or low-volume loads."""
    return audits.load_profile(read_bronze(spark, data_dir))


def salary_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the effect of the salary cleaning rules on postings, by currency label."""
    return audits.salary_repairs(read_input(spark, data_dir, "bronze_job_postings"))
