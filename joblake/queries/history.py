"""Queries that track changes to postings and published metrics across loads."""

from pyspark.sql import DataFrame, SparkSession

from joblake.plans import audits, history
from joblake.sources.inputs import read_bronze, read_input


def posting_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated version history of each job's title, company and salary."""
    return history.posting_versions(read_input(spark, data_dir, "bronze_job_postings"))


def load_to_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that were added, relisted, removed or updated in each load."""
    return history.load_changes(read_input(spark, data_dir, "bronze_job_postings"))


def kpis_as_of_each_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time monthly posting counts as of each load."""
    return history.monthly_counts_as_of_loads(read_bronze(spark, data_dir))


def locations_with_stable_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per month and city, resolving each link's city ID against the load it came from."""
    return history.locations_by_resolved_city(read_bronze(spark, data_dir))


def city_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the city links per load that the locations mart attributes to the wrong city."""
    return history.city_id_drift(read_bronze(spark, data_dir))


def withdrawn_skill_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills that employers removed from their postings, with the removal dates."""
    return history.withdrawn_skill_links(read_bronze(spark, data_dir))


def late_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row arrival delays per bronze table, which determine the lookback window for late-arriving data."""
    return audits.arrival_delays(read_input(spark, data_dir, "bronze_arrivals"))
