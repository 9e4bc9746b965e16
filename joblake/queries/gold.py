"""Queries that build the star schema, marts and training dataset directly from the bronze history."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from joblake.plans import coverage, gold, marts
from joblake.plans.silver import silver_tables
from joblake.plans.star import Star, calendar_with_postings
from joblake.plans.training import training_dataset
from joblake.schemas import COMPANIES, SKILLS
from joblake.sources.inputs import read_bronze
from joblake.storage.scratch import materialize


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Build the star schema from the bronze history in `data_dir`."""
    return Star.from_bronze(read_bronze(spark, data_dir))


def dim_date_with_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with the number of postings published on each day."""
    return calendar_with_postings(read_star(spark, data_dir))


def dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job dimension, including each posting's seniority level."""
    return read_star(spark, data_dir).dim_job()


def fct_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting fact table with dimension keys, plausible salaries and lifespan."""
    return read_star(spark, data_dir).fct_job_postings()


def gold_schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the star schema's uniqueness, not-null and relationship tests and report the failures for each."""
    bronze_tables = read_bronze(spark, data_dir)
    facts = materialize(Star.from_bronze(bronze_tables).fct_job_postings())
    # The fact table has one row per posting, so reuse its IDs for every test that needs the jobs.
    job_ids = facts.select("job_id")
    star_models = gold.gold_models(
        Star(silver_tables(bronze_tables, job_ids)), gold.STAR_MODELS
    )
    return gold.run_schema_tests(
        spark, ChainMap({"fct_job_postings": facts, "dim_job": job_ids}, star_models)
    )


def mart_kpis_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per month."""
    return marts.kpis_over_time(read_star(spark, data_dir))


def mart_skills_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per month, job group, job function, skill and level."""
    return marts.skills_deep_dive(read_star(spark, data_dir))


def mart_locations_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per month and city."""
    return marts.locations_analysis(read_star(spark, data_dir))


def mart_industries_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting count, mean maximum salary and mean lifespan per month, industry and level."""
    return marts.industries_analysis(read_star(spark, data_dir))


def mart_job_functions_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting count, mean maximum salary and mean lifespan per month, job group and level."""
    return marts.job_functions_analysis(read_star(spark, data_dir))


def mart_benefits_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings that offer each benefit."""
    return marts.benefits_analysis(read_star(spark, data_dir))


def kpis_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting count, mean maximum salary and mean lifespan per month, skill and level."""
    return marts.dimension_kpis(read_star(spark, data_dir), SKILLS)


def kpis_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting count, mean maximum salary and mean lifespan per month, company and level."""
    return marts.dimension_kpis(read_star(spark, data_dir), COMPANIES)


def ml_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized training dataset from postings that have all required attributes."""
    return training_dataset(read_star(spark, data_dir))


def mart_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings excluded from each mart and the training dataset, by reason."""
    return coverage.mart_coverage(read_star(spark, data_dir))
