"""Demand, salary and employer analyses that supplement the standard marts."""

from pyspark.sql import DataFrame, SparkSession

from joblake.plans import demand, employers, pay, silver, titles
from joblake.queries.gold import read_star
from joblake.sources.inputs import read_bronze


def open_postings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, new and expiring postings per day and job group."""
    return demand.open_postings_per_day(read_star(spark, data_dir))


def reposted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each posting to its vacancy, linking reposts to the original posting."""
    return demand.repost_chains(read_star(spark, data_dir)).drop("posted_date")


def vacancies_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly demand with reposts deduplicated."""
    return demand.vacancies_over_time(read_star(spark, data_dir))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct postings for every combination of the month, city and level filters."""
    return demand.dashboard_totals(read_star(spark, data_dir))


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles per job group and level."""
    return pay.salary_bands(read_star(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings whose salary is more than three times, or less than a third of, the peer group median."""
    return pay.salary_outliers(read_star(spark, data_dir))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's salary premium relative to peer postings."""
    return pay.skill_premiums(read_star(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, middle and upper salary quantiles per month and industry."""
    return pay.monthly_salary_estimates(read_star(spark, data_dir))


def employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure employer concentration per industry and month."""
    return employers.concentration(read_star(spark, data_dir))


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company ID to a canonical employer by linking IDs that share a name."""
    bronze = read_bronze(spark, data_dir)
    return employers.alias_groups(
        bronze["companies"], silver.job_postings(bronze["job_postings"])
    )


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles that make up at least 0.1% of postings with a title."""
    return titles.frequent_titles(read_star(spark, data_dir).silver["job_postings"])


def level_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings classified by each level keyword, and how many of them are partial-word matches."""
    return titles.keyword_audit(read_star(spark, data_dir).silver["job_postings"])
