"""Queries that train an ML model from scratch and apply it to all postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake.learning import (
    classify,
    forecast,
    salary,
    segments,
    suggestions,
    synonyms,
    topics,
)
from joblake.plans.marts import kpis_by_dimension
from joblake.plans.star import REPORTING_FLOOR
from joblake.queries.gold import ml_training_dataset, read_star
from joblake.queries.skills import read_skill_sets
from joblake.sources.inputs import read_bronze, read_input
from joblake.storage.layer import Layer
from joblake.storage.scratch import materialize, scratch_path


def predict_job_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each complete posting's job group from its text and skills."""
    dataset = ml_training_dataset(spark, data_dir)
    predictions = classify.train_and_evaluate(
        dataset, "group_job_function_name", scratch_path(spark, "model")
    )
    return predictions.withColumnsRenamed(
        {"actual": "actual_group", "predicted": "predicted_group"}
    )


def predict_job_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each complete posting's seniority level from its text, excluding the title."""
    dataset = ml_training_dataset(spark, data_dir)
    predictions = classify.train_and_evaluate(
        dataset, "job_level", scratch_path(spark, "model")
    )
    return predictions.withColumnsRenamed(
        {"actual": "actual_level", "predicted": "predicted_level"}
    )


def predict_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the maximum salary for each posting."""
    return salary.train_and_evaluate(
        read_star(spark, data_dir), scratch_path(spark, "model")
    )


def suggest_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten additional skills for each posting."""
    links = read_star(spark, data_dir).silver["job_skills"]
    return suggestions.train_and_evaluate(
        links, Layer(spark, scratch_path(spark, "model"))
    )


def posting_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting to a market segment based on its skills."""
    return segments.posting_segments(read_skill_sets(spark, data_dir).baskets)


def forecast_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual posting counts per job group for the last four full weeks before the latest load."""
    (latest_load,) = (
        read_input(spark, data_dir, "bronze_job_postings")
        .agg(F.max("load_date"))
        .first()
    )
    return forecast.backtest_weekly_demand(
        read_star(spark, data_dir), as_of=latest_load or REPORTING_FLOOR
    )


def requirement_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from job requirements and compute each topic's monthly share of postings."""
    return topics.monthly_topics(read_star(spark, data_dir))


def skill_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each skill to the canonical name it shares with its synonyms."""
    return synonyms.skill_synonyms(read_bronze(spark, data_dir))


def kpis_by_merged_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs per skill and level, grouping synonyms under their canonical name."""
    columns = ("job_id", "title", "job_function_id", "salary_max", "salary_min")
    star = read_star(spark, data_dir).with_stored_postings(columns, "job_skills")
    mapping = synonyms.skill_synonyms(read_bronze(spark, data_dir), star)
    mapping = materialize(mapping.select("skill_id", "canonical_name"))
    links = star.links_for_join("job_skills")
    return kpis_by_dimension(
        star.reported_facts(), mapping, "skill_id", "canonical_name", links
    )
