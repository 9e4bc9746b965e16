"""Queries that replay stored history through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from joblake.sources.inputs import read_input
from joblake.storage.scratch import scratch_path
from joblake.streaming.arrivals import replay
from joblake.streaming.pages import PageIngest
from joblake.streaming.postings import (
    CurrentPostings,
    ListingSpells,
    MonthlyPostings,
    PostingSnapshots,
)
from joblake.streaming.skills import NewSkillLinks, SkillDemandWindows


def stream_pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the postings from each parseable search page exactly once."""
    job = PageIngest(
        spark,
        scratch_path(spark, "stream"),
        read_input(spark, data_dir, "group_taxonomy"),
    )
    return job.catch_up(replay(spark, data_dir, "search_pages"))


def stream_current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each job, with its first load and load count."""
    job = CurrentPostings(spark, scratch_path(spark, "stream"))
    return job.catch_up(replay(spark, data_dir, "bronze_job_postings"))


def stream_monthly_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per month, updating the counts when posted dates change."""
    job = MonthlyPostings(
        spark,
        scratch_path(spark, "stream"),
        read_input(spark, data_dir, "bronze_job_postings"),
    )
    return job.catch_up(replay(spark, data_dir, "bronze_job_timelife"))


def stream_postings_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per job and load, joined to the dates from the same load."""
    job = PostingSnapshots(spark, scratch_path(spark, "stream"))
    return job.catch_up(
        replay(spark, data_dir, "bronze_job_postings"),
        replay(spark, data_dir, "bronze_job_timelife"),
    )


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each job was listed."""
    job = ListingSpells(spark, scratch_path(spark, "stream"))
    return job.catch_up(replay(spark, data_dir, "bronze_job_postings"))


def stream_new_skill_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each distinct job-skill pair exactly once."""
    job = NewSkillLinks(
        spark,
        scratch_path(spark, "stream"),
        read_input(spark, data_dir, "bronze_skills"),
    )
    return job.catch_up(replay(spark, data_dir, "bronze_job_skills"))


def stream_skill_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct jobs per skill over four-week sliding windows."""
    job = SkillDemandWindows(spark, scratch_path(spark, "stream"))
    return job.catch_up(replay(spark, data_dir, "bronze_job_skills"))
