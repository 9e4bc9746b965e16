"""Skill demand and co-occurrence queries."""

from pyspark.sql import DataFrame, SparkSession

from joblake.jobs.reach import SkillReach
from joblake.plans import skills
from joblake.queries.gold import read_star
from joblake.sources.inputs import read_input
from joblake.storage.scratch import scratch_path


def read_skill_sets(spark: SparkSession, data_dir: str) -> skills.SkillSets:
    """Return the skill set of each posting in an input directory's bronze history."""
    return skills.skill_sets(read_star(spark, data_dir).silver)


def top_skills_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most in-demand skills for each job function."""
    return skills.top_skills_by_function(read_star(spark, data_dir))


def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend in each skill's share of postings."""
    return skills.demand_trend(read_star(spark, data_dir))


def untagged_skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known skills mentioned in a posting's requirements but missing from its skill list."""
    return skills.untagged_mentions(read_star(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skill pairs that co-occur in at least five postings, with their lift."""
    return skills.skill_pairs(read_skill_sets(spark, data_dir))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four skills."""
    return skills.skill_bundles(read_skill_sets(spark, data_dir))


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by PageRank in the skill co-occurrence graph."""
    return skills.skill_centrality(read_skill_sets(spark, data_dir))


def skill_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of related skills."""
    return skills.skill_communities(read_skill_sets(spark, data_dir))


def similar_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each posting, return up to five others with highly similar skill sets."""
    return skills.similar_postings(read_star(spark, data_dir).silver)


def approx_skill_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct job counts per skill from stored sketches."""
    reach = SkillReach(spark, scratch_path(spark, "reach"))
    reach.add(read_input(spark, data_dir, "bronze_job_skills"))
    return reach.estimates()
