"""Queries that transform saved search pages into landing datasets."""

from pyspark.sql import DataFrame, SparkSession

from joblake.jobs import land
from joblake.operators.frames import union_all
from joblake.plans import audits, landing
from joblake.sources import pages
from joblake.sources.inputs import read_input, read_input_for_parsing


def _read_crawled_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "crawled_postings")


def read_group_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the job groups to crawl."""
    return pages.job_groups(read_input(spark, data_dir, "group_taxonomy"))


def parse_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse search pages into one nested record per posting, skipping unreadable pages."""
    raw_pages = read_input_for_parsing(spark, data_dir, "search_pages")
    return land.read_postings(raw_pages, read_input(spark, data_dir, "group_taxonomy"))


def crawl_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether pagination completed and how many pages were lost, per crawl date and job group."""
    return audits.page_audit(
        pages.parse_pages(read_input_for_parsing(spark, data_dir, "search_pages"))
    )


def clean_posting_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert crawled descriptions and requirements from HTML to single-line plain text."""
    postings = read_input_for_parsing(spark, data_dir, "crawled_postings")
    return landing.with_plain_text(
        postings.select("item_id", "job_description", "job_requirement")
    )


def job_industry_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the job-to-industry bridge table, flagging each job's primary industry."""
    return landing.job_industries(_read_crawled_postings(spark, data_dir))


def landing_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened posting per job and crawl date."""
    return landing.job_postings(_read_crawled_postings(spark, data_dir))


def landing_job_timelife(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creation, approval and expiry date keys per job and crawl date."""
    return landing.job_timelife(_read_crawled_postings(spark, data_dir))


def landing_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the companies for each crawl date."""
    return landing.companies(_read_crawled_postings(spark, data_dir))


def landing_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cities for each crawl date, assigning IDs in order of first appearance."""
    return landing.cities(_read_crawled_postings(spark, data_dir))


def landing_city_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the job board's location IDs to cities for each crawl date."""
    postings = _read_crawled_postings(spark, data_dir)
    return landing.city_mapping(postings, landing.cities(postings))


def landing_job_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job-to-city links for each crawl date."""
    postings = _read_crawled_postings(spark, data_dir)
    return landing.job_cities(postings, landing.cities(postings))


def landing_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the skills for each crawl date."""
    return landing.skills(_read_crawled_postings(spark, data_dir))


def landing_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the benefits for each crawl date."""
    return landing.benefits(_read_crawled_postings(spark, data_dir))


def landing_job_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the skill and benefit links for each crawl date, tagged with `link_kind`."""
    postings = _read_crawled_postings(spark, data_dir)
    links = {
        "skill": landing.job_skills(postings),
        "benefit": landing.job_benefits(postings),
    }
    return union_all(
        df.selectExpr(
            "crawl_date", f"'{kind}' AS link_kind", "job_id", f"{kind}_id AS linked_id"
        )
        for kind, df in links.items()
    )


def landing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the industries, job functions and job groups for each crawl date, tagged by kind."""
    return landing.categories(_read_crawled_postings(spark, data_dir))
