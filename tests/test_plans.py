"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from joblake.queries.catalog import all_queries
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, sample_dir, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return lambda name: get_physical_plan(all_queries()[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name", ["mart_skills_deep_dive", "mart_industries_analysis", "kpis_by_company"]
)
def test_marts_scan_postings_once_without_text_columns_python_udfs_or_broadcast_hints(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("bronze_job_postings.parquet") == 1
    assert not re.search("job_description|job_requirement|Python|Broadcast", plan)


def test_lookup_kind_filter_is_pushed_down(plan_of):
    assert "EqualTo(lookup_kind,industry)" in plan_of("mart_industries_analysis")


def test_fact_join_reuses_dedup_partitioning(plan_of):
    assert plan_of("fct_job_postings").count("Exchange") == 2


def test_landing_query_prunes_unused_columns(plan_of):
    (schema,) = re.findall(r"ReadSchema: (.*)", plan_of("landing_companies"))
    assert re.findall(r"(\w+):", schema) == [
        "item_id",
        "crawl_date",
        "address",
        "company_id",
        "company_name",
    ]


def test_ordered_marts_return_sorted_rows(spark, sample_dir):
    months = all_queries()["mart_kpis_over_time"](spark, sample_dir).collect()
    counts = [
        row.job_postings_count
        for row in all_queries()["mart_benefits_analysis"](spark, sample_dir).collect()
    ]
    assert months == sorted(months) and counts == sorted(counts, reverse=True)
