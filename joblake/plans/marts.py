"""The six dashboard marts and the KPI aggregation shared by two of them.

Marts group by name, so ids with the same name are merged and null names form their own group. All counts are of
distinct postings. A plain count suffices because the fact table has one row per posting and link rows are
deduplicated first.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from joblake.operators.frames import select_once
from joblake.operators.joins import join_dimension
from joblake.plans.star import REPORTING_FLOOR, Star
from joblake.schemas import (
    BENEFITS,
    INDUSTRIES,
    JOB_FUNCTIONS,
    JOB_GROUPS,
    LINKS,
    SKILLS,
    Dimension,
)

MONTH = ("calendar_year", "month_number")

# Additive KPI components that can be rolled up from partial aggregates.
_SUM_COLUMNS = {
    "job_postings_count": "count(*)",
    "salary_sum": "sum(salary_max * {weight})",
    "salary_weight": "sum(if(salary_max IS NULL, NULL, {weight}))",
    "lifespan_sum": "sum(job_lifespan_days * {weight})",
    "lifespan_weight": "sum(if(job_lifespan_days IS NULL, NULL, {weight}))",
}


def postings_count() -> Column:
    """Return the posting count measure shared by all marts. Assumes at most one row per posting in each group."""
    return expr("count(*) AS job_postings_count")


def kpis_by_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    name_column: str,
    links: DataFrame | None = None,
) -> DataFrame:
    """Compute posting count, average maximum salary and average lifespan per month, dimension name and level.

    Facts join to the dimension directly on `join_key`, or through the `links` bridge table (job_id, join key).
    A posting linked to two ids with the same name is counted once but has double weight in the averages. Postings
    with an unmatched key are excluded.
    """
    names = dimension.select(join_key, name_column)
    if links is None:
        # Pre-aggregate by id to shrink the join input and avoid skew from large employers.
        per_id = facts.groupBy(*MONTH, join_key, "job_level").agg(
            *_sum_aggregates(weight="1")
        )
        joined = join_dimension(per_id, names, join_key)
        sums = [expr(f"sum({column}) AS {column}") for column in _SUM_COLUMNS]
    else:
        weights = (
            join_dimension(links, names, join_key)
            .groupBy("job_id", name_column)
            .agg(expr("count(*) AS link_count"))
        )
        measures = select_once(
            facts,
            *MONTH,
            "job_level",
            "salary_max",
            "job_lifespan_days",
            keep=["job_id"],
        )
        joined = measures.join(weights, "job_id")
        sums = _sum_aggregates(weight="link_count")
    return (
        joined.groupBy(*MONTH, name_column, "job_level")
        .agg(*sums)
        .selectExpr(
            *MONTH,
            name_column,
            "job_level",
            "job_postings_count",
            "salary_sum / salary_weight AS avg_salary_max",
            "lifespan_sum / lifespan_weight AS avg_lifespan_days",
        )
    )


def _sum_aggregates(weight: str) -> list[Column]:
    return [
        expr(f"{template.format(weight=weight)} AS {column}")
        for column, template in _SUM_COLUMNS.items()
    ]


def dimension_kpis(
    star: Star, dimension: Dimension, floor: date = REPORTING_FLOOR
) -> DataFrame:
    """Compute KPIs for any star schema dimension, joining through its link table if it has one."""
    links = next(
        (
            star.links_for_join(link)
            for link, target in LINKS.items()
            if target == dimension
        ),
        None,
    )
    return kpis_by_dimension(
        star.reported_facts(floor),
        star.names(dimension),
        dimension.key,
        dimension.name,
        links,
    )


def industries_analysis(star: Star, floor: date = REPORTING_FLOOR) -> DataFrame:
    """Compute KPIs per month, industry and level."""
    return dimension_kpis(star, INDUSTRIES, floor)


def job_functions_analysis(star: Star, floor: date = REPORTING_FLOOR) -> DataFrame:
    """Compute KPIs per month, job group and level."""
    return dimension_kpis(star, JOB_GROUPS, floor)


def kpis_over_time(star: Star, floor: date = REPORTING_FLOOR) -> DataFrame:
    """Count postings per month, in chronological order."""
    return (
        star.reported_facts(floor).groupBy(*MONTH).agg(postings_count()).orderBy(*MONTH)
    )


def skills_deep_dive(star: Star, floor: date = REPORTING_FLOOR) -> DataFrame:
    """Count postings per month, job group, job function, skill and level."""
    fact_columns = [*MONTH, JOB_GROUPS.key, JOB_FUNCTIONS.key, "job_level"]
    facts = select_once(star.reported_facts(floor), *fact_columns, keep=["job_id"])
    # Repartition by job_id so the distinct and the join share one shuffle.
    skills = star.with_name(star.links_for_join("job_skills"), SKILLS).select(
        "job_id", SKILLS.name
    )
    with_skills = facts.join(skills.repartition("job_id").distinct(), "job_id")
    joined = star.with_name(star.with_name(with_skills, JOB_GROUPS), JOB_FUNCTIONS)
    return joined.groupBy(
        *MONTH, JOB_GROUPS.name, JOB_FUNCTIONS.name, "skill_name", "job_level"
    ).agg(postings_count())


def locations_analysis(star: Star) -> DataFrame:
    """Count postings per month and city over all dates. Unknown months and cities are kept as null."""
    with_cities = star.facts.join(star.linked_names("job_cities", how="left"), "job_id")
    return with_cities.groupBy(*MONTH, "city_name").agg(postings_count())


def benefits_analysis(star: Star) -> DataFrame:
    """Count postings per benefit over all dates, sorted by descending count."""
    benefits = (
        star.with_name(star.silver["job_benefits"], BENEFITS)
        .select("job_id", "benefit_name")
        .distinct()
    )
    return (
        benefits.groupBy("benefit_name")
        .agg(postings_count())
        .orderBy(desc("job_postings_count"), "benefit_name")
    )
