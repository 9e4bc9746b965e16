"""Denormalized dataset for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from joblake.operators.frames import union_all
from joblake.operators.joins import join_large
from joblake.plans.star import Star
from joblake.schemas import INDUSTRIES, JOB_FUNCTIONS, JOB_GROUPS, LINKS

_NAME_LISTS = {
    "all_skills": "job_skills",
    "all_cities": "job_cities",
    "all_benefits": "job_benefits",
}
_REQUIRED_COLUMNS = ["all_skills", "all_cities", JOB_GROUPS.name, INDUSTRIES.name]


def _aggregate_name_lists(star: Star) -> DataFrame:
    """Aggregate skill, city and benefit names per job, sorted for deterministic output.

    The three link tables are unioned and aggregated together, so postings are joined only once, with no fan-out.
    """
    linked_names = union_all(
        (
            star.with_name(star.links_for_join(link_table), dimension).select(
                "job_id", dimension.name
            )
            for link_table, dimension in LINKS.items()
        ),
        fill_missing=True,
    )
    agg_exprs = [
        _concat_sorted(LINKS[link_table].name).alias(column)
        for column, link_table in _NAME_LISTS.items()
    ]
    return linked_names.groupBy("job_id").agg(*agg_exprs)


def _concat_sorted(column: str) -> Column:
    return expr(
        f"if(count({column}) > 0, array_join(sort_array(collect_list({column})), ', '), NULL)"
    )


def training_dataset(star: Star) -> DataFrame:
    """Return one row of labels and text per posting that has skills, cities, a job group and an industry."""
    df = join_large(star.jobs, _aggregate_name_lists(star), "job_id")
    for dimension in (JOB_FUNCTIONS, JOB_GROUPS, INDUSTRIES):
        df = star.with_name(df, dimension, how="left")
    return df.dropna(subset=_REQUIRED_COLUMNS).select(
        "job_id",
        "title",
        "job_level",
        JOB_FUNCTIONS.name,
        JOB_GROUPS.name,
        INDUSTRIES.name,
        *_NAME_LISTS,
        "job_description",
        "job_requirement",
    )
