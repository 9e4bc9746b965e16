"""Report why postings are excluded from each mart and the training table, to help reconcile their totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from joblake.operators.frames import union_all
from joblake.operators.joins import join_dimension, join_large
from joblake.plans.star import REPORTING_FLOOR, Star
from joblake.schemas import INDUSTRIES, JOB_FUNCTIONS, JOB_GROUPS, LINKS, Dimension

# Dimension match statuses, weakest first: foreign key only, matching dimension row, matching row with a non-null name.
LINKED, KNOWN, NAMED = 1, 2, 3

_DIRECT_DIMENSIONS = (JOB_GROUPS, JOB_FUNCTIONS, INDUSTRIES)
_MISSING_DIMENSION_REASONS = {
    "no_group": JOB_GROUPS.kind,
    "no_function": JOB_FUNCTIONS.kind,
}

# Per model: whether it requires a date in the reporting period, and its minimum match statuses in evaluation order.
_MODEL_REQUIREMENTS = {
    "mart_kpis_over_time": (True, {}),
    "mart_industries_analysis": (True, {"no_industry": KNOWN}),
    "mart_job_functions_analysis": (True, {"no_group": KNOWN}),
    "mart_skills_deep_dive": (
        True,
        {"no_group": KNOWN, "no_function": KNOWN, "no_skill": KNOWN},
    ),
    "mart_locations_analysis": (False, {"no_city": LINKED}),
    "mart_benefits_analysis": (False, {"no_benefit": KNOWN}),
    "ml_training_dataset": (
        False,
        {"no_group": NAMED, "no_industry": NAMED, "no_skill": NAMED, "no_city": NAMED},
    ),
}


def mart_coverage(star: Star) -> DataFrame:
    """Return posting counts and shares per model and outcome (the first failed requirement, or 'counted')."""
    status_cols = [dimension.kind for dimension in LINKS.values()]
    is_reported = expr(f"posted_date_key >= {REPORTING_FLOOR:%Y%m%d} AS is_reported")
    postings_df = join_large(star.facts, _link_match_statuses(star), "job_id", "left")
    grouped_df = postings_df.groupBy(
        is_reported, *status_cols, *(dimension.key for dimension in _DIRECT_DIMENSIONS)
    ).count()
    for dimension in _DIRECT_DIMENSIONS:
        grouped_df = _with_match_status(star, grouped_df, dimension)

    stack_args = ", ".join(
        f"'{model}', {_outcome_sql(*requirements)}"
        for model, requirements in _MODEL_REQUIREMENTS.items()
    )
    outcomes_df = grouped_df.selectExpr(
        "count",
        f"stack({len(_MODEL_REQUIREMENTS)}, {stack_args}) AS (model_name, outcome)",
    )
    counts_df = outcomes_df.groupBy("model_name", "outcome").agg(
        expr("sum(count) AS job_postings_count")
    )
    total_postings_sql = "sum(job_postings_count) OVER (PARTITION BY model_name)"
    return counts_df.selectExpr(
        "*", f"job_postings_count / {total_postings_sql} AS share"
    )


def _outcome_sql(requires_date: bool, min_statuses: dict[str, int]) -> str:
    conditions = (
        {"no_date": "is_reported IS NULL", "before_floor": "NOT is_reported"}
        if requires_date
        else {}
    )
    for outcome, min_status in min_statuses.items():
        conditions[outcome] = (
            f"coalesce({_MISSING_DIMENSION_REASONS.get(outcome, outcome.removeprefix('no_'))}, 0) < {min_status}"
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in conditions.items()
    )
    return f"CASE {when_clauses} ELSE 'counted' END"


def _link_match_statuses(star: Star) -> DataFrame:
    """Return each job's highest match status for the skill, benefit and city dimensions."""
    status_dfs = (
        _with_match_status(star, star.links_for_join(link), dimension)
        for link, dimension in LINKS.items()
    )
    max_statuses = [
        F.max(dimension.kind).alias(dimension.kind) for dimension in LINKS.values()
    ]
    return union_all(status_dfs, fill_missing=True).groupBy("job_id").agg(*max_statuses)


def _with_match_status(star: Star, df: DataFrame, dimension: Dimension) -> DataFrame:
    status_sql = f"if({dimension.name} IS NULL, {KNOWN}, {NAMED}) AS {dimension.kind}"
    joined_df = join_dimension(
        df,
        star.names(dimension).selectExpr(dimension.key, status_sql),
        dimension.key,
        "left",
    )
    return joined_df.fillna({dimension.kind: LINKED})
