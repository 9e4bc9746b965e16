"""The twenty gold layer models, with their builders, dependencies and schema tests."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from joblake.operators.constraints import not_null, relationship, run_checks, unique
from joblake.plans import marts
from joblake.plans.star import Star
from joblake.plans.training import training_dataset
from joblake.schemas import DIMENSIONS, DIRECT_DIMENSIONS, LINKS
from joblake.tables import LazyTables, Tables


class Model(NamedTuple):
    """A gold model. `reads` lists its upstream models; a test failure in any of them blocks this model."""

    build: Callable[[Star], DataFrame]
    reads: tuple[str, ...] = ()


def _passthrough_model(table: str) -> Model:
    return Model(lambda star: star.silver[table])


# Cheap to derive from silver, so kept as views.
STAR_MODELS = {
    "dim_date": Model(Star.dim_date),
    "dim_job": Model(Star.dim_job),
    **{
        f"dim_{dimension.table}": _passthrough_model(dimension.table)
        for dimension in DIMENSIONS
    },
    **{f"fct_{link}": _passthrough_model(link) for link in LINKS},
    "fct_job_postings": Model(Star.fct_job_postings, ("dim_date",)),
}

_FACT_WITH_LEVEL_MODELS = ("fct_job_postings", "dim_job")
_FUNCTION_MODELS = ("dim_job_functions", "dim_group_job_functions")
_SKILL_MODELS = ("fct_job_skills", "dim_skills")
_CITY_MODELS = ("fct_job_cities", "dim_cities")
_BENEFIT_MODELS = ("fct_job_benefits", "dim_benefits")

MARTS = {
    "mart_kpis_over_time": Model(marts.kpis_over_time, ("fct_job_postings",)),
    "mart_skills_deep_dive": Model(
        marts.skills_deep_dive,
        (*_FACT_WITH_LEVEL_MODELS, *_FUNCTION_MODELS, *_SKILL_MODELS),
    ),
    "mart_locations_analysis": Model(
        marts.locations_analysis, ("fct_job_postings", *_CITY_MODELS)
    ),
    "mart_industries_analysis": Model(
        marts.industries_analysis, (*_FACT_WITH_LEVEL_MODELS, "dim_industries")
    ),
    "mart_job_functions_analysis": Model(
        marts.job_functions_analysis,
        (*_FACT_WITH_LEVEL_MODELS, "dim_group_job_functions"),
    ),
    "mart_benefits_analysis": Model(marts.benefits_analysis, _BENEFIT_MODELS),
}

STORED_MODELS = MARTS | {
    "ml_training_dataset": Model(
        training_dataset,
        (
            *_FACT_WITH_LEVEL_MODELS,
            *_FUNCTION_MODELS,
            "dim_industries",
            *_SKILL_MODELS,
            *_CITY_MODELS,
            *_BENEFIT_MODELS,
        ),
    ),
}

# In dependency order: a model reads only models that come before it.
MODELS = STAR_MODELS | STORED_MODELS

_DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_job": "job_id",
    **{f"dim_{dimension.table}": dimension.key for dimension in DIMENSIONS},
}

SCHEMA_TESTS = (
    *(
        test(model, key)
        for model, key in _DIMENSION_KEYS.items()
        for test in (unique, not_null)
    ),
    *(
        relationship(f"fct_{table}", "job_id", "dim_job")
        for table in ("job_postings", *LINKS)
    ),
    relationship("fct_job_postings", "posted_date_key", "dim_date", "date_key"),
    *(
        relationship("fct_job_postings", dimension.key, f"dim_{dimension.table}")
        for dimension in DIRECT_DIMENSIONS
    ),
    *(
        relationship(f"fct_{link}", dimension.key, f"dim_{dimension.table}")
        for link, dimension in LINKS.items()
    ),
)


def gold_models(star: Star, names: Collection[str] = tuple(MODELS)) -> Tables:
    """Return lazily built gold models, keyed by name."""
    return LazyTables(names, lambda name: MODELS[name].build(star))


def run_schema_tests(spark: SparkSession, models: Tables) -> DataFrame:
    """Run the schema tests and return one row per test with its failure count."""
    return run_checks(spark, models, SCHEMA_TESTS).selectExpr(
        "table_name AS model_name",
        "column_names AS column_name",
        "check_kind AS test_name",
        "violations AS failures",
        "passed",
    )


def blocked_models(failed_models: Collection[str]) -> set[str]:
    """Return all models directly or transitively downstream of a model with a failed test."""
    blocked: set[str] = set()
    for name, model in MODELS.items():
        if any(
            upstream in failed_models or upstream in blocked for upstream in model.reads
        ):
            blocked.add(name)
    return blocked
