"""Build the gold layer from published silver: the star schema as views, the marts and training set as tables."""

import logging
from collections import Counter
from typing import Any

from pyspark.sql import DataFrame

from joblake.errors import ChecksFailed, JobFailed
from joblake.operators.frames import row_counts, create_local_df
from joblake.plans.gold import (
    MODELS,
    STAR_MODELS,
    STORED_MODELS,
    blocked_models,
    gold_models,
    run_schema_tests,
)
from joblake.plans.star import Star
from joblake.schemas import LAYER_TABLES
from joblake.tables import LazyTables, Tables
from joblake.warehouse import Warehouse

logger = logging.getLogger(__name__)

SCHEMA_TESTS_TABLE = "gold_schema_tests"


def open_star(warehouse: Warehouse) -> Star:
    """Return the star schema over the published silver layer, which must contain all twelve source tables."""
    silver = warehouse.silver.tables()
    if missing := [table for table in LAYER_TABLES if table not in silver]:
        raise JobFailed(
            f"The silver layer lacks {', '.join(missing)}; rebuild it first"
        )
    return Star(silver)


def open_gold(warehouse: Warehouse) -> Tables:
    """Return all gold models by name: star schema views over published silver, plus the stored gold tables."""
    views = gold_models(open_star(warehouse), STAR_MODELS)
    stored = warehouse.gold.tables()
    return LazyTables(
        [*views, *stored], lambda name: views[name] if name in views else stored[name]
    )


def register_views(models: Tables) -> None:
    """Register each model as a temporary view for use in `spark.sql`."""
    for name, model in models.items():
        model.createOrReplaceTempView(name)


def build_gold(warehouse: Warehouse, strict: bool = False, **progress: Any) -> Tables:
    """Run schema tests, publish the gold tables, then register and return the models. Test results are always saved.

    In strict mode, models downstream of a failed test keep their previous version. The others are published
    before ChecksFailed is raised.
    """
    published_star = open_star(warehouse)
    star = published_star.with_stored_facts()
    results_df = warehouse.quality.save(
        SCHEMA_TESTS_TABLE, run_schema_tests(warehouse.spark, gold_models(star))
    )
    failures = Counter(
        row.model_name for row in results_df.filter("NOT passed").collect()
    )
    blocked = blocked_models(failures) if strict else set()

    staged = warehouse.gold.stage(
        gold_models(star, [name for name in STORED_MODELS if name not in blocked])
    )
    warehouse.gold.replace(
        staged, failed_tests=dict(failures), withheld=sorted(blocked), **progress
    )
    models = {**gold_models(published_star, STAR_MODELS), **warehouse.gold.tables()}
    register_views(
        {name: model for name, model in models.items() if name not in blocked}
    )

    if failures and strict:
        raise ChecksFailed(
            f"Schema tests failed on {', '.join(failures)}; withheld {', '.join(sorted(blocked))}"
        )
    if failures:
        logger.warning(
            "Published gold although schema tests failed on %s", ", ".join(failures)
        )
    return models


def gold_report(warehouse: Warehouse, models: Tables) -> DataFrame:
    """Report each model's row count, failed test count, and whether an upstream test failure blocks it."""
    counts = row_counts(models)
    failures = warehouse.gold.progress["failed_tests"]
    blocked = blocked_models(failures)
    report = [
        (name, counts.get(name), failures.get(name, 0), name in blocked)
        for name in MODELS
    ]
    return create_local_df(
        warehouse.spark,
        report,
        "model_name string, row_count bigint, failed_tests bigint, blocked boolean",
    )
