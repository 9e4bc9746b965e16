"""Tests for building, validating, exporting and purging the warehouse layers."""

import shutil
from datetime import timedelta

import pytest

from joblake.errors import ChecksFailed, ExportFailed, JobFailed
from joblake.jobs import export, gold, purge, silver
from joblake.operators.frames import row_counts, create_local_df
from joblake.plans.gold import MODELS, blocked_models
from joblake.plans.silver import silver_tables
from joblake.queries.silver import silver_key_checks
from joblake.schemas import DIMENSIONS, DIRECT_DIMENSIONS, LINKS
from joblake.sources.inputs import read_bronze
from joblake.storage.layer import Layer
from joblake.warehouse import Warehouse
from tests.support import (
    DEFAULT_LOAD_DATE,
    SimulatedCrash,
    assert_same_rows,
    create_bronze_tables,
    duck,
    get_file_mtimes,
    fetch_sql_rows,
    stop,
)


def create_valid_history(spark, jobs, **overrides):
    """Create bronze history with no key violations, where every job references ID 1 of each dimension."""
    job_rows = [{"job_id": str(job)} for job in range(jobs)]
    tables = {
        "job_postings": [
            job | {dimension.key: "1" for dimension in DIRECT_DIMENSIONS}
            for job in job_rows
        ],
        "job_timelife": [job | {"created_on_date_key": "20251001"} for job in job_rows],
        **{
            dimension.table: [{dimension.key: "1", dimension.name: "One"}]
            for dimension in DIMENSIONS
        },
        **{
            bridge: [job | {dimension.key: "1"} for job in job_rows]
            for bridge, dimension in LINKS.items()
        },
    }
    return create_bronze_tables(spark, **(tables | overrides))


def test_failed_checks_block_publishing_silver_and_dependent_gold_models(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(JobFailed, match="silver layer lacks"):
        gold.build_gold(warehouse)
    silver.rebuild_silver(warehouse, create_valid_history(spark, jobs=1), strict=True)
    assert list(gold.build_gold(warehouse, strict=True)) == list(MODELS)
    assert spark.sql(
        "SELECT job_level FROM fct_job_postings JOIN dim_job USING (job_id)"
    ).collect() == [("Staff",)]

    invalid_history = create_valid_history(spark, jobs=2, cities=[])
    with pytest.raises(ChecksFailed, match=r"job_cities\(city_id\): 2"):
        silver.rebuild_silver(warehouse, invalid_history, strict=True)
    assert set(row_counts(warehouse.silver.tables()).values()) == {1}
    assert (
        warehouse.quality.tables()[silver.KEY_CHECKS_TABLE].filter("NOT passed").count()
        == 1
    )

    silver.rebuild_silver(warehouse, invalid_history)
    with pytest.raises(
        ChecksFailed, match="withheld mart_locations_analysis, ml_training_dataset"
    ):
        gold.build_gold(warehouse, strict=True)
    models = gold.open_gold(warehouse)
    assert models["mart_kpis_over_time"].collect() == [(2025, 10, 2)]
    assert models["mart_locations_analysis"].collect() == [(2025, 10, "One", 1)]
    assert models["dim_cities"].count() == 0


def test_models_are_topologically_sorted_and_failures_propagate_downstream():
    names = list(MODELS)
    assert all(
        names.index(source) < names.index(name)
        for name, model in MODELS.items()
        for source in model.reads
    )
    assert blocked_models({"fct_job_benefits"}) == {
        "mart_benefits_analysis",
        "ml_training_dataset",
    }
    assert {"fct_job_postings", "mart_kpis_over_time"} <= blocked_models({"dim_date"})


def test_rejected_rows_are_quarantined_with_full_record(spark, odd_dir, tmp_path):
    quarantined_df = silver.quarantine_lost_rows(
        Warehouse(spark, str(tmp_path)), read_bronze(spark, odd_dir)
    )
    outcome_counts = fetch_sql_rows(duck(odd_dir), "bronze_row_accounting")
    assert_same_rows(
        quarantined_df.groupBy("table_name", "reason").count(),
        [row for row in outcome_counts if row[1] in ("bad_key", "no_parent")],
    )
    assert (
        quarantined_df.filter(
            """reason = 'no_parent' AND record LIKE '{"job_id":"900","skill_id":%'"""
        ).count()
        > 0
    )


def test_exports_overwrite_targets_and_continue_after_a_failure(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    export_dir = str(tmp_path / "export")

    def write_marts(marts, rows):
        df = create_local_df(spark, rows, "name string, job_postings_count bigint")
        warehouse.gold.replace_all(warehouse.gold.stage(dict.fromkeys(marts, df)))

    missing_mart, *other_marts = export.TABS
    write_marts(other_marts, [("earlier", 1)] * 20)
    with pytest.raises(ExportFailed, match=missing_mart):
        export.export_marts(warehouse, export_dir)
    assert {folder.name for folder in (tmp_path / "export").iterdir()} == {
        export.TABS[mart] for mart in other_marts
    }

    write_marts(export.TABS, [('a,"b"\r\nế', 2), (None, 3)])
    export.export_marts(warehouse, export_dir)
    report_df = export.export_report(warehouse, export_dir)
    assert_same_rows(
        report_df, [(tab, mart, 2, 2, 5) for mart, tab in export.TABS.items()]
    )


def test_purge_is_atomic_across_tables_and_idempotent(spark, tmp_path, monkeypatch):
    days_since_seen = {"1": 0, "2": 60, "3": 61}
    history = create_bronze_tables(
        spark,
        companies=[
            {"company_id": key, "load_date": DEFAULT_LOAD_DATE - timedelta(days)}
            for key, days in days_since_seen.items()
        ],
        job_postings=[
            {"job_id": str(job), "company_id": key}
            for job, key in enumerate(["2", "3", "99", None])
        ],
    )
    layer = Layer(spark, str(tmp_path))
    tables = silver_tables(history)
    layer.replace(
        layer.stage({name: tables[name] for name in ("companies", "job_postings")})
    )
    tables_before = layer.tables()
    manifest_before = layer.manifest
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Layer, "replace", stop)
        purge.purge_stale_companies(layer)
    assert layer.manifest == manifest_before

    purge.purge_stale_companies(layer)
    report_df = purge.purge_report(tables_before, layer.tables()).drop("company_name")
    assert_same_rows(
        report_df, [(0, 2, False), (1, None, True), (2, 99, False), (3, None, False)]
    )
    assert_same_rows(layer.tables()["companies"].select("company_id"), [(1,), (2,)])

    mtimes = get_file_mtimes(tmp_path)
    purge.purge_stale_companies(layer)
    assert get_file_mtimes(tmp_path) == mtimes


def test_key_checks_continue_when_an_input_table_is_missing(
    spark, odd_dir, tmp_path, caplog
):
    shutil.copytree(
        odd_dir, tmp_path / "input", ignore=shutil.ignore_patterns("bronze_skills.*")
    )
    results = silver_key_checks(spark, str(tmp_path / "input")).collect()

    skipped = [row[:3] for row in results if row.passed is None]
    assert skipped == [
        ("skills", "primary_key", "skill_id"),
        ("job_skills", "foreign_key", "skill_id"),
    ]
    assert len(results) == 23 and "Table skills is missing" in caplog.text
