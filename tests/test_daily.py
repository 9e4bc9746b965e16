"""Test the pipeline end to end, from crawled pages to marts, as one run and as individual CLI commands."""

import json

import pytest

from joblake.cli import main
from joblake.errors import ChecksFailed
from joblake.jobs import bronze, gold, silver
from joblake.jobs.daily import run_daily
from joblake.operators.frames import row_counts
from joblake.plans.gold import MARTS
from joblake.schemas import LAYER_TABLES
from joblake.warehouse import Warehouse
from tests.expected import with_loaded_pages
from tests.odd_tables import CRAWL_DATES
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    get_file_mtimes,
    fetch_sql_rows,
    stop,
    write_inputs,
)


def test_daily_run_builds_correct_marts_after_crash_before_each_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    input_mtimes = get_file_mtimes(odd_dir)
    stages = [
        (bronze, "load_landing_folders", CRAWL_DATES[:1]),
        (silver, "rebuild_silver", None),
        (gold, "build_gold", None),
    ]
    for module, stage, days in stages:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(module, stage, stop)
            run_daily(spark, odd_dir, output_dir, days)
        assert not Warehouse(spark, output_dir).gold.tables()
    warehouse = run_daily(spark, odd_dir, output_dir)

    reference_db = with_loaded_pages(odd_dir)
    for mart in MARTS:
        assert_same_rows(
            warehouse.gold.tables()[mart], fetch_sql_rows(reference_db, mart)
        )
    bronze_counts = row_counts(warehouse.bronze.tables())
    assert all(
        bronze_counts[table] == len(reference_db.table(f"landed_{table}").fetchall())
        for table in LAYER_TABLES
    )
    assert get_file_mtimes(odd_dir) == input_mtimes

    output_mtimes = get_file_mtimes(output_dir)
    run_daily(spark, odd_dir, output_dir)
    assert get_file_mtimes(output_dir) == output_mtimes
    with pytest.raises(ChecksFailed):
        run_daily(spark, odd_dir, output_dir, strict=True)


def test_detects_same_size_file_change_and_logs_late_arriving_pages(
    spark, tmp_path, caplog
):
    def run_pipeline(company_name, page_count):
        pages = [
            {"page_id": n, "crawl_date": CRAWL_DATES[0], "group_id": "1", "page_no": n}
            for n in range(page_count)
        ]
        company = {
            "row_id": 1,
            "company_id": "1",
            "company_name": company_name,
            "load_date": CRAWL_DATES[0],
        }
        input_dir = write_inputs(
            tmp_path / "in", {"search_pages": pages, "bronze_companies": [company]}
        )
        companies_df = run_daily(spark, input_dir, f"{tmp_path}/out").silver.tables()[
            "companies"
        ]
        return (
            companies_df.first().company_name,
            (tmp_path / "in/bronze_companies.parquet").stat().st_size,
        )

    (first_name, first_size), (second_name, second_size) = run_pipeline(
        "Acme", 1
    ), run_pipeline("Acne", 3)
    assert (first_name, second_name, first_size) == ("Acme", "Acne", second_size)
    assert f"2 page(s) of {CRAWL_DATES[0]} came after" in caplog.text


def test_cli_processes_json_files_into_exported_tabs(spark, tmp_path, capsys):
    posting = {
        "jobId": 1,
        "createdOn": "2026-03-01T08:00:00+07:00",
        "skills": [{"skillId": 4, "skillName": "SQL"}],
    }
    page_path = tmp_path / "pages/crawl_date=2026-03-09/group_id=7/1-0.json"
    page_path.parent.mkdir(parents=True)
    page_path.write_text(json.dumps({"data": [posting]}))
    group = {"groupJobFunctionId": 7, "groupJobFunctionName": "Data"}
    (tmp_path / "groups.json").write_text(json.dumps({"data": [{"attributes": group}]}))

    def run_cli(command, *options):
        return main([command, "--warehouse", f"{tmp_path}/warehouse", *options])

    assert run_cli("silver") == run_cli("load", "--days", "2026-03-09") == 1
    assert (
        run_cli(
            "land",
            "--pages",
            f"{tmp_path}/pages",
            "--taxonomy",
            f"{tmp_path}/groups.json",
        )
        == 0
    )
    assert (
        run_cli("load", "--days", "2026-03-09")
        == run_cli("silver", "--strict")
        == run_cli("purge")
        == 0
    )
    assert (
        run_cli("gold", "--strict")
        == run_cli("export", "--target", f"{tmp_path}/tabs")
        == 0
    )

    (exported_csv,) = (tmp_path / "tabs" / "KPIs Over Time").glob("*.csv")
    assert (
        exported_csv.read_text()
        == "calendar_year,month_number,job_postings_count\n2026,3,1\n"
    )

    capsys.readouterr()
    assert (
        run_cli(
            "sql",
            "SELECT skill_name FROM fct_job_skills JOIN dim_skills USING (skill_id)",
        )
        == 0
    )
    assert "sql|" in capsys.readouterr().out
    assert (
        main(["unused", f"{tmp_path}/warehouse/silver"]) == 0
        and capsys.readouterr().out == ""
    )


def test_cli_saves_query_result(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "read_group_taxonomy",
                "--input",
                odd_dir,
                "--save",
                f"{tmp_path}/groups",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/groups"),
        [("1", "Sales"), ("2", None), ("misc", "Other")],
    )
