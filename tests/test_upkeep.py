"""Tests for warehouse maintenance: incremental merges, catalog registration and landing area retention."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from joblake.cli import main
from joblake.jobs import bronze, catalog, merge, purge
from joblake.jobs.retention import LandingArea
from joblake.operators.frames import row_counts, create_local_df
from joblake.plans.gold import MARTS
from joblake.queries.jobs import merge_loads_into_warehouse
from joblake.schemas import INPUT_SCHEMAS, LAYER_TABLES, LINKS, LOOKUPS
from joblake.sources.inputs import read_input
from joblake.storage.files import TempFolder
from joblake.storage.layer import Layer
from joblake.warehouse import Warehouse
from tests.expected import append_landed_day
from tests.support import (
    DEFAULT_LOAD_DATE,
    SimulatedCrash,
    assert_same_rows,
    duck,
    get_file_mtimes,
    fetch_sql_rows,
    stop,
    write_landing_day,
)


def rebuild_tables_from_sql(connection):
    """Rebuild the twelve silver tables and six marts from reference SQL, each as a dict of key to compared value."""
    keyed_tables = ("job_postings", "job_timelife", "companies", "skills")
    tables = {
        table: {row[0]: row for row in fetch_sql_rows(connection, f"silver_{table}")}
        for table in keyed_tables
    }
    lookup_rows = fetch_sql_rows(connection, "silver_lookups")
    bridge_rows = fetch_sql_rows(connection, "silver_bridges")
    tables |= {
        lookup.table: {row[1]: row for row in lookup_rows if row[0] == lookup.kind}
        for lookup in LOOKUPS
    }
    tables |= {
        table: {row: row for row in bridge_rows if row[0] == dimension.kind}
        for table, dimension in LINKS.items()
    }
    non_avg_columns = "COLUMNS(lambda name: name NOT LIKE 'avg%')"
    return tables | {
        mart: {
            row[:-1]: row[-1]
            for row in fetch_sql_rows(connection, mart, non_avg_columns)
        }
        for mart in MARTS
    }


def test_incremental_merge_counts_match_daily_full_rebuild(spark, odd_dir):
    connection, expected = duck(odd_dir), []
    after = rebuild_tables_from_sql(connection)
    for day in sorted(
        {
            day
            for day, _, status, *_ in fetch_sql_rows(connection, "bronze_load")
            if status == "loaded"
        }
    ):
        append_landed_day(connection, day)
        before = after
        after = rebuild_tables_from_sql(connection)
        for table, new in after.items():
            old = before[table]
            rows_updated = sum(old[key] != new[key] for key in old.keys() & new.keys())
            expected.append(
                (
                    day,
                    table,
                    len(new),
                    len(new.keys() - old.keys()),
                    rows_updated,
                    len(old.keys() - new.keys()),
                )
            )
    assert expected
    assert_same_rows(merge_loads_into_warehouse(spark, odd_dir), expected)


def test_merge_skips_full_history_scan_and_compares_only_affected_postings(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    later_date = DEFAULT_LOAD_DATE + timedelta(1)
    compared_counts = []
    original_changes = merge._changes

    def spy_changes(before, after, *args):
        if "title" in before.columns:
            compared_counts.append((before.count(), after.count()))
        return original_changes(before, after, *args)

    def load_and_merge(day, **records):
        write_landing_day(warehouse.landing, day, **records)
        bronze.load_landing_folders(warehouse.bronze, warehouse.landing, [day])
        merge.merge_loaded_days(warehouse)

    load_and_merge(
        DEFAULT_LOAD_DATE,
        job_postings=[f"{job},Clerk" for job in range(20)],
        job_skills=["20,8"],
    )
    monkeypatch.setattr(merge, "full_history", stop)
    monkeypatch.setattr(merge, "_changes", spy_changes)
    load_and_merge(later_date, job_postings=["1,Lead", "20,Clerk"])

    report = {
        row.table_name: row[2:] for row in merge.merge_report(warehouse).collect()
    }
    assert (report["job_postings"], report["job_skills"], compared_counts) == (
        (21, 1, 1, 0),
        (1, 1, 0, 0),
        [(1, 2)],
    )


def test_landing_records_are_scanned_once_across_days_and_files(spark, tmp_path):
    later_date = DEFAULT_LOAD_DATE + timedelta(1)
    rejected_date = DEFAULT_LOAD_DATE + timedelta(2)
    read_count = spark.sparkContext.accumulator(0)
    # Synthetic data: duplicate records, null IDs and text, and files that map to no table.
    lines = [
        (day, f"{table}.csv", 0, "header")
        for day in (DEFAULT_LOAD_DATE, later_date)
        for table in LAYER_TABLES
    ]
    lines += [
        (DEFAULT_LOAD_DATE, "job_skills.csv", 1, text)
        for text in ("2,8", "2,8", "2,", ",8")
    ]
    lines += [
        (later_date, "job_postings.csv", 1, text)
        for text in ("2,Clerk", "2,Lead", ",Clerk", "", None)
    ]
    lines += [
        (later_date, file_name, 1, "3,Clerk") for file_name in (None, "", "a/b=c" * 99)
    ]
    lines += [
        (later_date, "job_skills.csv", 1, "2,"),
        (rejected_date, "job_postings.csv", 1, "4,Clerk"),
    ]
    records_df = create_local_df(
        spark,
        [(record_id, *line) for record_id, line in enumerate(lines)],
        INPUT_SCHEMAS["landing_records"],
    )
    count_reads_udf = udf(
        lambda _: read_count.add(1) or True, "boolean"
    ).asNondeterministic()

    warehouse = Warehouse(spark, str(tmp_path))
    report_df = merge.load_and_merge(
        warehouse, records_df.coalesce(1).filter(count_reads_udf("record_id"))
    ).filter("row_count > 0")

    assert_same_rows(
        report_df,
        [
            (later_date, "job_postings", 1, 1, 0, 0),
            (later_date, "job_skills", 2, 2, 0, 0),
        ],
    )
    assert_same_rows(
        warehouse.silver.tables()["job_postings"].select("job_id", "title"),
        [(2, "Lead")],
    )
    mtimes = get_file_mtimes(tmp_path)
    for replay_df in (records_df, records_df.limit(0)):
        assert_same_rows(
            merge.load_and_merge(warehouse, replay_df).filter("row_count > 0"),
            report_df.collect(),
        )
    assert get_file_mtimes(tmp_path) == mtimes
    assert read_count.value == len(lines)


def test_silver_row_counts_are_recomputed_only_after_write_by_another_job(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    count_calls = []
    monkeypatch.setattr(
        merge,
        "row_counts",
        lambda tables: count_calls.append(company_id) or row_counts(tables),
    )
    monkeypatch.setattr(merge, "MARTS", ["mart_kpis_over_time"])
    for company_id in (0, 100, 101, 102):
        day = DEFAULT_LOAD_DATE + timedelta(company_id)
        write_landing_day(warehouse.landing, day, companies=[f"{company_id},Firm"])
        bronze.load_landing_folders(warehouse.bronze, warehouse.landing, [day])
        if company_id == 102:
            purge.purge_stale_companies(warehouse.silver)
        merge.merge_loaded_days(warehouse)

    report_df = (
        merge.merge_report(warehouse)
        .filter("table_name = 'companies'")
        .orderBy("load_date")
    )
    assert [row.row_count for row in report_df.collect()] == [2, 3, 3]
    assert count_calls == [100, 102]


def test_interrupted_merge_resumes_and_catalog_reflects_result(
    spark, tmp_path, monkeypatch, capsys
):
    warehouse = Warehouse(spark, str(tmp_path))
    later_date = DEFAULT_LOAD_DATE + timedelta(40)
    query = """
        SELECT job_id, posted_date_key, skill_id, (SELECT count(*) FROM bronze.bronze_job_postings)
        FROM gold.fct_job_postings LEFT JOIN silver.silver_bridge_job_skills USING (job_id)"""

    def load_bronze(day, **records):
        write_landing_day(warehouse.landing, day, **records)
        bronze.load_landing_folders(warehouse.bronze, warehouse.landing, [day])

    def query_in_new_session():
        session = spark.newSession()
        catalog.attach(Warehouse(session, str(tmp_path)))
        return session.sql(query)

    # Job 2 is a late-arriving posting: its dates and skill are loaded forty days earlier.
    load_bronze(
        DEFAULT_LOAD_DATE,
        job_postings=["1,Clerk"],
        job_timelife=["2,20251003"],
        job_skills=["2,8"],
    )
    merge.merge_loaded_days(warehouse)
    assert_same_rows(query_in_new_session(), [(1, None, None, 1)])

    load_bronze(later_date, job_postings=["2,Lead"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(merge, "gold_models", stop)
        merge.merge_loaded_days(warehouse)
    assert main(["merge", "--warehouse", warehouse.root]) == 0
    assert_same_rows(query_in_new_session(), [(1, None, None, 2), (2, 20251003, 8, 2)])
    changed_df = merge.merge_report(warehouse).filter(
        "rows_inserted + rows_updated + rows_deleted > 0"
    )
    expected_counts = {
        "job_postings": 2,
        "job_timelife": 1,
        "job_skills": 1,
        "mart_kpis_over_time": 1,
    }
    assert_same_rows(
        changed_df,
        [
            (later_date, table, count, 1, 0, 0)
            for table, count in expected_counts.items()
        ],
    )

    mtimes = get_file_mtimes(tmp_path)
    merge.merge_loaded_days(warehouse)
    assert get_file_mtimes(tmp_path) == mtimes
    capsys.readouterr()
    assert main(["unused", warehouse.root]) == 0
    assert capsys.readouterr().out.split() == [
        f"{warehouse.landing}/{day:%d-%m-%Y}" for day in (DEFAULT_LOAD_DATE, later_date)
    ]


def test_retention_deletes_only_loaded_days_and_warns_on_delete_failure(
    spark, odd_dir, tmp_path, monkeypatch, caplog
):
    def raise_os_error(*_):
        raise OSError("busy")

    landing_area = LandingArea(read_input(spark, odd_dir, "landing_records"))
    layer = Layer(spark, str(tmp_path))
    landing_root = landing_area.folder.root.removeprefix("file:")
    landing_mtimes = get_file_mtimes(landing_root)
    landing_area.clean_up(layer)
    landing_area.load_into(layer)
    with monkeypatch.context() as patch:
        patch.setattr(TempFolder, "remove", raise_os_error)
        landing_area.clean_up(layer)
    assert get_file_mtimes(landing_root) == landing_mtimes and "busy" in caplog.text

    layer_mtimes = get_file_mtimes(tmp_path)
    for _ in range(2):
        landing_area.load_into(layer)
        landing_area.clean_up(layer)
    assert (
        get_file_mtimes(tmp_path) == layer_mtimes
        and get_file_mtimes(landing_root).items() < landing_mtimes.items()
    )
    assert_same_rows(
        landing_area.report(layer), fetch_sql_rows(duck(odd_dir), "landing_retention")
    )


def test_temp_folder_does_not_delete_its_root_or_outside_paths(spark, tmp_path):
    (tmp_path / "keep").write_text("mine")
    folder = TempFolder(spark, str(tmp_path), "own")
    for name in ("../keep", "..", ".", ""):
        folder.remove(name)
    assert (tmp_path / "keep").exists() and Path(folder.root).exists()
