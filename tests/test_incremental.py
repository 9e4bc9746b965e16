"""Test the incremental jobs, which process only new bronze rows."""

from datetime import timedelta

import pytest

from joblake.cli import main
from joblake.jobs import bronze, daily
from joblake.jobs.refresh import IndustriesMart
from joblake.jobs.upsert import PostingsTable
from joblake.plans.marts import industries_analysis
from joblake.plans.silver import job_postings
from joblake.plans.star import Star
from joblake.sources.inputs import read_input
from joblake.storage.files import HadoopFileSystem
from joblake.storage.manifest import ManifestFolder
from joblake.streaming.arrivals import read_input_stream
from joblake.streaming.catalog import STREAMS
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
    write_inputs,
    write_landing_day,
    write_rows,
)

# An old job and a recent job, followed by a batch that updates only the recent job.
OLD, RECENT, AGAIN = (
    {
        "row_id": n,
        "job_id": job_id,
        "skill_id": str(n),
        "created_on_date_key": date_key,
        "load_date": DEFAULT_LOAD_DATE + timedelta(day_offset),
    }
    for n, (job_id, date_key, day_offset) in enumerate(
        [("1", "20250905", 0), ("900", "20260105", 100), ("900", "20260106", 101)]
    )
)


def test_upserts_resume_after_crash_and_skip_replayed_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    history_df = read_input(spark, odd_dir, "bronze_job_postings")
    PostingsTable(spark, str(tmp_path)).apply(history_df, up_to_row_id=1900)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HadoopFileSystem, "create_text", stop)
        PostingsTable(spark, str(tmp_path)).apply(history_df, up_to_row_id=2000)

    table = PostingsTable(spark, str(tmp_path))
    assert table.last_row_id() == 1900
    table.catch_up(history_df)
    mtimes = get_file_mtimes(tmp_path)
    table.apply(history_df, up_to_row_id=1900)
    table.catch_up(history_df)

    assert get_file_mtimes(tmp_path) == mtimes
    assert_same_rows(table.read(), fetch_sql_rows(duck(odd_dir), "silver_job_postings"))


def test_refresh_rewrites_only_affected_month_partitions(spark, tmp_path, monkeypatch):
    date_keys = {"1": "20250905", "2": "20251005", "3": "20251105", "4": "20251205"}
    rows = {
        "job_postings": [
            {"job_id": job_id, "industry_id": job_id, "salary_max": "900"}
            for job_id in date_keys
        ],
        "job_timelife": [
            {"job_id": job_id, "created_on_date_key": date_key}
            for job_id, date_key in date_keys.items()
        ],
        "industries": [
            {"industry_id": job_id, "industry_name": f"Industry {job_id}"}
            for job_id in date_keys
        ],
    }
    mart = IndustriesMart(spark, str(tmp_path))

    def refresh_with(day_offset, **new_rows):
        for table, row in new_rows.items():
            rows[table].append(
                row | {"load_date": DEFAULT_LOAD_DATE + timedelta(day_offset)}
            )
        history = create_bronze_tables(spark, **rows)
        before = mart.mart.manifest.folders
        refreshed_months = mart.refresh(history)
        after = mart.mart.manifest.folders
        assert refreshed_months == {
            month for month in before | after if before.get(month) != after.get(month)
        }
        assert_same_rows(
            mart.read(), industries_analysis(Star.from_bronze(history)).collect()
        )
        return refreshed_months

    assert refresh_with(0) == {"202509", "202510", "202511", "202512"}
    assert (
        refresh_with(
            1,
            job_postings=rows["job_postings"][3],
            job_timelife=rows["job_timelife"][3],
        )
        == set()
    )
    assert refresh_with(
        2, job_timelife={"job_id": "1", "created_on_date_key": "20251020"}
    ) == {"202509", "202510"}
    assert refresh_with(3, industries={"industry_id": "3", "industry_name": None}) == {
        "202511"
    }
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(mart.mart, "write", stop)
        refresh_with(
            0, job_postings={"job_id": "2", "industry_id": "2", "title": "Late Lead"}
        )
    assert refresh_with(0) == {"202510"}

    mtimes = get_file_mtimes(tmp_path)
    assert refresh_with(0) == set() and get_file_mtimes(tmp_path) == mtimes


def test_cli_upsert_and_refresh_match_full_rebuild_after_each_daily_load(
    spark, tmp_path
):
    history_row = {
        "row_id": 2**62,
        "job_id": "1",
        "title": "Given",
        "load_date": DEFAULT_LOAD_DATE,
    }
    input_dir = write_inputs(tmp_path / "in", {"bronze_job_postings": [history_row]})
    warehouse = Warehouse(spark, str(tmp_path))
    options = ["--warehouse", warehouse.root, "--history", input_dir, "--table"]

    for batch_index, job_ids in enumerate([(1, 2, 3, 4), (2, 5), (3,)]):
        day = DEFAULT_LOAD_DATE + timedelta(40 * batch_index)
        postings = [
            f"{job_id},Lead {batch_index},,,{900 + batch_index},,,,,,,7"
            for job_id in job_ids
        ]
        dates = [f"{job_id},{day:%Y%m%d}" for job_id in job_ids]
        write_landing_day(
            warehouse.landing,
            day,
            job_postings=postings,
            job_timelife=dates,
            industries=["7,Mining"],
        )
        bronze.load_landing_folders(warehouse.bronze, warehouse.landing, [day])
        assert main(["upsert", *options, f"{tmp_path}/postings"]) == 0
        assert main(["refresh", *options, f"{tmp_path}/mart"]) == 0

        history = daily.full_history(warehouse, input_dir)
        expected_mart = industries_analysis(Star.from_bronze(history)).collect()
        assert_same_rows(
            IndustriesMart(spark, f"{tmp_path}/mart").read(), expected_mart
        )
        expected_postings = job_postings(history["job_postings"]).collect()
        assert_same_rows(
            PostingsTable(spark, f"{tmp_path}/postings").read(), expected_postings
        )

    loaded_df = warehouse.bronze.tables()["job_postings"].orderBy("row_id")
    assert [row.job_id for row in loaded_df.collect()] == list("1234253")
    assert len(warehouse.bronze.manifest.folders["job_postings"]) == 3


@pytest.fixture
def jobs_read(monkeypatch):
    """Provide a function that runs an action and returns the job IDs in every stored partition it read."""

    def capture_job_ids(action):
        captured_dfs = []
        original_read = ManifestFolder._read
        with monkeypatch.context() as patch:
            patch.setattr(
                ManifestFolder,
                "_read",
                lambda *args: captured_dfs.append(original_read(*args))
                or captured_dfs[-1],
            )
            action()
        return {
            row.job_id
            for df in captured_dfs
            if "job_id" in df.columns
            for row in df.collect()
        }

    return capture_job_ids


@pytest.mark.parametrize(
    "name",
    ["current_postings", "monthly_postings", "listing_spells", "new_skill_links"],
)
def test_single_job_micro_batch_prunes_unrelated_partitions(
    spark, tmp_path, jobs_read, name
):
    (source_table,), source_dir = STREAMS[name].streamed, tmp_path / "arrivals"
    job = STREAMS[name].open(
        spark,
        write_inputs(tmp_path, {"bronze_job_postings": [OLD, RECENT]}),
        f"{tmp_path}/job",
    )
    source_dir.mkdir()

    def run_micro_batch(row):
        write_rows(source_dir / f"{row['row_id']}.parquet", source_table, [row])
        job.start(
            read_input_stream(spark, str(source_dir), source_table)
        ).awaitTermination()

    run_micro_batch(OLD)
    run_micro_batch(RECENT)
    assert jobs_read(lambda: run_micro_batch(AGAIN)) == {900}


def test_single_job_incremental_batch_prunes_unrelated_partitions(
    spark, tmp_path, jobs_read
):
    table = PostingsTable(spark, f"{tmp_path}/postings")
    mart = IndustriesMart(spark, f"{tmp_path}/mart")

    def ingest(*rows):
        history = create_bronze_tables(spark, job_postings=rows, job_timelife=rows)
        table.catch_up(history["job_postings"])
        mart.refresh(history)

    ingest(OLD, RECENT)
    assert jobs_read(lambda: ingest(OLD, RECENT, AGAIN)) == {900}
