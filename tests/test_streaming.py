"""Test that streaming jobs match batch results despite out-of-order data, duplicates and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from joblake.cli import main
from joblake.streaming.arrivals import read_input_stream, replay
from joblake.streaming.catalog import STREAMS
from tests.expected import plain_text, with_landed_pages
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    DEFAULT_LOAD_DATE,
    assert_same_rows,
    duck,
    fetch_sql_rows,
    write_rows,
)


def run_with_restart(spark, data_dir, folder, stream):
    """Stream shuffled rows from three files, simulating one crash between a micro-batch's write and its commit."""
    tables = generate_edge_case_tables()
    source_names = stream.streamed
    for name in source_names:
        random.Random(1).shuffle(tables[name])
        (folder / name).mkdir()

    def write_input_files(part):
        for name in source_names:
            duplicates = [] if name == "search_pages" else tables[name][:20]
            write_rows(
                folder / name / f"{part}.parquet",
                name,
                tables[name][part::3] + duplicates,
            )

    def process_available_files():
        job = stream.open(spark, data_dir, str(folder / "job"))
        job.catch_up(
            *(
                read_input_stream(spark, str(folder / name), name, files_per_batch=1)
                for name in source_names
            )
        )
        return job

    write_input_files(0)
    write_input_files(1)
    process_available_files()
    for commit_file in ("1", ".1.crc"):
        (folder / "job/checkpoint/commits" / commit_file).unlink()
    write_input_files(2)
    return process_available_files()


@pytest.fixture(scope="module")
def restarted(spark, odd_dir, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAMS)) as pool:
        yield {
            name: pool.submit(
                run_with_restart, spark, odd_dir, tmp_path_factory.mktemp(name), stream
            )
            for name, stream in STREAMS.items()
        }


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if name != "pages_to_bronze"]
)
def test_streaming_output_matches_batch_result(restarted, odd_dir, name):
    assert_same_rows(
        restarted[name].result().read(), fetch_sql_rows(duck(odd_dir), f"stream_{name}")
    )


def test_postings_and_malformed_pages_are_written_exactly_once(restarted, odd_dir):
    job = restarted["pages_to_bronze"].result()
    connection = with_landed_pages(odd_dir)
    columns = ", ".join(job.read().columns).replace(
        "load_date, job_id", "crawl_date, job_id::VARCHAR"
    )
    postings = fetch_sql_rows(connection, "crawled_jobs", columns)
    pages = fetch_sql_rows(connection, "page_contents", "page_id, postings IS NULL")

    assert_same_rows(
        job.read(),
        [(*row[:5], *map(plain_text, row[5:7]), *row[7:]) for row in postings],
    )
    assert_same_rows(
        job.quarantine().select("page_id"),
        [(page_id,) for page_id, is_malformed in pages if is_malformed],
    )


def test_replay_emits_all_rows_across_multiple_micro_batches(spark, odd_dir, tmp_path):
    batch_sizes = []
    stream_df = replay(spark, odd_dir, "bronze_job_skills")
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.option("checkpointLocation", str(tmp_path)).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert batch_sizes == [800, 800, 800]


def test_late_arriving_record_merges_listing_spells_on_next_cli_run(spark, tmp_path):
    source_dir = tmp_path / "bronze_job_postings.parquet"
    table_path = str(tmp_path / "spells")
    source_dir.mkdir()

    def ingest_and_read_spells(*day_offsets):
        rows = [
            {"job_id": "1", "load_date": DEFAULT_LOAD_DATE + timedelta(offset)}
            for offset in day_offsets
        ]
        write_rows(
            source_dir / f"{day_offsets[0]}.parquet", "bronze_job_postings", rows
        )
        assert (
            main(
                [
                    "stream",
                    "listing_spells",
                    "--input",
                    str(tmp_path),
                    "--table",
                    table_path,
                ]
            )
            == 0
        )
        return (
            STREAMS["listing_spells"]
            .open(spark, str(tmp_path), table_path)
            .read()
            .select("load_count", "days_listed")
        )

    assert_same_rows(ingest_and_read_spells(20, 48), [(1, 1), (1, 1)])
    assert_same_rows(ingest_and_read_spells(34), [(3, 29)])
