"""Test writing a crawl to the landing zone and loading it into bronze."""

import csv
from datetime import date
from pathlib import Path

import pytest

from joblake.errors import MissingLandingFiles
from joblake.jobs import bronze, land
from joblake.operators.frames import row_counts
from joblake.plans.landing import landing_sets
from joblake.plans.silver import silver_tables
from joblake.queries import crawl
from joblake.schemas import LANDING_HEADERS, LAYER_TABLES
from joblake.sources.inputs import read_input
from joblake.storage.layer import Layer
from tests.expected import plain_text, with_landed_pages
from tests.odd_tables import CRAWL_DATES
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    create_bronze_tables,
    duck,
    get_file_mtimes,
    fetch_sql_rows,
    stop,
)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_converts_posting_html_to_plain_text(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    connection = duck(data_dir)
    items = connection.execute(
        "SELECT item_id, job_description, job_requirement FROM crawled_postings"
    ).fetchall()
    postings = fetch_sql_rows(connection, "landing_postings_with_markup")

    assert_same_rows(
        crawl.clean_posting_html(spark, data_dir),
        [(row[0], *map(plain_text, row[1:])) for row in items],
    )
    assert_same_rows(
        crawl.landing_job_postings(spark, data_dir),
        [(*row[:3], *map(plain_text, row[3:5]), *row[5:]) for row in postings],
    )


def land_days(spark, data_dir, root, days=None):
    pages_df, taxonomy_df = (
        read_input(spark, data_dir, name) for name in ("search_pages", "group_taxonomy")
    )
    return land.land_crawl(pages_df, taxonomy_df, root, days)


@pytest.fixture(scope="module")
def landed(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    return root, land_days(spark, odd_dir, root)


def read_landing_records(root, day, table):
    part_files = sorted(Path(land.set_path(root, day, table)).glob("part-*"))
    assert part_files
    records = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == list(LANDING_HEADERS[table].values())
        records += rows
    return records


def test_lands_all_tables_with_expected_records_for_each_day(spark, odd_dir, landed):
    root, days = landed
    connection = with_landed_pages(odd_dir)
    assert sorted(day_dir.name for day_dir in Path(root).iterdir()) == [
        "02-03-2026",
        "03-03-2026",
        "08-02-2026",
    ]

    expected_counts = []
    for day in days:
        for table in LANDING_HEADERS:
            rows = connection.execute(
                f"FROM landed_{table} WHERE load_date = ?", [day]
            ).fetchall()
            expected_records = [
                ["" if value is None else str(value) for value in row[1:]]
                for row in rows
            ]
            assert_same_rows(read_landing_records(root, day, table), expected_records)
            expected_counts.append((day, f"{table}.csv", len(rows)))
    assert_same_rows(land.count_landed(spark, root, days), expected_counts)


def test_cities_are_written_in_id_order(landed):
    ids = [
        int(city_id)
        for city_id, _ in read_landing_records(landed[0], CRAWL_DATES[0], "cities")
    ]
    assert len(ids) > 9 and ids == list(range(1, len(ids) + 1))


def test_rerun_overwrites_only_requested_day_and_logs_unreadable_pages(
    spark, odd_dir, landed, caplog
):
    root, _ = landed
    records = read_landing_records(root, CRAWL_DATES[0], "skills")
    other_day_mtimes = get_file_mtimes(f"{root}/02-03-2026")
    assert land_days(spark, odd_dir, root, [CRAWL_DATES[0], date(2030, 1, 1)]) == [
        CRAWL_DATES[0]
    ]

    assert_same_rows(read_landing_records(root, CRAWL_DATES[0], "skills"), records)
    assert get_file_mtimes(f"{root}/02-03-2026") == other_day_mtimes
    assert "skipped 2 unreadable page(s)" in caplog.text


def test_rejects_day_missing_required_file_and_loads_other_days(spark, tmp_path):
    root = str(tmp_path / "landing")
    layer = Layer(spark, str(tmp_path / "bronze"))
    for day in CRAWL_DATES:
        for table in LAYER_TABLES:
            path = Path(land.set_path(root, day, table))
            path.parent.mkdir(parents=True, exist_ok=True)
            if (day, table) == (CRAWL_DATES[1], "skills"):
                path.mkdir()
            else:
                path.write_text(
                    ",".join(LANDING_HEADERS[table].values())
                    + "\n1,a\n"
                    + "," * 12
                    + "\n"
                )

    with pytest.raises(MissingLandingFiles, match=str(CRAWL_DATES[1])):
        bronze.load_landing_folders(layer, root, CRAWL_DATES)
    assert row_counts(layer.tables()) == dict.fromkeys(LAYER_TABLES, 1) | {
        bronze.REJECTED_TABLE: 12
    }
    assert layer.tables()["job_skills"].collect() == [("1", "a", CRAWL_DATES[0])]


def test_bronze_load_is_idempotent_after_crash_or_rerun(
    spark, odd_dir, tmp_path, monkeypatch
):
    records_df = read_input(spark, odd_dir, "landing_records")
    layer = Layer(spark, str(tmp_path))
    bronze.load_landing_records(
        layer, records_df.filter(f"crawl_date = '{CRAWL_DATES[0]}'")
    )
    first_day_mtimes = get_file_mtimes(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Layer, "append", stop)
        bronze.load_landing_records(layer, records_df)
    assert bronze.loaded_days(layer) == {CRAWL_DATES[0]}

    bronze.load_landing_records(layer, records_df)
    all_days_mtimes = get_file_mtimes(tmp_path)
    report = bronze.load_landing_records(
        Layer(spark, str(tmp_path)), records_df
    ).collect()

    assert (
        get_file_mtimes(tmp_path) == all_days_mtimes
        and first_day_mtimes.items() <= all_days_mtimes.items()
    )
    assert_same_rows(report, fetch_sql_rows(duck(odd_dir), "bronze_load"))
    stored_counts = row_counts(layer.tables())
    assert (
        stored_counts.pop(bronze.REJECTED_TABLE)
        == sum(row.rows_rejected for row in report)
        > 0
    )
    assert sum(stored_counts.values()) == sum(row.rows_appended for row in report)


def test_appended_rows_take_precedence_over_history_with_same_load_date(spark):
    history = create_bronze_tables(
        spark,
        companies=[{"row_id": 2**63 - 1, "company_id": "1", "company_name": "Old"}],
    )
    appended = create_bronze_tables(
        spark, companies=[{"row_id": 0, "company_id": "1", "company_name": "New"}]
    )
    assert (
        silver_tables(bronze.union_history(history, appended))["companies"]
        .first()
        .company_name
        == "New"
    )


def test_stable_city_ids_are_consistent_across_days_and_preserve_links(spark, odd_dir):
    postings_df = read_input(spark, odd_dir, "crawled_postings")
    sequential_id_tables = landing_sets(postings_df)
    stable_id_tables = landing_sets(postings_df, stable_city_ids=True)
    pairs = (
        stable_id_tables["cities"].select("city_id", "city_name").distinct().collect()
    )
    assert len(pairs) == len(dict(pairs)) == len({name for _, name in pairs})

    def resolve_city_names(tables, table):
        return (
            tables[table]
            .join(tables["cities"], ["crawl_date", "city_id"])
            .drop("city_id")
            .collect()
        )

    for table in ("job_cities", "api_city_mapping"):
        assert_same_rows(
            resolve_city_names(stable_id_tables, table),
            resolve_city_names(sequential_id_tables, table),
        )
