"""Tests for reports on small inputs with hand-computed results, including boundary cases."""

import json
from datetime import date, timedelta

import pytest

from joblake.operators.frames import range_bucket
from joblake.queries.catalog import all_queries
from tests.support import DEFAULT_LOAD_DATE, assert_same_rows, write_inputs

FIRST, SECOND, THIRD, FOURTH = (
    DEFAULT_LOAD_DATE + timedelta(7 * week) for week in range(4)
)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on bronze rows. Row IDs are sequential and load_date defaults to FIRST."""

    def to_bronze_row(row_id, row):
        fields = {
            key: value if value is None or key == "load_date" else str(value)
            for key, value in row.items()
        }
        return {"row_id": row_id, "load_date": FIRST} | fields

    def run_query(query_name, **tables):
        bronze_tables = {
            f"bronze_{name}": [to_bronze_row(*entry) for entry in enumerate(rows)]
            for name, rows in tables.items()
        }
        return all_queries()[query_name](
            spark, write_inputs(tmp_path / query_name, bronze_tables)
        )

    return run_query


def make_posting_row(job_id, created_on, load_date=FIRST):
    return {
        "job_id": job_id,
        "created_on_date_key": f"{created_on:%Y%m%d}",
        "load_date": load_date,
    }


def make_city_row(city_id, name, load_date=FIRST):
    return {
        "lookup_kind": "city",
        "entry_id": city_id,
        "entry_name": name,
        "load_date": load_date,
    }


def test_60_day_gap_is_repost_and_61_day_gap_is_new_vacancy(answer):
    posted_dates = {
        1: date(2025, 9, 1),
        2: date(2025, 10, 31),
        3: date(2025, 12, 31),
        4: date(2025, 12, 31),
    }
    titles = {1: "Data Clerk", 2: "DATA-clerk!", 3: "Data Clerk", 4: "data clerk"}
    tables = {
        "job_postings": [
            {"job_id": job, "company_id": 7, "title": title}
            for job, title in titles.items()
        ],
        "job_timelife": [
            make_posting_row(job, day) for job, day in posted_dates.items()
        ],
    }
    assert_same_rows(
        answer("reposted_jobs", **tables),
        [(1, 1, 0, None), (2, 1, 1, 60), (3, 3, 0, None), (4, 3, 1, 0)],
    )
    expected_monthly = [(2025, 9, 1, 1, 1), (2025, 10, 1, 1, 0), (2025, 12, 2, 1, 1)]
    assert_same_rows(answer("vacancies_over_time", **tables), expected_monthly)


def test_same_day_reposts_are_numbered_by_job_id_with_sparse_ids(answer):
    job_ids = [*range(1, 1500), *(i * 10**12 for i in range(1, 1500))]
    tables = {
        "job_postings": [
            {"job_id": job, "company_id": 7, "title": "Data Clerk"}
            for job in reversed(job_ids)
        ],
        "job_timelife": [make_posting_row(job, date(2025, 9, 1)) for job in job_ids],
    }
    expected = [
        (job, 1, repost_number, 0 if repost_number else None)
        for repost_number, job in enumerate(job_ids)
    ]
    assert_same_rows(answer("reposted_jobs", **tables), expected)


@pytest.mark.parametrize(
    "key",
    [
        "id",
        "id * id * id * id",
        "if(id < 9000, id - 500, 9223372036854775807 - id * 5000)",
    ],
)
def test_range_buckets_are_ordered_and_balanced(spark, key):
    df = spark.range(16_000).selectExpr(f"{key} AS key")
    buckets = [
        row[0] for row in df.orderBy("key").select(range_bucket(df, "key", 4)).collect()
    ]
    assert buckets == sorted(buckets) and all(
        990 <= buckets.count(bucket) <= 1010 for bucket in range(16)
    )


def test_salary_at_exactly_3x_threshold_is_not_an_outlier(answer):
    salaries = [399, 400, *[1200] * 6, 3600, 3601]
    postings = [
        {"job_id": job, "salary_max": amount} for job, amount in enumerate(salaries)
    ]
    undersized_group = [
        row | {"job_id": 100 + row["job_id"], "group_job_function_id": 1}
        for row in postings[1:]
    ]
    assert_same_rows(
        answer("salary_outliers", job_postings=postings + undersized_group),
        [
            (0, None, "Staff", 399.0, 1200.0, 10, "low"),
            (9, None, "Staff", 3601.0, 1200.0, 10, "high"),
        ],
    )


def test_skill_trend_compares_across_year_boundary_but_not_across_missing_month(answer):
    posted_dates = (
        [date(2025, 12, 31)] * 4 + [date(2026, 1, 1)] * 2 + [date(2026, 3, 1)]
    )
    trend_df = answer(
        "skill_demand_trend",
        job_postings=[{"job_id": job} for job in range(7)],
        job_timelife=[
            make_posting_row(job, day) for job, day in enumerate(posted_dates)
        ],
        skills=[
            {"skill_id": 1, "skill_name": "SQL"},
            {"skill_id": 2, "skill_name": "Go"},
        ],
        job_skills=[
            {"job_id": job, "skill_id": skill}
            for job, skill in [(0, 1), (4, 1), (5, 2), (6, 1)]
        ],
    )
    expected_january = [
        (202601, "sql", 1, 0.5, 1, 0.25, 2.0),
        (202601, "go", 1, 0.5, 1, 0.0, None),
    ]
    assert_same_rows(
        trend_df,
        [
            (202512, "sql", 1, 0.25, 1, None, None),
            *expected_january,
            (202603, "sql", 1, 1.0, 1, None, None),
        ],
    )


def test_reverted_values_create_new_version_but_absence_from_a_load_does_not(answer):
    snapshots = [
        (1, "A", FIRST),
        (1, "X", SECOND),
        (1, "B", SECOND),
        (1, "A", THIRD),
        (2, "C", FIRST),
        (2, "C", FOURTH),
    ]
    postings = [
        {"job_id": job, "title": title, "load_date": load_date}
        for job, title, load_date in snapshots
    ]
    versions_df = answer("posting_version_history", job_postings=postings).drop(
        "company_id", "salary_max", "salary_min"
    )
    first_job_versions = [
        (1, 1, "A", FIRST, SECOND, 1),
        (1, 2, "B", SECOND, THIRD, 1),
        (1, 3, "A", THIRD, None, 1),
    ]
    assert_same_rows(versions_df, [*first_job_versions, (2, 1, "C", FIRST, None, 2)])

    # Each row is the load date, then counts of listed, new, reappeared, removed and changed postings.
    expected_changes = [
        (FIRST, 2, 2, 0, 0, 0),
        (SECOND, 1, 0, 0, 1, 1),
        (THIRD, 1, 0, 0, 0, 1),
        (FOURTH, 1, 0, 1, 1, 0),
    ]
    assert_same_rows(
        answer("load_to_load_changes", job_postings=postings), expected_changes
    )


def test_updated_posting_date_restates_only_later_loads(answer):
    counts_df = answer(
        "kpis_as_of_each_load",
        job_postings=[{"job_id": 1}, {"job_id": 2, "load_date": SECOND}],
        job_timelife=[
            make_posting_row(1, date(2025, 9, 30)),
            make_posting_row(2, date(2025, 9, 1)),
            make_posting_row(1, date(2025, 10, 1), SECOND),
        ],
    )
    assert_same_rows(
        counts_df, [(FIRST, 2025, 9, 1), (SECOND, 2025, 9, 1), (SECOND, 2025, 10, 1)]
    )


def test_multi_city_job_is_counted_once_in_all_cities_rollup(answer):
    totals_df = answer(
        "dashboard_totals",
        job_postings=[{"job_id": 1}, {"job_id": 2}, {"job_id": 3}],
        job_timelife=[make_posting_row(1, date(2025, 10, 1))],
        lookups=[make_city_row(1, "Huế"), make_city_row(2, "Vinh")],
        job_cities=[
            {"job_id": job, "city_id": key} for job, key in [(1, 1), (1, 2), (2, 1)]
        ],
    )
    by_city_df = totals_df.filter("all_months AND all_levels").select(
        "all_cities", "city_name", "job_postings_count"
    )
    assert_same_rows(
        by_city_df, [(False, "Huế", 2), (False, "Vinh", 1), (True, None, 2)]
    )
    by_month_df = totals_df.filter("all_cities AND all_levels").select(
        "all_months", "month_key", "job_postings_count"
    )
    assert_same_rows(
        by_month_df, [(False, 202510, 1), (False, None, 1), (True, None, 2)]
    )


def test_city_id_drift_deduplicates_links_and_ignores_orphans(answer):
    drift_df = answer(
        "city_id_drift",
        job_postings=[{"job_id": 1}, {"job_id": 2}],
        lookups=[
            make_city_row(1, "Huế"),
            make_city_row(2, "Vinh"),
            make_city_row(1, "Vinh", SECOND),
        ],
        job_cities=[
            {"job_id": job, "city_id": key}
            for job, key in [(1, 1), ("01", 1), (1, "1.0"), (2, 2), (9, 1)]
        ],
    )
    assert_same_rows(drift_df, [(FIRST, 2, 1, 0.5)])


def test_mart_coverage_reports_first_exclusion_reason_per_posting(answer):
    coverage_df = answer(
        "mart_coverage",
        job_postings=[{"job_id": job, "industry_id": job} for job in range(4)],
        job_timelife=[
            make_posting_row(1, date(2025, 8, 31)),
            make_posting_row(2, date(2025, 9, 1)),
            make_posting_row(3, date(2025, 9, 1)),
        ],
        lookups=[{"lookup_kind": "industry", "entry_id": 3}],
        job_cities=[{"job_id": 0, "city_id": None}],
    )
    expected_industries = [
        (outcome, 1, 0.25)
        for outcome in ("no_date", "before_floor", "no_industry", "counted")
    ]
    assert_same_rows(
        coverage_df.filter("model_name = 'mart_industries_analysis'").drop(
            "model_name"
        ),
        expected_industries,
    )
    locations_df = coverage_df.filter("model_name = 'mart_locations_analysis'").drop(
        "model_name"
    )
    assert_same_rows(locations_df, [("counted", 1, 0.25), ("no_city", 3, 0.75)])


def test_pagination_is_complete_only_with_partial_last_page_and_no_missing_pages(
    spark, tmp_path
):
    full_page, partial_page = (
        json.dumps({"data": [{"jobId": job} for job in range(size)]})
        for size in (50, 49)
    )
    responses = [
        ("done", 0, "<html>"),
        ("done", 0, full_page),
        ("done", 1, partial_page),
        ("open", 0, full_page),
    ]
    responses += [("holed", 0, None), ("holed", 1, partial_page)]
    columns = ("page_id", "crawl_date", "group_id", "page_no", "response_text")
    pages = [
        dict(zip(columns, (page_id, DEFAULT_LOAD_DATE, *response)))
        for page_id, response in enumerate(responses)
    ]
    assert_same_rows(
        all_queries()["crawl_page_audit"](
            spark, write_inputs(tmp_path, {"search_pages": pages})
        ).drop("crawl_date"),
        [
            ("done", 3, 1, 0, 99, 50, True),
            ("open", 1, 0, 0, 50, 50, False),
            ("holed", 2, 1, 1, 49, 49, False),
        ],
    )
