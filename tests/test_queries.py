"""Compare each query with its reference SQL on sample, edge-case and empty datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from joblake.queries.catalog import all_queries
from joblake.queries.duckdb_sql import has_sql, sql_for
from tests.support import assert_same_rows, duck, get_physical_plan

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

get_cached_connection = cache(duck)


@pytest.fixture(scope="module")
def folders(request, odd_dir, empty_dir):
    sample = (
        {"sample": request.getfixturevalue("sample_dir")}
        if "TEST_DATA_DIR" in os.environ
        else {}
    )
    return {"odd": odd_dir, "empty": empty_dir} | sample


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since each spends most of its time waiting on tables this small."""

    def run_query(name, tables):
        result_df = QUERIES[name](spark, folders[tables])
        return result_df, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    result_df, rows = results[name, tables].result()
    expected = get_cached_connection(data_dir).execute(sql_for(name))

    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(rows, expected.fetchall())
    assert rows or tables == "empty"
    assert not any(
        join in get_physical_plan(result_df)
        for join in ("CartesianProduct", "NestedLoopJoin")
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_query_without_reference_sql_returns_no_rows_on_empty_input(
    results, name, tables
):
    assert results[name, tables].result()[1] == []
