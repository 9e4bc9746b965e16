"""Expected results for multi-layer jobs, built by chaining the reference SQL for each step."""

import html
import re

from joblake.queries.duckdb_sql import sql_for
from joblake.schemas import LANDING_HEADERS, LAYER_TABLES, LINKS, LOOKUPS
from joblake.sources.csv_files import NULL_MARKERS
from tests.support import duck

_LANDING_SOURCES = {
    "job_postings": "landing_postings_with_markup",
    "api_city_mapping": "landing_city_mapping",
    "job_timelife": "landing_job_timelife",
    "companies": "landing_companies",
    "cities": "landing_cities",
    "job_cities": "landing_job_cities",
    "skills": "landing_skills",
    "benefits": "landing_benefits",
}


def plain_text(markup):
    """Convert HTML to a single line of text, stripping tags line by line."""
    if markup is None:
        return None
    lines = [re.sub("<[^>]*>", "", line) for line in html.unescape(markup).split("\n")]
    return " ".join(re.split("[\r\n]+", "\n".join(lines))).strip()


def with_landed_pages(data_dir):
    """Return a DuckDB connection with a `landed_<table>` for each landing table derived from the search pages."""
    connection = duck(data_dir)
    connection.execute(f"""
        CREATE OR REPLACE TABLE crawled_postings AS
        SELECT *, row_number() OVER (ORDER BY page_id, item_no) AS item_id,
               struct_pack(group_job_function_id, group_job_function_name) AS group_job_function
        FROM ({sql_for("parse_search_pages")})""")
    kinds = {dimension.table: dimension.kind for dimension in LOOKUPS}
    for table, columns in LANDING_HEADERS.items():
        if table in _LANDING_SOURCES:
            query = f"FROM ({sql_for(_LANDING_SOURCES[table])}) SELECT crawl_date, {', '.join(columns)}"
        elif table in LINKS:
            query = f"FROM ({sql_for('landing_job_links')}) SELECT #1, #3, #4 WHERE link_kind = '{LINKS[table].kind}'"
        else:
            query = f"FROM ({sql_for('landing_categories')}) SELECT #1, #3, #4 WHERE lookup_kind = '{kinds[table]}'"
        connection.execute(
            f"CREATE TABLE landed_{table} AS FROM ({query}) landed(load_date, {', '.join(columns)})"
        )
    connection.create_function("plain_text", plain_text, ["VARCHAR"], "VARCHAR")
    connection.execute(
        """
        UPDATE landed_job_postings
        SET job_description = plain_text(job_description), job_requirement = plain_text(job_requirement)"""
    )
    return connection


def append_landed_day(connection, crawl_date):
    """Append the `landing_records` for one crawl date to the bronze history in DuckDB."""
    lookups = {dimension.table: dimension for dimension in LOOKUPS}
    for table in LAYER_TABLES:
        target, aliases, extra = (
            f"bronze_{table}",
            {},
            [] if table in LINKS else ["1e15::BIGINT + record_id AS row_id"],
        )
        if dimension := lookups.get(table):
            target, aliases = "bronze_lookups", {
                dimension.key: "entry_id",
                dimension.name: "entry_name",
            }
            extra.append(f"'{dimension.kind}' AS lookup_kind")
        exprs = [
            f"cells[{i}] AS {aliases.get(column, column)}"
            for i, column in enumerate(LANDING_HEADERS[table], 1)
        ]
        connection.execute(
            f"""
            INSERT INTO {target} BY NAME SELECT {", ".join(["crawl_date AS load_date", *exprs, *extra])}
            FROM ({sql_for("landing_cells")})
            WHERE crawl_date = '{crawl_date}' AND file_name = '{table}.csv' AND len(cells) <= {len(exprs)}"""
        )


def with_loaded_pages(data_dir):
    """Return a DuckDB connection with the search page records appended to the bronze history."""
    connection = with_landed_pages(data_dir)
    lookups = {dimension.table: dimension for dimension in LOOKUPS}
    for table in LAYER_TABLES:
        target, aliases, extra = (
            f"bronze_{table}",
            {},
            [] if table in LINKS else ["1e15::BIGINT AS row_id"],
        )
        if dimension := lookups.get(table):
            target, aliases = "bronze_lookups", {
                dimension.key: "entry_id",
                dimension.name: "entry_name",
            }
            extra.append(f"'{dimension.kind}' AS lookup_kind")
        exprs = [
            f"if({column}::VARCHAR IN {NULL_MARKERS}, NULL, {column}::VARCHAR) AS {aliases.get(column, column)}"
            for column in LANDING_HEADERS[table]
        ]
        select_list = ", ".join(["load_date", *exprs, *extra])
        connection.execute(
            f"INSERT INTO {target} BY NAME SELECT {select_list} FROM landed_{table}"
        )
    return connection
