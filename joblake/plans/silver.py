"""The silver layer: one typed, cleaned, current row per key, built from the string-typed bronze history.

Ids are parsed before deduplication, so '12' and '012' are the same key. All other parsing and cleaning happens after
the latest row is selected, so it runs once per key instead of once per load.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from joblake.functions.dates import date_key_to_date
from joblake.functions.numbers import to_id
from joblake.functions.salary import normalize_currency_label, normalize_salary_usd
from joblake.functions.text import clean_text
from joblake.operators.constraints import foreign_key, primary_key
from joblake.operators.dedup import last_by_key
from joblake.operators.frames import eval_once, with_non_null_column
from joblake.operators.joins import filter_with_parent
from joblake.schemas import (
    BENEFITS,
    DIMENSIONS,
    DIRECT_DIMENSIONS,
    LAYER_TABLES,
    LINKS,
    LOOKUPS,
    SKILLS,
    Dimension,
)
from joblake.tables import LazyTables, Tables

# Orders bronze rows from oldest to newest. Loads can arrive late, so append order only breaks ties within a load.
HISTORY_ORDER = ("load_date", "row_id")

POSTING_SCHEMA = (
    "job_id bigint, title string, job_description string, job_requirement string, "
    "salary_max double, salary_min double, salary_currency string, company_id bigint, job_url string, "
    "last_updated_date date, job_function_id bigint, group_job_function_id bigint, industry_id bigint"
)
POSTING_COLUMNS = tuple(column.split()[0] for column in POSTING_SCHEMA.split(", "))

# Tables with a foreign key to job_postings.
CHILD_TABLES = ("job_timelife", *LINKS)

KEY_CHECKS = (
    primary_key("job_postings", "job_id"),
    primary_key("job_timelife", "job_id"),
    *(primary_key(dimension.table, dimension.key) for dimension in DIMENSIONS),
    *(primary_key(link, "job_id", dimension.key) for link, dimension in LINKS.items()),
    *(
        foreign_key("job_postings", dimension.key, dimension.table)
        for dimension in DIRECT_DIMENSIONS
    ),
    *(foreign_key(child, "job_id", "job_postings") for child in CHILD_TABLES),
    *(
        foreign_key(link, dimension.key, dimension.table)
        for link, dimension in LINKS.items()
    ),
)


def with_valid_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Parse the given id columns, dropping bronze rows where any of them is invalid."""
    for column in columns:
        df = with_non_null_column(df, column, to_id(column))
    return df


def get_latest_rows(
    history: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest bronze row per valid id, additionally partitioned by any `within` columns."""
    return last_by_key(with_valid_ids(history, key), [key, *within], HISTORY_ORDER)


def _get_current_rows(
    history: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    return get_latest_rows(history, key, within).withColumnRenamed(
        "load_date", "last_updated_date"
    )


def cast_postings(df: DataFrame) -> DataFrame:
    """Cast and clean bronze posting columns other than `job_id`, converting salaries to USD."""
    return df.withColumns(
        {
            "job_description": clean_text("job_description"),
            "job_requirement": clean_text("job_requirement"),
            "salary_max": normalize_salary_usd("salary_max"),
            "salary_min": normalize_salary_usd("salary_min"),
            "salary_currency": normalize_currency_label(),
            **{dimension.key: to_id(dimension.key) for dimension in DIRECT_DIMENSIONS},
        }
    )


def parse_dates(df: DataFrame) -> DataFrame:
    """Add `posted_date` and `expiry_date` to bronze timelife rows."""
    return df.withColumns(
        {
            "posted_date": date_key_to_date("created_on_date_key"),
            "expiry_date": date_key_to_date("expired_on_date_key"),
        }
    )


def job_postings(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the current postings. `keep` lists extra columns to pass through from the latest bronze row."""
    return cast_postings(_get_current_rows(history, "job_id")).selectExpr(
        *POSTING_COLUMNS, *keep
    )


def job_ids(posting_history: DataFrame) -> DataFrame:
    """Return the distinct valid job ids. Cheaper than `job_postings` for existence checks."""
    return with_valid_ids(posting_history.select("job_id"), "job_id").distinct()


def job_dates(history: DataFrame) -> DataFrame:
    """Return the posted and expiry dates from each job's latest row. Nulls are not filled from older rows."""
    return parse_dates(_get_current_rows(history, "job_id")).select(
        "job_id", "posted_date", "expiry_date", "last_updated_date"
    )


def current_dimension(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the current rows of a dimension, cleaning the free-text skill names and benefit descriptions."""
    name = (
        clean_text("skill_name").alias("skill_name")
        if dimension == SKILLS
        else dimension.name
    )
    extra_columns = (
        [clean_text("benefit_value").alias("benefit_value")]
        if dimension == BENEFITS
        else []
    )
    return _get_current_rows(history, dimension.key).select(
        dimension.key, name, *extra_columns, "last_updated_date"
    )


def current_lookups(history: DataFrame) -> DataFrame:
    """Return the current rows of all five lookup dimensions in a single pass over their combined history."""
    known_lookups = history.filter(
        col("lookup_kind").isin([dimension.kind for dimension in LOOKUPS])
    )
    benefit_value = when(
        col("lookup_kind") == BENEFITS.kind, clean_text("benefit_value")
    )
    return _get_current_rows(known_lookups, "entry_id", within=["lookup_kind"]).select(
        "lookup_kind",
        "entry_id",
        "entry_name",
        benefit_value.alias("benefit_value"),
        "last_updated_date",
    )


def links(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return distinct links across all loads. Invalid dimension ids are kept as null for the key checks to report."""
    valid_links = with_valid_ids(history, "job_id")
    return valid_links.select(
        "job_id", eval_once(to_id(dimension.key)).alias(dimension.key)
    ).distinct()


def current_tables(bronze: Tables) -> Tables:
    """Return the twelve current-state tables, including orphaned dates and links of jobs without a posting."""
    dimensions = {dimension.table: dimension for dimension in DIMENSIONS}

    def build_table(table: str) -> DataFrame:
        if table in dimensions:
            return current_dimension(bronze[table], dimensions[table])
        if table in LINKS:
            return links(bronze[table], LINKS[table])
        return (
            job_postings(bronze[table])
            if table == "job_postings"
            else job_dates(bronze[table])
        )

    return LazyTables(LAYER_TABLES, build_table)


def silver_tables(bronze: Tables, posting_ids: DataFrame | None = None) -> Tables:
    """Return the twelve silver tables, with orphaned rows removed from the four child tables.

    When building all tables, pass the result of `job_ids` as `posting_ids` to reuse it across the child tables.
    """
    current = current_tables(bronze)

    def build_table(table: str) -> DataFrame:
        if table in CHILD_TABLES:
            return filter_with_parent(
                current[table],
                job_ids(bronze["job_postings"]) if posting_ids is None else posting_ids,
                "job_id",
            )
        return current[table]

    return LazyTables(LAYER_TABLES, build_table)
