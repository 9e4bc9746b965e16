"""Normalise crawled postings into thirteen landing datasets per crawl date.

A crawl can return the same job, company or skill many times. Deduplication is ordered by `item_id`, the crawl order
within a day: postings keep the last occurrence and everything else keeps the first. Days are processed independently.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when, xxhash64

from joblake.functions.dates import iso_to_date_key
from joblake.functions.numbers import to_integer
from joblake.functions.text import (
    clean_html,
    first_non_empty,
    flatten_lines,
    trim_white_space,
)
from joblake.operators.dedup import first_by_key, last_by_key, with_row_number
from joblake.operators.frames import eval_once, with_non_null_column
from joblake.operators.joins import join_dimension
from joblake.schemas import (
    INDUSTRIES,
    JOB_FUNCTIONS,
    JOB_GROUPS,
    LANDING_HEADERS,
    Dimension,
)
from joblake.storage.scratch import materialize
from joblake.tables import LazyTables, Tables

# Source field for each category dimension. Only the first (primary) industry is used.
_CATEGORY_FIELDS = {
    INDUSTRIES: "get(industries, 0)",
    JOB_FUNCTIONS: "job_function",
    JOB_GROUPS: "group_job_function",
}

_ITEM_ORDER = ("item_id",)
_ELEMENT_ORDER = ("item_id", "position")


def with_valid_integer(df: DataFrame, column: str) -> DataFrame:
    """Cast a string column to an integer, dropping rows where it cannot be parsed."""
    return with_non_null_column(df, column, to_integer(column))


def with_plain_text(items: DataFrame) -> DataFrame:
    """Convert the HTML description and requirement to single-line plain text."""
    return items.withColumns(
        {
            column: clean_html(column)
            for column in ("job_description", "job_requirement")
        }
    )


def _deduplicate_per_day(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return first_by_key(df, ["crawl_date", *keys], order_by)


def _explode_elements(items: DataFrame, array_column: str, id_field: str) -> DataFrame:
    """Explode an array column with each element's `position`, dropping rows with a non-integer job or element id."""
    exploded = with_valid_integer(items, "job_id").selectExpr(
        "crawl_date",
        "item_id",
        "job_id",
        f"posexplode({array_column}) AS (position, element)",
    )
    return with_valid_integer(
        exploded.select("crawl_date", "item_id", "position", "job_id", "element.*"),
        id_field,
    )


def job_postings(items: DataFrame) -> DataFrame:
    """Flatten the last item per job and day into a posting record, skipping items with a malformed category id."""
    valid_items = with_valid_integer(items, "job_id")
    for dimension, field in _CATEGORY_FIELDS.items():
        raw_id = f"{field}.{dimension.key}"
        id_or_zero = when(expr(f"{raw_id} <> ''"), to_integer(raw_id)).otherwise(0)
        valid_items = with_non_null_column(valid_items, dimension.key, id_or_zero)
    latest = last_by_key(valid_items, ["crawl_date", "job_id"], _ITEM_ORDER)
    category_ids = {
        dimension.key: expr(f"nullif({dimension.key}, 0)")
        for dimension in _CATEGORY_FIELDS
    }
    return with_plain_text(
        latest.withColumns(category_ids).select(
            "crawl_date", *LANDING_HEADERS["job_postings"]
        )
    )


def job_timelife(items: DataFrame) -> DataFrame:
    """Extract each job's creation, approval and expiry dates as date keys."""
    deduplicated = _deduplicate_per_day(
        with_valid_integer(items, "job_id"), ["job_id"], _ITEM_ORDER
    )
    keys = [
        iso_to_date_key(event).alias(f"{event}_date_key")
        for event in ("created_on", "approved_on", "expired_on")
    ]
    return deduplicated.select("crawl_date", "job_id", *keys)


def companies(items: DataFrame) -> DataFrame:
    """Extract each company's name and address, including from items with an invalid job id."""
    deduplicated = _deduplicate_per_day(
        with_valid_integer(items, "company_id"), ["company_id"], _ITEM_ORDER
    )
    return deduplicated.select("crawl_date", "company_id", "company_name", "address")


def _extract_locations(items: DataFrame) -> DataFrame:
    valid_locations = _explode_elements(
        items, "working_locations", "working_location_id"
    ).filter("working_location_id <> 0 AND city_name <> ''")
    return valid_locations.withColumn(
        "city_name", eval_once(trim_white_space("city_name"))
    )


def cities(items: DataFrame, stable_ids: bool = False) -> DataFrame:
    """Assign surrogate keys to each day's city names, starting at 1 in order of first appearance.

    The job board's own ids identify addresses, not cities. With `stable_ids`, the key is a hash of the name
    instead, so it is consistent across days.
    """
    locations = _extract_locations(items)
    if stable_ids:
        return (
            locations.select("crawl_date", "city_name")
            .distinct()
            .withColumn("city_id", xxhash64("city_name"))
        )
    # Deduplicate first so the window runs over distinct city names rather than all postings.
    names = _deduplicate_per_day(locations, ["city_name"], _ELEMENT_ORDER)
    return with_row_number(names, ["crawl_date"], _ELEMENT_ORDER, "city_id").selectExpr(
        "crawl_date", "city_name", "CAST(city_id AS BIGINT) AS city_id"
    )


def city_mapping(items: DataFrame, city_ids: DataFrame) -> DataFrame:
    """Map each job board location id to the city id assigned by `cities`."""
    locations = _extract_locations(items)
    deduplicated = _deduplicate_per_day(
        locations, ["working_location_id"], _ELEMENT_ORDER
    )
    mapped = join_dimension(deduplicated, city_ids, ["crawl_date", "city_name"])
    return mapped.selectExpr(
        "crawl_date", "working_location_id AS api_city_id", "city_id"
    )


def job_cities(items: DataFrame, city_ids: DataFrame) -> DataFrame:
    """Return the distinct job-city pairs across all items of each day."""
    locations = _extract_locations(items)
    job_city_names = locations.select("crawl_date", "job_id", "city_name").distinct()
    mapped = join_dimension(job_city_names, city_ids, ["crawl_date", "city_name"])
    return mapped.select("crawl_date", "job_id", "city_id")


def _skill_elements(items: DataFrame) -> DataFrame:
    return _explode_elements(items, "skills", "skill_id").filter(
        "skill_name IS NOT NULL"
    )


def skills(items: DataFrame) -> DataFrame:
    """Return one row per skill and day, keeping the first name seen."""
    deduplicated = _deduplicate_per_day(
        _skill_elements(items), ["skill_id"], _ELEMENT_ORDER
    )
    return deduplicated.select("crawl_date", "skill_id", "skill_name")


def job_skills(items: DataFrame) -> DataFrame:
    """Return the distinct job-skill pairs across all items of each day."""
    return _skill_elements(items).select("crawl_date", "job_id", "skill_id").distinct()


def benefits(items: DataFrame) -> DataFrame:
    """Return one row per benefit and day with a single-line description, preferring the Vietnamese name."""
    deduplicated = _deduplicate_per_day(
        _explode_elements(items, "benefits", "benefit_id"),
        ["benefit_id"],
        _ELEMENT_ORDER,
    )
    return deduplicated.select(
        "crawl_date",
        "benefit_id",
        first_non_empty("benefit_name_vi", "benefit_name").alias("benefit_name"),
        flatten_lines(coalesce("benefit_value", lit(""))).alias("benefit_value"),
    )


def job_benefits(items: DataFrame) -> DataFrame:
    """Return the distinct job-benefit pairs across all items of each day."""
    return (
        _explode_elements(items, "benefits", "benefit_id")
        .select("crawl_date", "job_id", "benefit_id")
        .distinct()
    )


def categories(
    items: DataFrame, dimensions: Sequence[Dimension] = tuple(_CATEGORY_FIELDS)
) -> DataFrame:
    """Unpivot each day's industries, job functions and job groups by `lookup_kind`, dropping null names."""
    stack_args = ", ".join(
        f"'{dimension.kind}', {field}.{dimension.key}, {field}.{dimension.name}"
        for dimension, field in _CATEGORY_FIELDS.items()
        if dimension in dimensions
    )
    unpivoted = items.selectExpr(
        "crawl_date",
        "item_id",
        f"stack({len(dimensions)}, {stack_args}) AS (lookup_kind, entry_id, entry_name)",
    )
    valid_entries = with_valid_integer(
        unpivoted.filter("entry_name IS NOT NULL"), "entry_id"
    )
    return _deduplicate_per_day(
        valid_entries, ["lookup_kind", "entry_id"], _ITEM_ORDER
    ).drop("item_id")


def _extract_category(items: DataFrame, dimension: Dimension) -> DataFrame:
    entries = categories(items, [dimension])
    return entries.selectExpr(
        "crawl_date", f"entry_id AS {dimension.key}", f"entry_name AS {dimension.name}"
    )


_SET_BUILDERS = {
    "job_postings": job_postings,
    "job_timelife": job_timelife,
    "companies": companies,
    "skills": skills,
    "job_skills": job_skills,
    "benefits": benefits,
    "job_benefits": job_benefits,
    "industries": lambda items: _extract_category(items, INDUSTRIES),
    "job_functions": lambda items: _extract_category(items, JOB_FUNCTIONS),
    "group_job_functions": lambda items: _extract_category(items, JOB_GROUPS),
}
_CITY_SET_BUILDERS = {
    "cities": lambda _, city_ids: city_ids,
    "api_city_mapping": city_mapping,
    "job_cities": job_cities,
}


def landing_sets(items: DataFrame, stable_city_ids: bool = False) -> Tables:
    """Return all thirteen landing datasets by name, each with a `crawl_date` column.

    City ids are materialized eagerly and shared by the three city datasets.
    """
    city_ids = materialize(cities(items, stable_city_ids))
    builders = _SET_BUILDERS | {
        name: partial(build, city_ids=city_ids)
        for name, build in _CITY_SET_BUILDERS.items()
    }
    return LazyTables(builders, lambda name: builders[name](items))


def job_industries(items: DataFrame) -> DataFrame:
    """Return all industries from each job's latest item. The posting record keeps only the primary one."""
    latest = last_by_key(
        with_valid_integer(items, "job_id"), ["job_id"], ["crawl_date", "item_id"]
    )
    exploded = latest.selectExpr("job_id", "posexplode(industries)").selectExpr(
        "job_id", "pos", "col.*"
    )
    valid_industries = with_valid_integer(exploded, "industry_id").filter(
        "industry_id <> 0"
    )
    return first_by_key(
        valid_industries, ["job_id", "industry_id"], ["pos"]
    ).selectExpr(
        "job_id",
        "industry_id",
        "industry_name",
        "pos + 1 AS list_position",
        "pos = 0 AS is_primary",
    )
