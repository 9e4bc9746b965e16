"""Change tracking and point-in-time analyses. These read bronze history, as silver keeps only the latest state.

Each plan first deduplicates to one row per job and load. Window partitions by job are therefore bounded by the
number of loads, regardless of how many duplicates a job has.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from joblake.functions.dates import month_key, split_month_key
from joblake.functions.numbers import to_id
from joblake.operators.frames import eval_once
from joblake.operators.joins import join_dimension, filter_with_parent
from joblake.plans.marts import MONTH, postings_count
from joblake.plans.silver import (
    job_ids,
    get_latest_rows,
    parse_dates,
    cast_postings,
    with_valid_ids,
)
from joblake.plans.star import (
    CALENDAR_FIRST_DAY,
    CALENDAR_LAST_DAY,
    REPORTING_FLOOR,
    Star,
    reported_month,
)
from joblake.tables import Tables

VERSIONED_COLUMNS = ("title", "company_id", "salary_max", "salary_min")
CHANGE_DETECTION_COLUMNS = (
    "title",
    "job_description",
    "job_requirement",
    "salary_max",
    "salary_min",
    "salary_currency",
)

_LOAD_WINDOW = "OVER (PARTITION BY job_id ORDER BY load_date)"


def _latest_per_load(history: DataFrame, key: str = "job_id") -> DataFrame:
    return get_latest_rows(history, key, within=["load_date"])


def posting_versions(posting_history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each job's title, company and salary.

    `valid_to` is exclusive, and null for the current version.
    """
    tracked_struct = f"struct({', '.join(VERSIONED_COLUMNS)})"
    snapshots = cast_postings(_latest_per_load(posting_history)).selectExpr(
        "job_id",
        "load_date",
        *VERSIONED_COLUMNS,
        f"{tracked_struct} IS DISTINCT FROM lag({tracked_struct}) {_LOAD_WINDOW} AS starts_version",
        f"count(*) OVER (PARTITION BY job_id) - row_number() {_LOAD_WINDOW} + 1 AS loads_left",
    )
    return snapshots.filter("starts_version").selectExpr(
        "job_id",
        f"row_number() {_LOAD_WINDOW} AS version_no",
        *VERSIONED_COLUMNS,
        "load_date AS valid_from",
        f"lead(load_date) {_LOAD_WINDOW} AS valid_to",
        f"loads_left - lead(loads_left, 1, 0) {_LOAD_WINDOW} AS load_count",
    )


def load_changes(posting_history: DataFrame) -> DataFrame:
    """Count the new, relisted, removed and changed jobs in each load relative to the previous load."""
    # Shuffle a SHA-256 digest instead of the full text columns.
    digest = f"unhex(sha2(to_json(array({', '.join(CHANGE_DETECTION_COLUMNS)})), 256))"
    snapshots = _latest_per_load(
        posting_history.selectExpr(
            "job_id", "load_date", "row_id", f"{digest} AS digest"
        )
    ).selectExpr(
        "load_date",
        f"lag(load_date) {_LOAD_WINDOW} AS seen_before",
        f"digest <> lag(digest) {_LOAD_WINDOW} AS edited",
    )
    counts_by_gap = snapshots.groupBy("load_date", "seen_before").agg(
        expr("count(*) AS jobs"), expr("count_if(edited) AS edited")
    )
    per_load = counts_by_gap.groupBy("load_date").agg(
        expr("sum(jobs) AS listed_jobs"),
        expr("sum(if(seen_before IS NULL, jobs, 0)) AS new_jobs"),
        expr("max(struct(seen_before, jobs, edited)) AS shortest_gap"),
    )
    # Unpartitioned windows are safe here: there is only one row per load.
    with_previous_load = per_load.selectExpr(
        "*",
        "shortest_gap.seen_before = lag(load_date) OVER (ORDER BY load_date) AS some_stayed",
        "lag(listed_jobs, 1, 0) OVER (ORDER BY load_date) AS listed_before",
    )
    retained_count = "if(some_stayed, shortest_gap.jobs, 0)"
    return with_previous_load.selectExpr(
        "load_date",
        "listed_jobs",
        "new_jobs",
        f"listed_jobs - new_jobs - {retained_count} AS returned_jobs",
        f"listed_before - {retained_count} AS gone_jobs",
        "if(some_stayed, shortest_gap.edited, 0) AS changed_jobs",
    )


def monthly_counts_as_of_loads(
    bronze: Tables, floor: date = REPORTING_FLOOR
) -> DataFrame:
    """Return the dashboard's monthly posting counts as of each load date.

    Counts are derived from deltas instead of being recomputed per load. A job adds 1 to its posted month and
    subtracts 1 when its posted date leaves that month. The running sum per month is sampled at every load date.
    """
    postings = bronze["job_postings"]
    first_loads = (
        with_valid_ids(postings, "job_id")
        .groupBy("job_id")
        .agg(expr("min(load_date) AS first_load"))
    )
    deltas = (
        parse_dates(_latest_per_load(bronze["job_timelife"]))
        .withColumn("entered", reported_month(floor=floor))
        .withColumn("departed", expr(f"lag(entered) {_LOAD_WINDOW}"))
        .filter("entered IS DISTINCT FROM departed")
        .join(first_loads, "job_id")
        .selectExpr(
            "greatest(load_date, first_load) AS as_of_date",
            "stack(2, entered, 1, departed, -1) AS (month, change)",
            "false AS is_load",
        )
        .filter("month IS NOT NULL")
    )
    months = f"sequence(DATE '{CALENDAR_FIRST_DAY}', DATE '{CALENDAR_LAST_DAY}', INTERVAL 1 MONTH)"
    date_spine = (
        postings.selectExpr("load_date AS as_of_date")
        .distinct()
        .selectExpr(
            "as_of_date",
            f"explode({months}) AS month",
            "0 AS change",
            "true AS is_load",
        )
        .withColumn("month", month_key("month"))
    )
    daily_deltas = (
        deltas.unionByName(date_spine)
        .groupBy("month", "as_of_date")
        .agg(expr("sum(change) AS change"), expr("any(is_load) AS is_load"))
    )
    running_total = expr("sum(change) OVER (PARTITION BY month ORDER BY as_of_date)")
    counts = daily_deltas.withColumns(
        {"job_postings_count": running_total, **split_month_key("month")}
    )
    return counts.filter("is_load AND job_postings_count > 0").select(
        "as_of_date", *MONTH, "job_postings_count"
    )


def _resolve_city_links(bronze: Tables) -> DataFrame:
    """Return city links with a valid job id, looking up `city_name` in the same load as each link."""
    names = _latest_per_load(bronze["cities"], "city_id").select(
        "city_id", "load_date", "city_name"
    )
    links = with_valid_ids(bronze["job_cities"], "job_id").withColumn(
        "city_id", eval_once(to_id("city_id"))
    )
    return join_dimension(links, names, ["city_id", "load_date"], "left")


def locations_by_resolved_city(bronze: Tables) -> DataFrame:
    """Count postings per month and city, resolving each link's city id against its own load.

    City ids are reassigned on every crawl, so the locations mart, which uses each id's latest name, maps older
    links to the wrong city.
    """
    job_cities = _resolve_city_links(bronze).select("job_id", "city_name").distinct()
    return (
        Star.from_bronze(bronze)
        .facts.join(job_cities, "job_id")
        .groupBy(*MONTH, "city_name")
        .agg(postings_count())
    )


def city_id_drift(bronze: Tables) -> DataFrame:
    """Count the resolved city links in each load whose city id now maps to a different name.

    As in the locations mart, duplicate links and links to jobs without a posting are excluded.
    """
    resolved_links = (
        _resolve_city_links(bronze).filter("city_name IS NOT NULL").distinct()
    )
    links = filter_with_parent(
        resolved_links, job_ids(bronze["job_postings"]), "job_id"
    )
    counts = links.groupBy("load_date", "city_id", "city_name").count()
    latest_names = get_latest_rows(bronze["cities"], "city_id").selectExpr(
        "city_id", "city_name AS newest_name"
    )
    mismatch_count = "sum(if(city_name <=> newest_name, 0, count))"
    return (
        counts.join(latest_names, "city_id")
        .groupBy("load_date")
        .agg(
            expr("sum(count) AS link_rows"),
            expr(f"{mismatch_count} AS misplaced_rows"),
            expr(f"{mismatch_count} / sum(count) AS misplaced_share"),
        )
    )


def withdrawn_skill_links(bronze: Tables) -> DataFrame:
    """Return skill links that are absent from their job's latest load but remain in the silver link table."""
    links = with_valid_ids(bronze["job_skills"], "job_id", "skill_id")
    pairs = links.groupBy("job_id", "skill_id").agg(
        expr("min(load_date) AS first_seen"), expr("max(load_date) AS last_seen")
    )
    job_loads = links.select("job_id", "load_date").distinct().groupBy("job_id")
    load_dates = filter_with_parent(
        job_loads.agg(expr("collect_list(load_date) AS loads")),
        job_ids(bronze["job_postings"]),
        "job_id",
    )
    withdrawn = join_dimension(pairs, load_dates, "job_id").filter(
        "last_seen < array_max(loads)"
    )
    return withdrawn.selectExpr(
        *pairs.columns,
        "array_min(filter(loads, day -> day > last_seen)) AS withdrawn_on",
    )
