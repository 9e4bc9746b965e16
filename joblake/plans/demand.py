"""Job demand metrics: daily open postings, vacancies net of reposts, and totals for each dashboard filter."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, month, year

from joblake.functions.text import clean_text
from joblake.operators.dedup import with_row_number
from joblake.operators.frames import range_bucket, select_once
from joblake.plans.star import REPORTING_FLOOR, Star, in_calendar

MAX_REPOST_GAP_DAYS = 60
# Job ids are range-bucketed into 2^10 blocks with roughly equal posting counts.
_BLOCK_BITS = 10


def open_postings_per_day(star: Star) -> DataFrame:
    """Count open, new and expiring postings per calendar day and job group. Posted and expiry dates are inclusive."""
    # Pre-aggregate by date range so the exploded row count doesn't grow with the number of postings.
    spans = star.facts.filter("job_lifespan_days >= 0").groupBy(
        "group_job_function_id", "posted_date", "expiry_date"
    )
    exploded = spans.count().selectExpr(
        "*", "explode(sequence(0, datediff(expiry_date, posted_date))) AS age"
    )
    return (
        exploded.withColumn("full_date", expr("date_add(posted_date, age)"))
        .filter(in_calendar("full_date"))
        .groupBy("full_date", "group_job_function_id")
        .agg(
            expr("sum(count) AS open_postings"),
            expr("sum(if(full_date = posted_date, count, 0)) AS opened"),
            expr("sum(if(full_date = expiry_date, count, 0)) AS expiring"),
        )
    )


def repost_chains(star: Star, max_gap_days: int = MAX_REPOST_GAP_DAYS) -> DataFrame:
    """Assign each posting a `vacancy_id`: the job id of the first posting in its repost chain.

    A chain is a sequence of postings with the same company and title and gaps of at most `max_gap_days`.
    That key can be heavily skewed, so chains are computed on an aggregate with one row per day and job id block,
    and individual postings are only ranked within their block. The number of blocks is fixed, which keeps the
    aggregate small even when ids are sparse.
    """
    cleaned = star.facts.select(
        "job_id", "company_id", "posted_date", clean_text("title").alias("title")
    )
    # A posting with no company, date or title forms its own series, keyed by its job id and an empty title.
    is_matchable = "company_id IS NOT NULL AND posted_date IS NOT NULL AND title <> ''"
    postings = select_once(
        cleaned.withColumn("block", range_bucket(star.facts, "job_id", _BLOCK_BITS)),
        "job_id",
        "posted_date",
        f"if({is_matchable}, company_id, job_id) AS owner",
        f"if({is_matchable}, title, '') AS series",
        "coalesce(unix_date(posted_date), 0) AS day",
        "block",
    )
    block_keys = ["owner", "series", "day", "block"]
    window = "OVER (PARTITION BY owner, series ORDER BY day, block)"
    blocks = (
        postings.groupBy(*block_keys)
        .agg(expr("count(*) AS size"), expr("min(job_id) AS first_job"))
        .selectExpr(
            "*",
            f"day - lag(day) {window} AS gap",
            f"sum(size) {window} - size AS earlier",
        )
        .selectExpr(
            "*",
            f"max(if(gap <= {max_gap_days}, NULL, struct(earlier, first_job))) {window} AS start",
        )
        .selectExpr(
            *block_keys,
            "gap",
            "start.first_job AS vacancy_id",
            "earlier - start.earlier AS earlier_in_chain",
        )
    )
    ranked = with_row_number(postings, block_keys, ["job_id"], "place").join(
        blocks, block_keys
    )
    return ranked.selectExpr(
        "job_id",
        "posted_date",
        "vacancy_id",
        "CAST(earlier_in_chain + place - 1 AS INT) AS repost_no",
        "CASE WHEN place > 1 THEN 0 WHEN earlier_in_chain > 0 THEN gap END AS days_since_previous",
    )


def vacancies_over_time(star: Star, floor: date = REPORTING_FLOOR) -> DataFrame:
    """Count postings, distinct vacancies and newly advertised vacancies per month."""
    chains = repost_chains(star).filter(in_calendar("posted_date", floor))
    month_columns = [
        year("posted_date").alias("calendar_year"),
        month("posted_date").alias("month_number"),
    ]
    return chains.groupBy(*month_columns).agg(
        expr("count(*) AS job_postings_count"),
        expr("count(DISTINCT vacancy_id) AS vacancy_count"),
        expr("count_if(repost_no = 0) AS new_vacancy_count"),
    )


def dashboard_totals(star: Star) -> DataFrame:
    """Count distinct postings with a city link over a cube of month, city and level.

    The `all_*` flags mark rolled-up dimensions. A posting has one month and one level, so counts are non-additive
    only across cities. Postings are therefore pre-aggregated per city and across all cities, and the cube runs over
    those small aggregates instead of the link rows.
    """
    per_city = star.linked_names("job_cities", how="left").withColumn(
        "all_cities", lit(False)
    )
    any_city = (
        star.links_for_join("job_cities")
        .select("job_id")
        .distinct()
        .withColumn("all_cities", lit(True))
    )
    with_cities = star.facts.join(
        per_city.unionByName(any_city, allowMissingColumns=True), "job_id"
    )
    city_keys = ["all_cities", "city_name"]
    counts = with_cities.groupBy(*city_keys, "month_key", "job_level").count()
    grouping_sets = [
        city_keys + keys
        for keys in (["month_key", "job_level"], ["month_key"], ["job_level"], [])
    ]
    totals = counts.groupingSets(
        grouping_sets, *city_keys, "month_key", "job_level"
    ).agg(
        expr("grouping(month_key) = 1 AS all_months"),
        expr("grouping(job_level) = 1 AS all_levels"),
        expr("sum(count) AS job_postings_count"),
    )
    return totals.select(
        "all_months",
        "all_cities",
        "all_levels",
        "month_key",
        "city_name",
        "job_level",
        "job_postings_count",
    )
