"""Forecast new postings per job group and week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from joblake.operators.frames import select_once
from joblake.plans.star import REPORTING_FLOOR, Star

TEST_WEEKS = 4
RECENT_WEEKS = 8


def backtest_weekly_demand(
    star: Star, as_of: date, first_monday: date = REPORTING_FLOOR
) -> DataFrame:
    """Return actual and forecast counts for the last four full weeks before `as_of`, training on the earlier weeks.

    The forecast averages two estimates: the group's recent weekly mean, which tracks its trend but is noisy, and its
    long-run share of the whole market's recent mean, which is stable. Weeks without postings count as zero.
    """
    train_weeks = (as_of - first_monday).days // 7 - TEST_WEEKS
    first_test_day = first_monday + timedelta(weeks=train_weeks)
    recent_weeks = max(1, min(RECENT_WEEKS, train_weeks))

    week_expr = f"floor(datediff(posted_date, DATE '{first_test_day}') / 7) AS week"
    postings_df = select_once(
        star.reported_facts(first_monday), week_expr, "group_job_function_id"
    ).dropna()
    group_stats_df = postings_df.groupBy("group_job_function_id").agg(
        expr("count_if(week < 0) AS earlier"),
        expr(
            f"count_if(week BETWEEN -{recent_weeks} AND -1) / {recent_weeks} AS recent_mean"
        ),
        array(*(expr(f"count_if(week = {week})") for week in range(TEST_WEEKS))).alias(
            "actual"
        ),
    )
    # Only one row per job group remains, so an unpartitioned window is safe for computing market totals.
    share_of_market = "earlier / sum(earlier) OVER () * sum(recent_mean) OVER ()"
    forecasts_df = group_stats_df.filter("earlier > 0").selectExpr(
        "*", f"(recent_mean + {share_of_market}) / 2 AS forecast_count"
    )
    return forecasts_df.selectExpr(
        "*", "posexplode(actual) AS (week, actual_count)"
    ).selectExpr(
        "group_job_function_id",
        f"date_add(DATE '{first_test_day}', 7 * week) AS week_start",
        "actual_count",
        "forecast_count",
    )
