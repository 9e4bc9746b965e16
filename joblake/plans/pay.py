"""Salary analysis. Peer groups are defined by job group and level; a null job group is treated as its own group."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from joblake.functions.salary import SALARY_FLOOR
from joblake.operators.frames import select_once
from joblake.operators.joins import join_dimension
from joblake.operators.quantiles import exact_quantiles
from joblake.plans.skills import skill_names_for_join
from joblake.plans.star import REPORTING_FLOOR, Star

PEER_GROUP = ("group_job_function_id", "job_level")


def _postings_with_salary(star: Star) -> DataFrame:
    return select_once(star.jobs, *PEER_GROUP, "salary_max", keep=["job_id"]).filter(
        f"salary_max >= {SALARY_FLOOR}"
    )


def _with_peer_stats(star: Star) -> DataFrame:
    """Return postings that have a salary, with `peer_median` and `peer_count` added."""
    salaries = _postings_with_salary(star)
    peer_key = struct(*PEER_GROUP)
    medians = exact_quantiles(
        salaries, PEER_GROUP, "salary_max", {"peer_median": 0.5}
    ).select(
        peer_key.alias("peers"), "peer_median", col("value_count").alias("peer_count")
    )
    return join_dimension(salaries.withColumn("peers", peer_key), medians, "peers")


def salary_bands(star: Star) -> DataFrame:
    """Compute exact quartiles of `salary_max` for each peer group."""
    bands = exact_quantiles(
        _postings_with_salary(star),
        PEER_GROUP,
        "salary_max",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
    )
    return bands.withColumnRenamed("value_count", "salary_count")


def salary_outliers(star: Star, factor: float = 3, min_peers: int = 10) -> DataFrame:
    """Return postings whose `salary_max` is above `peer_median * factor` or below `peer_median / factor`.

    Peer groups with fewer than `min_peers` salaries are excluded.
    """
    direction = expr(f"""
        CASE WHEN salary_max > {factor} * peer_median THEN 'high'
             WHEN salary_max * {factor} < peer_median THEN 'low' END""")
    flagged = (
        _with_peer_stats(star)
        .filter(f"peer_count >= {min_peers}")
        .withColumn("direction", direction)
    )
    return flagged.filter("direction IS NOT NULL").select(
        "job_id", *PEER_GROUP, "salary_max", "peer_median", "peer_count", "direction"
    )


def skill_premiums(star: Star, min_postings: int = 10) -> DataFrame:
    """Compute the geometric mean of `salary_max / peer_median` per skill. Values above 1 indicate a pay premium."""
    with_skills = _with_peer_stats(star).join(skill_names_for_join(star), "job_id")
    premiums = with_skills.groupBy("skill_name").agg(
        expr("count(*) AS salary_count"),
        expr("exp(avg(ln(salary_max / peer_median))) AS pay_index"),
    )
    return premiums.filter(f"salary_count >= {min_postings}")


def monthly_salary_estimates(
    star: Star, floor: date = REPORTING_FLOOR, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate p10, p50 and p90 of `salary_max` per month and industry.

    The relative rank error is at most 1 / `accuracy`. The quantile sketches are bounded in size and merged
    map-side, so large industries do not cause skew.
    """
    salaries = star.reported_facts(floor).filter("salary_max IS NOT NULL")
    estimates = salaries.groupBy("month_key", "industry_id").agg(
        expr("count(*) AS salary_count"),
        expr(f"percentile_approx(salary_max, array(0.1, 0.5, 0.9), {accuracy}) AS at"),
    )
    return estimates.selectExpr(
        "month_key",
        "industry_id",
        "salary_count",
        "at[0] AS p10",
        "at[1] AS p50",
        "at[2] AS p90",
    )
