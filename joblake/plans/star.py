"""Star schema: a posting fact table, date, job and lookup dimensions, and three link fact tables."""

from collections import ChainMap
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, lower, month, when, year

from joblake.functions.dates import date_key, month_key
from joblake.functions.levels import LEVEL_KEYWORDS, KeywordRules, classify
from joblake.functions.numbers import null_if_above, null_if_below
from joblake.functions.salary import SALARY_FLOOR
from joblake.operators.frames import eval_once
from joblake.operators.joins import join_dimension, join_large
from joblake.plans.silver import current_tables, silver_tables
from joblake.schemas import LINKS, Dimension
from joblake.storage.scratch import materialize
from joblake.tables import LazyTables, Tables

CALENDAR_FIRST_DAY = date(2025, 1, 1)
CALENDAR_LAST_DAY = date(2027, 12, 30)
# Start date for monthly reports. Earlier months only include postings that were still listed when crawling began.
REPORTING_FLOOR = date(2025, 9, 1)
# Postings listed for longer than this are evergreen ads with no meaningful lifespan.
MAX_LIFESPAN_DAYS = 90

JOB_COLUMNS = (
    "job_id",
    "title",
    "job_level",
    "job_description",
    "job_requirement",
    "job_url",
    "last_updated_date",
)
FACT_COLUMNS = (
    "job_id",
    "company_id",
    "posted_date_key",
    "job_function_id",
    "group_job_function_id",
    "industry_id",
    "salary_max",
    "salary_min",
    "job_lifespan_days",
)


def calendar(
    spark: SparkSession,
    first_day: date = CALENDAR_FIRST_DAY,
    last_day: date = CALENDAR_LAST_DAY,
) -> DataFrame:
    """Build the date dimension. Month and day names are padded to nine characters, as the dashboards expect."""
    offsets = spark.range(0, (last_day - first_day).days + 1, numPartitions=1)
    return offsets.selectExpr(
        f"date_add(DATE '{first_day}', CAST(id AS INT)) AS full_date"
    ).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        expr("year(full_date) AS calendar_year"),
        expr("quarter(full_date) AS calendar_quarter"),
        expr("month(full_date) AS month_number"),
        expr("rpad(date_format(full_date, 'MMMM'), 9, ' ') AS month_name"),
        expr("weekday(full_date) + 1 AS day_number_of_week"),
        expr("rpad(date_format(full_date, 'EEEE'), 9, ' ') AS day_name"),
        expr("weekday(full_date) >= 5 AS is_weekend"),
    )


def in_calendar(column: str, floor: date = CALENDAR_FIRST_DAY) -> Column:
    """Check whether a date is in the date dimension and on or after `floor`.

    The dimension has no gaps, so a range predicate replaces the join.
    """
    return expr(
        f"{column} >= DATE '{max(floor, CALENDAR_FIRST_DAY)}' AND {column} <= DATE '{CALENDAR_LAST_DAY}'"
    )


def reported_month(
    column: str = "posted_date", floor: date = REPORTING_FLOOR
) -> Column:
    """Return the month key for a date, or null if it is outside the reporting period."""
    return when(in_calendar(column, floor), month_key(column))


def plausible_salary(column: str) -> Column:
    """Return the silver salary, or null if it is below `SALARY_FLOOR` (undisclosed or a placeholder)."""
    return null_if_below(col(column), SALARY_FLOOR)


def lifespan_days() -> Column:
    """Return the number of days from `posted_date` to `expiry_date`.

    The result is null if unknown or above `MAX_LIFESPAN_DAYS`. Negative values are preserved.
    """
    return null_if_above(datediff("expiry_date", "posted_date"), MAX_LIFESPAN_DAYS)


def with_level(postings: DataFrame, rules: KeywordRules = LEVEL_KEYWORDS) -> DataFrame:
    """Lowercase the title and derive `job_level` from its keywords."""
    return postings.withColumn("title", lower("title")).withColumn(
        "job_level", classify("title", rules)
    )


class Star:
    """A lazily planned star schema over the silver layer.

    The job dimension and the posting fact table are projections of the same posting rows. Reports read those rows
    from `jobs` or `facts` to avoid joining the two largest tables, and Catalyst prunes the unused columns.
    """

    def __init__(
        self,
        silver: Tables,
        children: Tables | None = None,
        level_rules: KeywordRules = LEVEL_KEYWORDS,
    ):
        self.silver = silver
        self._children = silver if children is None else children
        self._level_rules = level_rules

    @classmethod
    def from_bronze(cls, bronze: Tables) -> "Star":
        """Build the star schema directly from the bronze history.

        Child tables skip the orphan filter because joining them to postings already drops orphaned rows.
        """
        return cls(silver_tables(bronze), current_tables(bronze))

    @cached_property
    def jobs(self) -> DataFrame:
        """All silver postings with their seniority level."""
        return with_level(self.silver["job_postings"], self._level_rules)

    @cached_property
    def facts(self) -> DataFrame:
        """`jobs` with dates, lifespan and plausible salaries. Date keys and parts are null outside the calendar."""
        dates = self._children["job_timelife"].select(
            "job_id", eval_once("posted_date").alias("posted_date"), "expiry_date"
        )
        is_in_calendar = in_calendar("posted_date")
        return join_large(self.jobs, dates, "job_id", "left").withColumns(
            {
                "posted_date_key": when(is_in_calendar, date_key("posted_date")),
                "month_key": when(is_in_calendar, month_key("posted_date")),
                "calendar_year": when(is_in_calendar, year("posted_date")),
                "month_number": when(is_in_calendar, month("posted_date")),
                "salary_max": plausible_salary("salary_max"),
                "salary_min": plausible_salary("salary_min"),
                "job_lifespan_days": lifespan_days(),
            }
        )

    def with_stored_facts(self) -> "Star":
        """Return a copy with `facts` materialized without its free-text columns, for jobs that read it repeatedly."""
        star = Star(self.silver, self._children, self._level_rules)
        star.facts = materialize(
            self.facts.drop("title", "job_description", "job_requirement", "job_url")
        )
        return star

    def with_stored_postings(self, columns: Sequence[str], link_table: str) -> "Star":
        """Return a copy that lazily materializes `link_table` and the postings, pruning the latter to `columns`."""
        postings = LazyTables(
            ["job_postings"],
            lambda table: materialize(self.silver[table].select(*columns)),
        )
        links = LazyTables(
            [link_table], lambda table: materialize(self._children[table])
        )
        return Star(
            ChainMap(postings, self.silver),
            ChainMap(links, self._children),
            self._level_rules,
        )

    def reported_facts(self, floor: date = REPORTING_FLOOR) -> DataFrame:
        """Return facts whose posted date is in the date dimension and on or after `floor`."""
        return self.facts.filter(in_calendar("posted_date", floor))

    def dim_date(self) -> DataFrame:
        return calendar(self.silver["job_postings"].sparkSession)

    def dim_job(self) -> DataFrame:
        return self.jobs.selectExpr(*JOB_COLUMNS)

    def fct_job_postings(self) -> DataFrame:
        return self.facts.selectExpr(*FACT_COLUMNS)

    def names(self, dimension: Dimension) -> DataFrame:
        """Return the key and name columns of a dimension."""
        return self.silver[dimension.table].select(dimension.key, dimension.name)

    def with_name(
        self, df: DataFrame, dimension: Dimension, how: str = "inner"
    ) -> DataFrame:
        """Add a dimension's name column by joining on its key."""
        return join_dimension(df, self.names(dimension), dimension.key, how)

    def links_for_join(self, link_table: str) -> DataFrame:
        """Return a link table for joining to postings. It may still contain orphaned rows."""
        return self._children[link_table]

    def linked_names(self, link_table: str, how: str = "inner") -> DataFrame:
        """Return distinct (job ID, name) pairs from `links_for_join`. Dimension IDs that share a name count once."""
        dim = LINKS[link_table]
        return (
            self.with_name(self.links_for_join(link_table), dim, how)
            .select("job_id", dim.name)
            .distinct()
        )


def calendar_with_postings(star: Star) -> DataFrame:
    """Return the date dimension with the number of postings published on each day."""
    counts = star.facts.groupBy(col("posted_date").alias("full_date")).count()
    days = star.dim_date()
    return days.join(counts, "full_date", "left").selectExpr(
        *days.columns, "coalesce(count, 0) AS job_postings_count"
    )
