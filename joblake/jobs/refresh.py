"""Incrementally refresh the industries mart from new bronze rows, rewriting only the affected month partitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from joblake.functions.dates import split_month_key
from joblake.jobs.bronze import APPEND_ORDER, OLDER_HISTORY, tag_row_origin
from joblake.operators.frames import union_all
from joblake.plans import silver
from joblake.plans.marts import kpis_by_dimension
from joblake.plans.star import (
    lifespan_days,
    plausible_salary,
    reported_month,
    with_level,
)
from joblake.schemas import INDUSTRIES
from joblake.storage.partitioned import PartitionedTable
from joblake.storage.scratch import materialize
from joblake.tables import Tables

SOURCES = ("job_postings", "job_timelife", INDUSTRIES.table)

# Both structs start with the load date and row id, so max() selects the latest version.
_JOB_SCHEMA = f"""
    job_id bigint,
    posting struct<load_date: date, row_id: {APPEND_ORDER}, industry_id: bigint, job_level: string, salary_max: double>,
    dates struct<load_date: date, row_id: {APPEND_ORDER}, month_key: int, job_lifespan_days: int>"""
_MART_SCHEMA = """
    calendar_year int, month_number int, industry_name string, job_level string,
    job_postings_count bigint, avg_salary_max double, avg_lifespan_days double"""


class IndustriesMart:
    """The industries mart, partitioned by month and backed by a narrow table of per-job contributions.

    A refresh merges new bronze rows into the job table, which is also partitioned by posted month. It recomputes the
    months whose job partitions were rewritten, including those a job moved out of, and months with postings in a
    renamed industry. Only months whose results changed are rewritten. The mart is published last, along with a
    checkpoint of its inputs, so an interrupted refresh can safely be rerun.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.jobs = PartitionedTable(
            spark, f"{root}/jobs", _JOB_SCHEMA, col("dates.month_key"), "job_id"
        )
        self.mart = PartitionedTable(
            spark,
            f"{root}/mart",
            _MART_SCHEMA,
            expr("calendar_year * 100 + month_number"),
        )

    def read(self) -> DataFrame:
        return self.mart.read()

    def refresh(self, bronze: Tables) -> set[str]:
        """Process bronze rows appended since the last refresh. Return the rewritten months as YYYYMM."""
        load_counts = _count_rows_per_load(bronze)
        processed_counts = self.mart.progress.get("loads", dict.fromkeys(SOURCES, {}))
        if load_counts == processed_counts:
            return set()

        def read_changed_loads(table: str) -> DataFrame:
            changed_days = [
                date.fromisoformat(day)
                for day, _ in load_counts[table].items()
                - processed_counts[table].items()
            ]
            return tag_row_origin(bronze[table], OLDER_HISTORY).filter(
                col("load_date").isin(sorted(changed_days))
            )

        updates_df = _build_job_contributions(
            read_changed_loads("job_postings"), read_changed_loads("job_timelife")
        )
        self.jobs.merge(updates_df, _newest)

        industries_df = silver.current_dimension(bronze[INDUSTRIES.table], INDUSTRIES)
        # Safe to collect: the job board's industry list is small and doesn't grow with the postings.
        industry_names = {
            str(row.industry_id): row.industry_name for row in industries_df.collect()
        }
        months = self._months_to_recompute(industry_names)
        facts_df = self.jobs.read(months).select(
            "posting.*", "dates.month_key", "dates.job_lifespan_days"
        )
        facts_df = facts_df.withColumns(split_month_key("month_key"))
        mart_df = kpis_by_dimension(
            facts_df, industries_df, INDUSTRIES.key, INDUSTRIES.name
        )

        changed_months: set[str] = set()
        if self.mart.manifest.folders:
            mart_df = materialize(mart_df)
            changed_months = self.mart.partitions_of(
                _diff_mart_rows(mart_df, self.mart.read(months))
            )
            mart_df = self.mart.within(mart_df, changed_months)
        progress = {
            "loads": load_counts,
            "job_folders": self.jobs.manifest.folders,
            "industries": industry_names,
        }
        return changed_months | self.mart.write(mart_df, changed_months, **progress)

    def _months_to_recompute(self, industry_names: dict[str, str | None]) -> set[str]:
        months = self.jobs.rewritten_since(self.mart.progress.get("job_folders", {}))
        renamed_ids = [
            int(key)
            for key, _ in industry_names.items()
            - self.mart.progress.get("industries", {}).items()
        ]
        if renamed_ids and (other_months := set(self.jobs.manifest.folders) - months):
            months |= self.jobs.partitions_of(
                self.jobs.read(other_months).filter(
                    col("posting.industry_id").isin(renamed_ids)
                )
            )
        return months - {PartitionedTable.NO_PERIOD}


def _count_rows_per_load(bronze: Tables) -> dict[str, dict[str, int]]:
    """Count rows per table and load date. Bronze is append-only, so the counts also reveal late-arriving rows."""
    loads_df = union_all(
        bronze[table].selectExpr(f"'{table}' AS table", "load_date")
        for table in SOURCES
    )
    counts: dict[str, dict[str, int]] = {table: {} for table in SOURCES}
    for table, day, count in loads_df.groupBy("table", "load_date").count().collect():
        counts[table][str(day)] = count
    return counts


def _diff_mart_rows(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return mart rows found in only one input. Average salaries tolerate floating-point error from summation order."""
    exact_columns = [
        column for column in existing_df.columns if column != "avg_salary_max"
    ]
    salary = "coalesce(avg_salary_max, 1)"
    is_match = f"count(*) = 2 AND max({salary}) / min({salary}) < 1 + 1e-12"
    return (
        new_df.unionByName(existing_df)
        .groupBy(*exact_columns)
        .agg(expr(is_match).alias("same"))
        .filter("NOT same")
    )


def _build_job_contributions(
    postings_df: DataFrame, timelife_df: DataFrame
) -> DataFrame:
    with_level_df = with_level(
        silver.cast_postings(silver.get_latest_rows(postings_df, "job_id"))
    )
    posting = struct(
        *silver.HISTORY_ORDER,
        "industry_id",
        "job_level",
        plausible_salary("salary_max").alias("salary_max"),
    )
    dates_df = silver.parse_dates(silver.get_latest_rows(timelife_df, "job_id"))
    dates = struct(
        *silver.HISTORY_ORDER,
        reported_month().alias("month_key"),
        lifespan_days().alias("job_lifespan_days"),
    )
    dfs = [
        with_level_df.select("job_id", posting.alias("posting")),
        dates_df.select("job_id", dates.alias("dates")),
    ]
    return union_all(dfs, fill_missing=True)


def _newest(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("job_id").agg(
        expr("max(posting) AS posting"), expr("max(dates) AS dates")
    )
